"""Key lookups on an input table that avoid a full scan in every micro-batch.

The table is copied once, bucketed by the lookup key. A manifest tracks the copied files, so later
runs load only new ones. If a tracked file has been modified or deleted, the copy is rebuilt.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from tallyloom.operators.joins import is_broadcastable, prefilter_by_keys
from tallyloom.sources.store import Buckets, Workspace, collect_distinct_keys
from tallyloom.sources.tables import SCHEMAS, read_table, table_path

FILES_SCHEMA = "path string, length bigint, changed_at bigint"


class KeyedInput:
    """The input table ``name``, with a bucketed copy under ``keyed/NAME`` in ``output``.

    A table small enough to broadcast is cheaper to read in full, so it is not copied.
    """

    def __init__(self, data_dir: str, name: str, key: str, output: Workspace):
        self.rows = read_table(output.spark, data_dir, name)
        self.key = key
        self.copy = (
            None
            if is_broadcastable(self.rows)
            else output.table(f"keyed/{name}", SCHEMAS[name])
        )
        if self.copy is not None:
            self._catch_up(table_path(data_dir, name))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, pruning buckets if it has few keys."""
        keys = None if self.copy is None else collect_distinct_keys(keys_df, self.key)
        if keys is None:
            return prefilter_by_keys(self.rows, keys_df, [self.key])
        return self.copy.lookup(self.key, keys)

    def _catch_up(self, source_path: str) -> None:
        spark = self.copy.spark
        manifest = Workspace(spark, self.copy.path).table("files", FILES_SCHEMA)
        files_df = spark.read.format("binaryFile").load(source_path)
        # Safe to collect: one row per file, and the driver already holds the file listing.
        source_files = set(
            files_df.select("path", "length", unix_millis("modificationTime")).collect()
        )
        tracked_files = set(manifest.read().collect())

        # The manifest is written first, so a manifest ahead of the copy indicates a crash.
        batch_number = manifest.next_number
        if (
            not tracked_files
            or not tracked_files <= source_files
            or batch_number != self.copy.next_number
        ):
            manifest.replace(
                spark.createDataFrame(sorted(source_files), FILES_SCHEMA), batch_number
            )
            self.copy.replace(
                self.rows, batch_number, Buckets.for_rows(self.rows, self.key)
            )
        elif new_files := sorted(source_files - tracked_files):
            manifest.append(
                spark.createDataFrame(new_files, FILES_SCHEMA), batch_number
            )
            paths = (file.path for file in new_files)
            new_rows = spark.read.schema(self.rows.schema).parquet(
                *paths, basePath=source_path
            )
            self.copy.append(
                new_rows, batch_number, Buckets.for_rows(new_rows, self.key)
            )
