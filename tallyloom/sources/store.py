"""Output tables that stay readable when a job fails partway through or is rerun.

Every write is a regular Spark write to a new numbered subdirectory and becomes visible only once
its commit marker exists. Partial writes are never read, overwrites are atomic, and nothing is ever
deleted: superseded directories are left to the file system's retention policy.

A write can be partitioned by day or hash-bucketed by key, so readers that need only a few days or
keys can skip all other files.
"""

import uuid
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce
from itertools import takewhile
from math import log
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    desc,
    lit,
    row_number,
    to_date,
)
from pyspark.sql.types import StructType

from tallyloom.session import get_shared_dir
from tallyloom.sources.files import Folder

# Config key for the durable output root used by jobs that are not given an output directory.
OUTPUT_DIR_CONF_KEY = "spark.tallyloom.output.dir"

# Tiered compaction threshold for tables used in lookups: a tier with more commits than this is
# compacted into one commit. Directory count and rewrites per row both grow logarithmically.
MAX_PENDING_WRITES = 16

KEYS_PER_BUCKET = 4096
MAX_BUCKETS = 4096

# Maximum number of keys collected to the driver for file pruning. More would hit many buckets.
MAX_LISTED_KEYS = 1024

# Buckets are sorted by key and use small Parquet pages, so a key filter skips most of a file.
BUCKET_OPTIONS = {
    "parquet.page.row.count.limit": "32",
    "parquet.dictionary.page.size": "4096",
    "parquet.page.size.row.check.min": "8",
}

# Maximum number of keys for a lookup with page skipping, which runs one scan per bucket. Parquet
# skips pages by individual value for IN lists of up to ten values, but only by range beyond that.
MAX_PAGED_KEYS = 40
VALUES_PER_FILTER = 10

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"lineSep": "\n", "ignoreNullFields": "false", "mode": "FAILFAST"},
    "text": {"lineSep": "\n", "compression": "none", "maxRecordsPerFile": "0"},
}


class Buckets(NamedTuple):
    """A bucketing spec: hash the string or integer column ``key`` into ``folders`` buckets."""

    key: str = ""
    folders: int = 1

    @classmethod
    def for_keys(cls, key: str, keys: int) -> "Buckets":
        """Return a spec sized for an estimated number of distinct ``keys``."""
        return cls(key, min(keys // KEYS_PER_BUCKET + 1, MAX_BUCKETS))

    @classmethod
    def for_rows(cls, rows: DataFrame, key: str) -> "Buckets":
        """Return a spec sized for the approximate distinct count of ``key`` in stored rows."""
        return cls.for_keys(key, rows.agg(approx_count_distinct(key)).first()[0])

    @property
    def number(self) -> Column:
        """The column expression for a row's bucket ID."""
        return crc32(col(self.key).cast("string")) % self.folders


class Commit(NamedTuple):
    """A committed write. A ``part`` appends; other kinds supersede commits from ``first`` on."""

    number: int
    kind: str
    token: str
    first: int = 0
    buckets: Buckets = Buckets()

    @classmethod
    def parse(cls, marker_path: str) -> "Commit":
        number, kind, token, *layout = marker_path.rpartition("/")[2].split("-", 5)
        first_number, num_buckets, key = layout or (0, 1, "")
        return cls(
            int(number), kind, token, int(first_number), Buckets(key, int(num_buckets))
        )

    @property
    def name(self) -> str:
        key, num_buckets = self.buckets
        layout = f"-{self.first}-{num_buckets}-{key}" if self.first or key else ""
        return f"{self.number:06d}-{self.kind}-{self.token}{layout}"

    @property
    def tier(self) -> int:
        """The compaction tier: how many times this commit's rows have been compacted."""
        num_writes = self.number - self.first + 1 if self.kind == "rollup" else 1
        return round(log(num_writes, MAX_PENDING_WRITES + 1))


class StoredTable:
    """A directory-backed table that supports one writer at a time.

    An instance sees the commits made before its first use, plus its own. All write methods return
    the rows just written, read back from storage. If commit ``number`` already exists, they skip
    the write and return that commit's rows, which makes retries idempotent.

    ``by_day_of`` names a timestamp column used to partition each write by day.
    ``write_options`` are passed to the ``DataFrameWriter``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        by_day_of: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.file_format = file_format
        self.by_day_of = by_day_of
        self.write_options = {**FORMAT_OPTIONS[file_format], **(write_options or {})}

    @cached_property
    def folder(self) -> Folder:
        """The table's root directory."""
        return Folder(self.spark, self.path)

    @cached_property
    def commits(self) -> list[Commit]:
        """The commit history, oldest first."""
        return sorted(map(Commit.parse, self.folder.find(["_commits"], ["*"])))

    @property
    def next_number(self) -> int:
        """The default commit number for the next write."""
        return self.commits[-1].number + 1 if self.commits else 0

    def replace(
        self, rows: DataFrame, number: int | None = None, buckets: Buckets = Buckets()
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(rows, "full", number, buckets)

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        buckets: Buckets = Buckets(),
        dealt: bool = False,
    ) -> DataFrame:
        """Append ``rows``. Set ``dealt`` to skip the shuffle if already partitioned by bucket."""
        written_df = self._write(rows, "part", number, buckets, dealt)
        if self.keys or self.by_day_of or buckets.key:
            self._roll_up(buckets.key)
        return written_df

    def upsert(
        self, rows: DataFrame, number: int | None = None, buckets: Buckets = Buckets()
    ) -> DataFrame:
        """Insert ``rows``, which must be unique by key, replacing stored rows with the same key."""
        return self.append(rows, number, buckets)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to commit number ``before``.

        ``only`` is a DataFrame of keys to filter on. The filter is always applied before
        deduplication, and a small set of keys also enables bucket pruning.
        """
        commits = self._current(before)
        if only is None:
            return self._latest(commits, self._load)
        bucket_keys = {
            commit.buckets.key for commit in commits if commit.buckets.folders > 1
        }
        values_by_key = {
            key: collect_distinct_keys(only, key)
            for key in bucket_keys.intersection(only.columns)
        }
        return self._latest(
            commits,
            lambda commit_subset: self._load(commit_subset, values_by_key),
            lambda rows: rows.join(only, only.columns, "left_semi"),
        )

    def lookup(self, key: str, values: Collection) -> DataFrame:
        """Read the rows for a small set of ``key`` values, pruning buckets and Parquet pages."""

        def load_matching_rows(commits: Sequence[Commit]) -> DataFrame:
            if not 0 < len(values) <= MAX_PAGED_KEYS:
                return self._load(commits, {key: values}).where(col(key).isin(*values))
            # Every bucket has a page whose min/max range covers any given value, so filter each
            # bucket only on the values that hash to it.
            num_buckets = max((c.buckets.folders for c in commits), default=1)
            values_by_bucket = {}
            for value in values:
                values_by_bucket.setdefault(
                    _get_bucket_id(value, num_buckets), []
                ).append(value)
            scans = (
                self._load(commits, {key: x}).where(_build_isin_filter(key, x))
                for x in values_by_bucket.values()
            )
            return reduce(DataFrame.union, scans)

        return self._latest(self._current(), load_matching_rows)

    def read_days(self, days: Collection[date], before: int | None = None) -> DataFrame:
        """Read the given partitions of a day-partitioned table without opening other files."""
        commit_names = [commit.name for commit in self._current(before)]
        return self._load_folders(
            self.folder.find(commit_names, [f"day={day}" for day in days])
        )

    def written(self, number: int | None) -> DataFrame | None:
        """Return the rows of commit ``number``, or ``None`` if it has not been committed."""
        commit = next(
            (commit for commit in self.commits if commit.number == number), None
        )
        return self._load([commit]) if commit else None

    def folders(self) -> list[str]:
        """Return the table's active data directories, for readers outside this library."""
        return [f"{self.path}/{commit.name}" for commit in self._current()]

    def _current(self, before: int | None = None) -> list[Commit]:
        active = []
        for commit in takewhile(
            lambda c: before is None or c.number < before, self.commits
        ):
            if commit.kind != "part":
                active = [
                    earlier for earlier in active if earlier.number < commit.first
                ]
            active.append(commit)
        return active

    def _latest(
        self,
        commits: Sequence[Commit],
        load_fn: Callable[[Sequence[Commit]], DataFrame],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Load commits and filter their rows; in a keyed table, keep the latest row per key."""
        if not self.keys or len(commits) <= 1:
            return filter_fn(load_fn(commits))
        versioned_dfs = (
            load_fn([c]).withColumn("_version", lit(c.number)) for c in commits
        )
        dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return (
            filter_fn(reduce(DataFrame.unionByName, versioned_dfs))
            .withColumn("_version", row_number().over(dedup_window))
            .where(col("_version") == 1)
            .drop("_version")
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        number: int | None,
        buckets: Buckets,
        dealt: bool = False,
    ) -> DataFrame:
        self.schema = self.schema or rows.schema
        existing_df = self.written(number)
        if existing_df is not None:
            return existing_df
        commit = Commit(
            self.next_number if number is None else number,
            kind,
            _generate_short_id(),
            0,
            buckets,
        )
        self._commit(rows, commit, dealt)
        return self._load([commit])

    def _roll_up(self, key: str) -> None:
        while True:
            active = self._current()
            candidates = list(
                takewhile(lambda c: c.tier <= active[-1].tier, active[::-1])
            )[::-1]
            if len(candidates) <= MAX_PENDING_WRITES:
                return
            first_number = (
                active[-len(candidates) - 1].number + 1
                if len(active) > len(candidates)
                else 0
            )
            buckets = (
                Buckets.for_keys(key, self._load(candidates).count())
                if key
                else Buckets()
            )
            # Compactions triggered by one write share its number; the higher tier must sort last.
            token = f"{candidates[-1].tier}{_generate_short_id()}"
            compaction_commit = Commit(
                candidates[-1].number, "rollup", token, first_number, buckets
            )
            self._commit(self._latest(candidates, self._load), compaction_commit)

    def _commit(self, rows: DataFrame, commit: Commit, dealt: bool = False) -> None:
        writer, (key, num_buckets) = rows.write, commit.buckets
        if self.by_day_of:
            writer = rows.withColumn("day", to_date(self.by_day_of)).write.partitionBy(
                "day"
            )
        elif num_buckets > 1:
            rows = rows.withColumn("key_bucket", commit.buckets.number)
            rows = rows if dealt else rows.hint("rebalance", "key_bucket")
            writer = rows.sortWithinPartitions("key_bucket", key).write.partitionBy(
                "key_bucket"
            )
            writer = writer.options(**BUCKET_OPTIONS)
        elif key:
            writer = rows.sortWithinPartitions(key).write.options(**BUCKET_OPTIONS)
        writer = writer.format(self.file_format).options(**self.write_options)
        writer.save(f"{self.path}/{commit.name}")
        commits = sorted([*self.commits, commit])
        self.folder.mark(f"_commits/{commit.name}")
        self.commits = commits

    def _load(
        self,
        commits: Sequence[Commit],
        values_by_key: dict[str, Collection | None] | None = None,
    ) -> DataFrame:
        """Load commits, using ``values_by_key`` to prune buckets where possible."""
        paths = []
        for commit in commits:
            key, num_buckets = commit.buckets
            values = (values_by_key or {}).get(key)
            if values is None or num_buckets == 1 or self.schema is None:
                paths.append(f"{self.path}/{commit.name}")
            else:
                bucket_ids = {_get_bucket_id(value, num_buckets) for value in values}
                paths += self.folder.find(
                    [commit.name], [f"key_bucket={i}" for i in bucket_ids]
                )
        return self._load_folders(paths)

    def _load_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored in {self.path}")
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            paths,
            format=self.file_format,
            schema=self.schema,
            recursiveFileLookup=True,
            **FORMAT_OPTIONS[self.file_format],
        )


class Workspace:
    """A directory of stored tables.

    ``path`` defaults to a new directory under the root set by ``OUTPUT_DIR_CONF_KEY`` or, if that
    is unset, a scratch directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        if not path:
            root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None) or get_shared_dir(spark)
            path = f"{root.rstrip('/')}/job-{_generate_short_id()}"
        self.path = str(path).rstrip("/")

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        by_day_of: str | None = None,
    ) -> StoredTable:
        """Open the table ``name``, whether or not it exists yet."""
        return StoredTable(
            self.spark, f"{self.path}/{name}", schema, keys, file_format, by_day_of
        )

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return the stored rows."""
        return self.table(name, file_format=file_format).replace(rows)

    def next_number(self, subdir: str) -> int:
        """Return the next unused commit number across all tables in ``subdir``."""
        markers = Folder(self.spark, self.path).find(
            [subdir], ["*"], ["_commits"], ["*"]
        )
        return max((Commit.parse(marker).number + 1 for marker in markers), default=0)

    def store(self, store_dir: str | None) -> "Workspace":
        """Open the workspace for reusable results at ``store_dir``, by default a subdirectory."""
        return Workspace(self.spark, store_dir or f"{self.path}/store")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    return spark.createDataFrame([], schema).limit(0)


def collect_distinct_keys(rows: DataFrame, key: str) -> list | None:
    """Collect a column's distinct values, or return ``None`` if more than ``MAX_LISTED_KEYS``."""
    key_rows = rows.select(key).distinct().orderBy(key).take(MAX_LISTED_KEYS + 1)
    return [row[0] for row in key_rows] if len(key_rows) <= MAX_LISTED_KEYS else None


def _get_bucket_id(value: str | int, num_buckets: int) -> int:
    return zlib.crc32(str(value).encode()) % num_buckets


def _build_isin_filter(key: str, values: list) -> Column:
    offsets = range(0, len(values), VALUES_PER_FILTER)
    return reduce(
        or_, (col(key).isin(values[i : i + VALUES_PER_FILTER]) for i in offsets)
    )


def _generate_short_id() -> str:
    return uuid.uuid4().hex[:12]
