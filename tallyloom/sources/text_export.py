"""Export text as plain-text part files that form the full text when concatenated in name order."""

import codecs
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, desc, lit, substring, zeroifnull

from tallyloom.functions.checksum import crc32_contribution
from tallyloom.operators.ordering import BLOCK_COLUMN, add_exclusive_prefix_sums
from tallyloom.session import materialize, task_count
from tallyloom.sources.store import Workspace

# Spark numbers part files with five digits; beyond that, names would sort out of order.
MAX_FILES = 100_000

SPLIT_CHECKSUM_SCHEMA = (
    "file_no long, file_size long, start long, lines long, byte_count long, crc long"
)


def export_text(
    df: DataFrame, order_by: str, text: Column, workspace: Workspace, table_name: str
) -> DataFrame:
    """Write each row's text and a newline in sorted order; return the files read back as lines."""
    num_files = min(task_count(df.sparkSession), MAX_FILES)
    sorted_df = df.repartitionByRange(num_files, order_by).sortWithinPartitions(
        order_by
    )
    return workspace.publish(table_name, sorted_df.select(text.alias("value")), "text")


def checksum_export(lines_df: DataFrame) -> DataFrame:
    """Compute ``lines``, ``byte_count`` and the CRC-32 ``checksum`` across all exported files.

    Each task aggregates its file split to one row, so the text itself is not shuffled.
    """
    lines_with_metadata_df = lines_df.select(
        substring("_metadata.file_name", len("part-") + 1, 5)
        .cast("long")
        .alias("file_no"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("start"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    splits_df = materialize(
        lines_with_metadata_df.mapInArrow(_checksum_splits, SPLIT_CHECKSUM_SCHEMA)
    )
    segments_df = splits_df.unionByName(
        _restore_byte_order_marks(splits_df), allowMissingColumns=True
    )
    blocks_df = segments_df.withColumn(BLOCK_COLUMN, -col("file_no"))
    offsets_df = add_exclusive_prefix_sums(
        blocks_df, [], [desc("start")], {"after": col("byte_count")}
    )
    return offsets_df.withColumn("share", crc32_contribution("crc", "after")).agg(
        zeroifnull(F.sum("lines")).alias("lines"),
        zeroifnull(F.sum("byte_count")).alias("byte_count"),
        zeroifnull(bit_xor("share")).alias("checksum"),
    )


def _checksum_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_columns = ["file_no", "file_size", "start"]
    stats_by_split = defaultdict(lambda: (0, 0, 0))
    for batch in batches:
        keys = np.column_stack([batch[column].to_numpy() for column in key_columns])
        group_starts = [0, *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1)]
        line_groups = np.split(
            batch["line"].to_numpy(zero_copy_only=False), group_starts[1:]
        )
        for key, lines in zip(map(tuple, keys[group_starts]), line_groups):
            num_lines, num_bytes, crc = stats_by_split[key]
            data = b"".join(lines)
            stats_by_split[key] = (
                num_lines + len(lines),
                num_bytes + len(data),
                zlib.crc32(data, crc),
            )
    columns = [*key_columns, "lines", "byte_count", "crc"]
    for key, stats in stats_by_split.items():
        yield pa.record_batch(
            [pa.array([value], pa.int64()) for value in key + stats], names=columns
        )


def _restore_byte_order_marks(splits_df: DataFrame) -> DataFrame:
    """Return a checksum row for each leading BOM (U+FEFF) that the text reader stripped."""
    file_sizes_df = splits_df.groupBy("file_no", "file_size").agg(
        F.sum("byte_count").alias("read")
    )
    return file_sizes_df.where(
        col("file_size") - col("read") == len(codecs.BOM_UTF8)
    ).select(
        "file_no",
        lit(-1).alias("start"),
        lit(len(codecs.BOM_UTF8)).alias("byte_count"),
        lit(zlib.crc32(codecs.BOM_UTF8)).alias("crc"),
    )
