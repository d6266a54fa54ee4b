"""Archive of each batch's merged text, split into pages so no task has to hold the full text.

An archive is a Parquet table of pages (batch_id, chunk_id, page_no, text, words). Concatenating a
batch's pages in (chunk_id, page_no) order, separated by newlines, gives its text. A batch with no
pages has empty text.

The ``files`` manifest table lists the data files for each batch and the first page in each file.
Reading a batch opens only those files, and reading its first line opens only one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat,
    crc32,
    desc,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from tallyloom.functions.checksum import crc32_contribution
from tallyloom.functions.text import byte_count, first_line, line_count, word_count
from tallyloom.operators.ordering import (
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.sources.store import (
    Buckets,
    StoredTable,
    collect_distinct_keys,
    empty_dataframe,
)

PAGE_ORDER = ["chunk_id", "page_no"]
FILE_INDEX_SCHEMA = (
    "batch_id bigint, file string, first_page struct<chunk_id:bigint, page_no:bigint>"
)

# Estimated number of manifest rows per archive file.
BATCHES_PER_FILE = 256


def write_archive(table: StoredTable, pages_df: DataFrame) -> DataFrame:
    """Overwrite the archive in ``table`` with pages of ``lines`` and return the stored rows.

    The existing partitioning is preserved. Range partitioning would add a shuffle and put all of a
    large chunk in one task, because such a chunk has few but large pages. An existing ``words``
    column is reused instead of recomputed.
    """
    text = array_join("lines", "\n")
    num_words = col("words") if "words" in pages_df.columns else word_count(text)
    merged_df = pages_df.select(
        "batch_id", *PAGE_ORDER, text.alias("text"), num_words.alias("words")
    )
    archive_df = table.replace(merged_df.sortWithinPartitions("batch_id", *PAGE_ORDER))

    file_path = concat(lit(f"{table.commits[-1].name}/"), "_metadata.file_name").alias(
        "file"
    )
    page_key = struct(
        *(col(name).cast("long").alias(name) for name in PAGE_ORDER)
    ).alias("page")
    page_files_df = archive_df.select(col("batch_id").cast("long"), file_path, page_key)
    manifest_df = page_files_df.groupBy("batch_id", "file").agg(
        F.min("page").alias("first_page")
    )
    buckets = Buckets.for_keys(
        "batch_id", BATCHES_PER_FILE * len(archive_df.inputFiles())
    )
    _file_manifest_table(table.spark, table.path).replace(manifest_df, buckets=buckets)
    return archive_df


def read_ordered_pages(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Return the pages of one batch's text in order, for streaming with ``toLocalIterator``."""
    files = collect_distinct_keys(
        _file_manifest_table(spark, path).lookup("batch_id", [batch_id]), "file"
    )
    return _read_pages(spark, path, batch_id, files)


def read_first_line(spark: SparkSession, path: str, batch_id: int) -> str | None:
    """Return the first line of one batch's text, or ``None`` if it has no pages."""
    files = (
        _file_manifest_table(spark, path)
        .lookup("batch_id", [batch_id])
        .orderBy("first_page")
        .take(1)
    )
    pages_df = _read_pages(spark, path, batch_id, [row.file for row in files])
    return next(
        (row[0] for row in pages_df.limit(1).select(first_line("text")).collect()), None
    )


def describe_chunks(chunks_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Add each chunk's archived ``text_lines``, ``words``, ``byte_count`` and ``first_line``."""
    chunk_stats_df = archive_df.groupBy("batch_id", "chunk_id").agg(
        F.sum(line_count("text")).alias("text_lines"),
        F.sum("words").alias("words"),
        (F.sum(byte_count("text") + 1) - 1).alias("byte_count"),
        min_by(first_line("text"), "page_no").alias("first_line"),
    )
    return chunks_df.join(chunk_stats_df, ["batch_id", "chunk_id"], "left")


def checksum_texts(archive_df: DataFrame) -> DataFrame:
    """Compute the ``byte_count``, ``newlines`` and CRC-32 ``checksum`` of each batch's text."""
    page_stats_df = archive_df.select(
        "batch_id",
        *PAGE_ORDER,
        (byte_count("text") + 1).alias("bytes_with_feed"),
        line_count("text").alias("text_lines"),
        crc32("text").alias("crc"),
        crc32(concat("text", lit("\n"))).alias("crc_with_feed"),
    )
    desc_order = [desc(column) for column in PAGE_ORDER]
    blocks_df = assign_blocks_by_range(page_stats_df, ["batch_id"], desc_order)
    offsets_df = add_exclusive_prefix_sums(
        blocks_df, ["batch_id"], desc_order, {"after": col("bytes_with_feed")}
    )
    # Every page except the last is followed by a newline.
    crc = when(col("after") == 0, col("crc")).otherwise(col("crc_with_feed"))
    contribution = crc32_contribution(crc, greatest(col("after") - 1, lit(0)))
    return (
        offsets_df.withColumn("share", contribution)
        .groupBy("batch_id")
        .agg(
            (F.sum("bytes_with_feed") - 1).alias("byte_count"),
            (F.sum("text_lines") - 1).alias("newlines"),
            bit_xor("share").alias("checksum"),
        )
    )


def _file_manifest_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/files", FILE_INDEX_SCHEMA)


def _read_pages(
    spark: SparkSession, path: str, batch_id: int, files: list[str] | None
) -> DataFrame:
    """Read a batch's pages from ``files``, or scan all files if ``None`` (too many to collect)."""
    if files is None:
        pages_df = StoredTable(spark, path).read()
    elif files:
        pages_df = spark.read.parquet(*(f"{path}/{file}" for file in files))
    else:
        return empty_dataframe(spark, "text string")
    return (
        pages_df.where(col("batch_id") == batch_id).orderBy(*PAGE_ORDER).select("text")
    )
