"""Jobs that count words, merge text and audit stored chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from tallyloom.functions.arrays import length
from tallyloom.operators.chunks import (
    LINE_KEY,
    audit_delivery,
    add_chunk_sizes,
    find_skewed_chunks,
    compute_line_offsets,
    merge_segments,
    aggregate_batch_counts,
)
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.percentiles import estimate_percentiles
from tallyloom.operators.row_step import NULL_INPUT, RowStep, apply_step
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


def chunk_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words per chunk. Chunks with no lines get the error 'empty chunk' instead.

    Writes all rows to ``word_counts`` and copies the failed rows to ``failures``.
    """
    output = Workspace(spark, output_dir)
    sizes = add_chunk_sizes(*_read_inputs(spark, data_dir))
    counts = output.publish(
        "word_counts", sizes.select("chunk_id", "lines", "words", "error")
    )
    output.publish("failures", counts.where(col("error").isNotNull()))
    return counts


def batch_word_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each batch's word counts in chunk order, listing failed chunks separately."""
    batch_counts = aggregate_batch_counts(
        add_chunk_sizes(*_read_inputs(spark, data_dir))
    )
    return batch_counts.withColumns(
        {
            "ok_chunks": length("word_counts"),
            "failed_chunks": length("failed_chunk_ids"),
        }
    )


def strict_word_tally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words per batch, failing any batch that contains an empty chunk or a null line.

    Each failed batch reports its first invalid chunk. Writes ``word_counts`` for successful
    batches only.
    """
    error = (
        when(col("null_lines") > 0, NULL_INPUT).otherwise(col("error")).alias("error")
    )
    sizes = add_chunk_sizes(*_read_inputs(spark, data_dir))
    counts = materialize(sizes.select("batch_id", "chunk_id", "words", error))
    failed_chunk_id = when(col("error").isNotNull(), col("chunk_id"))
    is_valid = count("error") == 0
    batches = counts.groupBy("batch_id").agg(
        when(is_valid, "ok").otherwise("failed").alias("status"),
        F.min(failed_chunk_id).alias("failed_chunk_id"),
        min_by("error", failed_chunk_id).alias("error"),
        when(is_valid, F.sum("words")).alias("words"),
    )
    failed_batches = batches.where(col("status") == "failed").select("batch_id")
    valid_counts = salted_lookup(
        counts, failed_batches, ["batch_id"], "chunk_id", "left_anti"
    ).drop("error")
    Workspace(spark, output_dir).publish("word_counts", valid_counts)
    return batches


def merged_chunk_text(
    spark: SparkSession, data_dir: str, segment_lines: int = 50
) -> DataFrame:
    """Concatenate each chunk's uppercased lines, split into segments to limit row size."""
    return merge_segments(*_read_inputs(spark, data_dir), segment_lines)


def archive_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line number and byte range of each line in its batch's merged text."""
    return compute_line_offsets(*_read_inputs(spark, data_dir))


def heavy_chunk_report(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Rank chunks that exceed ``factor`` times the mean line count and report their line share."""
    columns = ["chunk_id", "batch_id", "lines", "words", "byte_count"]
    sizes = add_chunk_sizes(*_read_inputs(spark, data_dir)).select(*columns)
    return find_skewed_chunks(sizes, factor).select(*columns, "line_share", "size_rank")


def chunk_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a delivery for unlisted or empty chunks and missing or null lines before a run."""
    return audit_delivery(*_read_inputs(spark, data_dir))


def approx_chunk_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chunk size percentiles in lines and bytes, to size workers for typical chunks."""
    sizes = add_chunk_sizes(*_read_inputs(spark, data_dir)).withColumnRenamed(
        "byte_count", "bytes"
    )
    measures = sizes.unpivot([], ["lines", "bytes"], "measure", "chunk_size")
    max_size = F.max("chunk_size").alias("largest")
    return estimate_percentiles(measures, "measure", "chunk_size", max_size)


def _count_words(line: str) -> int:
    if num_words := len(line.split()):
        return num_words
    raise ValueError("no words")


COUNT_WORDS = RowStep(_count_words, "bigint")


def tolerant_row_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step: RowStep = COUNT_WORDS,
    result_column: str = "words",
) -> DataFrame:
    """Apply a Python function to each line with retries, recording final failures in ``error``.

    The default step counts words and fails on blank lines.
    Writes all rows to ``results`` and copies the failed rows to ``failures``.
    """
    output = Workspace(spark, output_dir)
    lines = (
        read_table(spark, data_dir, "chunk_lines").select(*LINE_KEY, "line").distinct()
    )
    processed_lines = apply_step(lines, step, ["line"], result_column)
    columns = [*LINE_KEY, result_column, "error", "attempts"]
    results = output.publish("results", processed_lines.select(*columns))
    output.publish("failures", results.where(col("error").isNotNull()))
    return results


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "chunks"), read_table(
        spark, data_dir, "chunk_lines"
    )
