"""Streaming job that archives lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, upper

from tallyloom.functions.text import line_count, word_count
from tallyloom.operators.chunks import LINE_KEY, chunk_pages
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.sources.store import Buckets, Workspace
from tallyloom.sources.tables import SCHEMAS, stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    append_new_rows,
    merge_into,
    process_available,
)
from tallyloom.streaming.keyed_input import KeyedInput

ARCHIVED_LINES_SCHEMA = f"batch_id bigint, {SCHEMAS['chunk_lines']}"
CHUNK_DELTAS_SCHEMA = (
    "batch_id bigint, chunk_id bigint, chunks_seen bigint, lines bigint, words bigint"
)
SUMMARIES_SCHEMA = "batch_id bigint, chunks_seen bigint, lines bigint, words bigint"


def stream_text_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Uppercase and archive each incoming line exactly once, updating the totals per ``batch_id``.

    Writes ``archived_lines``, ``summaries`` and ``chunk_gains``. ``chunk_gains`` holds each
    micro-batch's per-chunk deltas, which also identify the chunks already counted.
    """
    output = Workspace(spark, output_dir)
    archive_table = output.table(
        "archived_lines", ARCHIVED_LINES_SCHEMA, by_day_of="written_at"
    )
    deltas_table = output.table("chunk_gains", CHUNK_DELTAS_SCHEMA)
    summaries_table = output.table("summaries", SUMMARIES_SCHEMA, keys=["batch_id"])
    chunks = KeyedInput(data_dir, "chunks", "chunk_id", output)
    measures = ["chunks_seen", "lines", "words"]

    def aggregate_summaries(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        line_struct = struct("line_no", upper("line").alias("line"), "written_at")
        pages = chunk_pages(
            chunks.rows_for(batch_df).select("chunk_id", "batch_id"),
            batch_df,
            line_struct,
        )
        uppercased = pages.select("batch_id", "chunk_id", inline("lines"))
        new_lines = append_new_rows(archive_table, uppercased, batch_number, LINE_KEY)
        previous_deltas = read_matching_rows(
            deltas_table, new_lines, ["chunk_id"], before=batch_number
        )
        seen_chunks = previous_deltas.where(col("chunks_seen") == 1)
        deltas = (
            new_lines.groupBy("batch_id", "chunk_id")
            .agg(
                F.sum(line_count("line")).alias("lines"),
                F.sum(word_count("line")).alias("words"),
            )
            .join(
                seen_chunks.select("chunk_id", lit(True).alias("seen")),
                "chunk_id",
                "left",
            )
            .withColumn("chunks_seen", col("seen").isNull().cast("long"))
            .select("batch_id", "chunk_id", *measures)
        )
        deltas = deltas_table.append(
            deltas, batch_number, Buckets.for_rows(new_lines, "chunk_id")
        )
        merge_into(
            summaries_table, deltas.drop("chunk_id"), batch_number, aggregate_summaries
        )

    process_available(
        stream_table(spark, data_dir, "chunk_lines", batch_bytes), output, process_batch
    )
    return summaries_table.read()
