"""Streaming job that scores numeric values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyloom.plans.enrichment import VALUE_KEY, score_values
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    append_new_rows,
    merge_into,
    process_available,
)

SCORES_SCHEMA = (
    "run_id bigint, pos bigint, submitted_at timestamp_ntz, domain string, score double"
)
PROGRESS_SCHEMA = """run_id bigint, enriched bigint, finite_scores bigint, min_score double,
    max_score double"""


def stream_enrich_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Score each incoming value exactly once and incrementally update each run's progress.

    Writes ``scores`` and ``progress``. The min and max in ``progress`` cover finite scores only.
    """
    output = Workspace(spark, output_dir)
    scores_table = output.table("scores", SCORES_SCHEMA, by_day_of="submitted_at")
    progress_table = output.table("progress", PROGRESS_SCHEMA, keys=["run_id"])

    def aggregate_progress(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.sum("enriched").alias("enriched"),
            F.sum("finite_scores").alias("finite_scores"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        is_finite = col("domain") == "finite"
        deltas = append_new_rows(
            scores_table, batch_df.distinct(), batch_number, VALUE_KEY
        ).select(
            "run_id",
            lit(1).alias("enriched"),
            is_finite.cast("long").alias("finite_scores"),
            when(is_finite, col("score")).alias("min_score"),
            when(is_finite, col("score")).alias("max_score"),
        )
        merge_into(progress_table, deltas, batch_number, aggregate_progress)

    values = stream_table(spark, data_dir, "value_items", batch_bytes)
    process_available(score_values(values), output, process_batch)
    return progress_table.read()
