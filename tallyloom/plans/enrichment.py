"""Jobs that compute scores for each run's list of numeric values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyloom.functions.arrays import length
from tallyloom.functions.scores import log_score, classify_score_domain
from tallyloom.operators.ordering import collect_ordered_values
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table

VALUE_KEY = ["run_id", "pos"]

log = logging.getLogger(__name__)


def score_values(values: DataFrame) -> DataFrame:
    """Replace column ``x`` with its ``domain`` and ``score``."""
    x = col("x")
    return values.withColumns(
        {"domain": classify_score_domain(x), "score": log_score(x)}
    ).drop("x")


def enrich_values_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each submitted value, preserving its position within the run.

    Invalid values do not fail the job: ``domain`` explains why a score is null, infinite or NaN.
    Writes ``scores`` and a single-row ``report`` with the number of enriched values.
    """
    output = Workspace(spark, output_dir)
    values = read_table(spark, data_dir, "value_items").select(*VALUE_KEY, "x")
    scores = output.publish("scores", score_values(values.dropDuplicates(VALUE_KEY)))
    report = output.publish("report", scores.agg(count("*").alias("enriched")))
    log.info("enriched %d values", report.first()["enriched"])
    return scores


def enrich_ordered_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each run's scores into an array ordered by position, regardless of arrival order."""
    values = read_table(spark, data_dir, "value_items")
    run_scores = collect_ordered_values(
        values, ["run_id"], "pos", log_score(col("x")), "scores"
    )
    return run_scores.select("run_id", length("scores").alias("enriched"), "scores")
