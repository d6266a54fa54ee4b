"""Approximate percentiles from mergeable sketches, for groups too large to sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit, percentile_approx

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / ACCURACY.
ACCURACY = 2000


def estimate_percentiles(
    df: DataFrame, group_col: str, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and ``percentile``, with its estimate and any extra aggregates."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(value_col, fractions, ACCURACY).alias(value_col)
    aggregated_df = df.groupBy(group_col).agg(estimates, *extra_aggs)
    pairs = arrays_zip(lit(list(PERCENTILES)).alias("percentile"), value_col)
    return aggregated_df.select(
        group_col, inline(pairs), *aggregated_df.drop(group_col, value_col).columns
    )
