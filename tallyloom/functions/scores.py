"""Column expressions for logarithmic scoring."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, log1p, when

SCORE_SCALE = 100.0


def log_score(x: Column) -> Column:
    """Return ``100 * ln(1 + x)``, following IEEE 754 where Spark's ``log1p`` returns null."""
    return (
        when(x == -1, -math.inf)
        .when(x < -1, math.nan)
        .otherwise(log1p(x) * SCORE_SCALE)
    )


def classify_score_domain(x: Column) -> Column:
    """Classify the score of ``x`` so that downstream consumers don't need to check for NaN."""
    return (
        when(x.isNull(), "missing")
        .when(x == -1, "pole")
        .when(isnan(x) | (x < -1), "undefined")
        .when(x == math.inf, "infinite")
        .otherwise("finite")
    )


def is_finite(x: Column) -> Column:
    """Return whether ``x`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(x) < math.inf
