"""Jobs on the model call log: retries, health, and metrics for sizing timeouts and caches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    regr_slope,
    to_date,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.operators.completion import (
    CALL_TIMEOUT_MS,
    PROMPT_KEY,
    replay_attempts,
    timed_out,
)
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.percentiles import estimate_percentiles
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table

# HyperLogLog sketches with 2**16 buckets estimate cardinality with a standard error of about 0.4%.
SKETCH_BITS = 16

# Token counts are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def completion_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every logged prompt under the retry policy: two retries, five minutes per attempt.

    Writes all results to ``completions``. Permanent failures are also written to ``failures``.
    """
    output = Workspace(spark, output_dir)
    attempts = replay_attempts(read_table(spark, data_dir, "model_calls"))
    completions = output.publish("completions", attempts)
    output.publish("failures", completions.where(col("status") == "failed"))
    return completions


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, timeouts and wasted tokens per day and model.

    A call is avoidable if an earlier call to any model already answered the same prompt.
    """
    log = read_table(spark, data_dir, "model_calls")
    failed = col("reply").isNull()
    calls = log.select(
        "call_id",
        PROMPT_KEY,
        to_date("started_at").alias("call_date"),
        "model_name",
        failed.alias("failed"),
        timed_out().alias("slow"),
        (zeroifnull("input_tokens").cast("long") + zeroifnull("output_tokens")).alias(
            "tokens"
        ),
    ).distinct()
    first_replies = (
        log.where(~failed)
        .groupBy(PROMPT_KEY)
        .agg(F.min("call_id").alias("answered_by"))
    )
    avoidable = col("answered_by") < col("call_id")
    return (
        salted_lookup(calls, first_replies, [PROMPT_KEY], "call_id")
        .groupBy("call_date", "model_name")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_if("slow").alias("slow_calls"),
            count_if(avoidable).alias("avoidable_calls"),
            F.sum("tokens").alias("tokens"),
            F.sum(when(avoidable, col("tokens")).otherwise(0)).alias(
                "avoidable_tokens"
            ),
        )
    )


def approx_distinct_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct answered prompts to size the reply cache."""
    daily_sketches = (
        _read_calls_with_replies(spark, data_dir)
        .groupBy(to_date("started_at").alias("call_date"))
        .agg(hll_sketch_agg(xxhash64(PROMPT_KEY), SKETCH_BITS).alias("sketch"))
    )
    # An unpartitioned window is safe here because there is only one sketch per day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("call_date"))
    return daily_sketches.select(
        "call_date",
        hll_sketch_estimate("sketch").alias("prompts"),
        hll_sketch_estimate(cumulative_sketch).alias("prompts_so_far"),
    )


def approx_call_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency percentiles of each model's successful calls, for tuning timeouts."""
    latency = col("latency_ms").cast("long")
    calls = (
        _read_calls_with_replies(spark, data_dir)
        .select("call_id", "model_name", latency)
        .dropna()
        .distinct()
    )
    estimates = estimate_percentiles(
        calls, "model_name", "latency_ms", count("*").alias("calls")
    )
    return estimates.select("model_name", "percentile", "calls", "latency_ms")


def call_latency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress latency on token counts for each model, and predict the latency of every call.

    Excludes failed, timed-out and incompletely logged calls. Writes ``latency_coefficients``.
    """
    calls = (
        _read_calls_with_replies(spark, data_dir)
        .where(col("latency_ms") <= CALL_TIMEOUT_MS)
        .select("call_id", "model_name", "input_tokens", "output_tokens", "latency_ms")
        .dropna()
        .distinct()
    )
    coefficients = Workspace(spark, output_dir).publish(
        "latency_coefficients", fit_latency(calls)
    )
    predicted_ms = (
        col("base_ms")
        + col("ms_per_input_token") * col("input_tokens")
        + col("ms_per_output_token") * col("output_tokens")
    )
    return salted_lookup(calls, coefficients, ["model_name"], "call_id").select(
        "call_id",
        "model_name",
        col("latency_ms").cast("long"),
        predicted_ms.alias("expected_ms"),
    )


def fit_latency(calls: DataFrame) -> DataFrame:
    """Fit a least-squares latency regression per model in a single pass, using mergeable moments.

    The output-token slope is fitted on the residuals of output tokens regressed on input tokens.
    A predictor that is constant, or fully explained by the other, gets a slope of 0.
    """
    x = "input_tokens"
    z = "output_tokens"
    y = "latency_ms"

    def slope_on_x(column: str) -> Column:
        return zeroifnull(regr_slope(column, x))

    def partial_covariance(a: str, b: str) -> Column:
        return covar_pop(a, b) - slope_on_x(a) * covar_pop(x, b)

    residual_variance = partial_covariance(z, z)
    has_residual_variance = residual_variance > COLLINEARITY_TOLERANCE * var_pop(z)
    residual_slope = try_divide(partial_covariance(z, y), residual_variance)
    output_slope = when(has_residual_variance, residual_slope).otherwise(0)
    input_slope = slope_on_x(y) - output_slope * slope_on_x(z)
    return calls.groupBy("model_name").agg(
        count("*").alias("calls"),
        (avg(y) - input_slope * avg(x) - output_slope * avg(z)).alias("base_ms"),
        input_slope.alias("ms_per_input_token"),
        output_slope.alias("ms_per_output_token"),
    )


def _read_calls_with_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls").where(col("reply").isNotNull())
