"""Reports on the cost, plan quality and topic overlap of logged research runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    isnull,
    lit,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import length, total
from tallyloom.functions.prompts import (
    FINDING_PROMPT,
    PLAN_PROMPT,
    extract_json_array,
    prompt_hash,
)
from tallyloom.functions.strict_json import parse_string_array
from tallyloom.functions.text import render_template
from tallyloom.operators.completion import PROMPT_KEY, ask
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.research import (
    join_studies_to_runs,
    plan,
    research,
    group_runs_into_studies,
)
from tallyloom.plans.research import answered, read_runs, build_recorded_model
from tallyloom.sources.tables import read_table

JSON_WHITESPACE = " \t\n\r"


def research_run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call count, token usage and latency of each answered run.

    ``serial_ms`` is the total latency if all calls run sequentially. ``parallel_ms`` is the total
    latency if the findings are fetched concurrently.
    """
    runs = read_runs(spark, data_dir)
    finding_usage = col("findings.finding_usage")
    sequential_usage = array("plan_usage", "answer_usage")

    def sum_usage(metric: str) -> Column:
        return total(concat(sequential_usage, finding_usage)[metric])

    max_finding_ms = zeroifnull(
        array_max(transform(finding_usage["latency_ms"], zeroifnull))
    )
    return join_studies_to_runs(
        runs,
        answered(research(runs, build_recorded_model(spark, data_dir))),
        (length(sequential_usage) + length(finding_usage)).alias("calls"),
        sum_usage("input_tokens").alias("input_tokens"),
        sum_usage("output_tokens").alias("output_tokens"),
        sum_usage("latency_ms").alias("serial_ms"),
        (total(sequential_usage["latency_ms"]) + max_finding_ms).alias("parallel_ms"),
    )


def plan_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model's plan is a JSON array of exactly n strings with no extra text.

    Includes every logged reply to a plan prompt, not just the replies that runs used.
    """
    studies = group_runs_into_studies(read_runs(spark, data_dir))
    prompts = studies.select(
        prompt_hash(render_template(PLAN_PROMPT)).alias(PROMPT_KEY), "n"
    )
    successful_calls = read_table(spark, data_dir, "model_calls").where(
        col("reply").isNotNull()
    )
    calls = successful_calls.select(
        "call_id", PROMPT_KEY, "model_name", "reply"
    ).distinct()
    plans = salted_lookup(calls, prompts, [PROMPT_KEY], "call_id", "inner")
    plans = plans.withColumn(
        "elements", parse_string_array(extract_json_array("reply"))
    )
    verdict = (
        when(col("elements").isNull() | exists("elements", isnull), "unreadable")
        .when(length("elements") != col("n"), "wrong_count")
        .when(
            btrim("reply", lit(JSON_WHITESPACE)) != extract_json_array("reply"),
            "extra_text",
        )
        .otherwise("exact")
    )
    counts = plans.groupBy("model_name", verdict.alias("verdict")).agg(
        count("*").alias("calls")
    )
    calls_per_model = F.sum("calls").over(Window.partitionBy("model_name"))
    return counts.withColumn("call_share", col("calls") / calls_per_model)


def shared_research_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics planned by multiple runs and the calls and tokens saved by deduplicating them."""
    model = build_recorded_model(spark, data_dir)
    shared_topics = (
        plan(group_runs_into_studies(read_runs(spark, data_dir)), model)
        .select("question", "n", "runs", explode("topics").alias("topic"))
        .groupBy("topic", "question", "n", "runs")
        .count()
        .groupBy("topic")
        .agg(
            F.sum("runs").alias("runs"),
            count_distinct("question").alias("questions"),
            (F.sum(col("runs") * col("count")) - 1).alias("saved_calls"),
        )
        .where(col("runs") > 1)
    )
    tokens_per_call = total(
        array("finding_usage.input_tokens", "finding_usage.output_tokens")
    )
    saved_tokens = when(
        col("finding").isNotNull(), col("saved_calls") * tokens_per_call
    )
    findings = ask(shared_topics, render_template(FINDING_PROMPT), model, "finding")
    return findings.select(*shared_topics.columns, saved_tokens.alias("saved_tokens"))
