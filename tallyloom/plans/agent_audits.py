"""Audit reports for the calculator and chat agents, built from the turn log."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tallyloom.functions.arrays import length
from tallyloom.operators.agent import ANSWERED, get_logged_calls, add_logged_turns
from tallyloom.operators.tools import SEARCH_DOCS, SEARCH_SIGNATURE, validate_calls
from tallyloom.plans.calculator import TOOLS, read_calculator_runs
from tallyloom.plans.chat import read_non_null_messages
from tallyloom.sources.tables import read_table

AGENT_TOOLS = {
    "calculator": {tool.name: tool.signature for tool in TOOLS},
    "chat": {SEARCH_DOCS: SEARCH_SIGNATURE},
}


def agent_step_budgets(
    spark: SparkSession, data_dir: str, max_budget: int = 12
) -> DataFrame:
    """Report how many runs would finish under each turn limit, and the total turns used.

    Runs are replayed once with the largest limit and aggregated by turn count. Results for all
    smaller limits are derived from those aggregates.
    """
    turn_log = read_table(spark, data_dir, "agent_replies")
    turn_histogram = (
        add_logged_turns(_read_agent_runs(spark, data_dir), turn_log, max_budget)
        .withColumns({"taken": length("turns"), "ends": col("status") == ANSWERED})
        .groupBy("agent", "taken", "ends")
        .count()
    )
    # Ensure agents with no runs still appear in the output.
    agents = spark.range(1).select(explode(lit(list(AGENT_TOOLS))).alias("agent"))
    budget = col("budget")
    turns_taken = col("taken")
    has_answer = col("ends")
    answered = has_answer & (turns_taken <= budget)
    no_reply = ~has_answer & (turns_taken < budget)

    def weighted_sum(value: Column) -> Column:
        return zeroifnull(F.sum(col("count") * value.cast("long")))

    return (
        turn_histogram.unionByName(agents, allowMissingColumns=True)
        .withColumn("budget", explode(sequence(lit(1).cast("long"), lit(max_budget))))
        .groupBy("agent", "budget")
        .agg(
            weighted_sum(answered).alias("answered"),
            weighted_sum(no_reply).alias("no_reply"),
            weighted_sum(~answered & ~no_reply).alias("exhausted"),
            weighted_sum(least(turns_taken, budget)).alias("turns"),
        )
    )


def tool_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's logged tool calls by tool and outcome, to find tools the model misuses.

    The outcome is 'ok', 'bad arguments', or 'unknown tool' if the agent has no tool with that name.
    """
    turn_log = read_table(spark, data_dir, "agent_replies")
    runs = _read_agent_runs(spark, data_dir)

    def get_call_outcomes(agent: str) -> DataFrame:
        calls = get_logged_calls(runs.where(col("agent") == agent), turn_log)
        return validate_calls(calls, AGENT_TOOLS[agent]).select(
            "run_id",
            lit(agent).alias("agent"),
            col("name").alias("tool"),
            coalesce("error", lit("ok")).alias("outcome"),
        )

    return (
        reduce(DataFrame.unionByName, map(get_call_outcomes, AGENT_TOOLS))
        .groupBy("agent", "tool", "outcome")
        .agg(count("*").alias("calls"), count_distinct("run_id").alias("runs"))
    )


def _read_agent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    calculator_runs = read_calculator_runs(spark, data_dir).select(
        "run_id", lit("calculator")
    )
    chat_runs = read_non_null_messages(spark, data_dir).select("run_id", lit("chat"))
    return calculator_runs.union(chat_runs).toDF("run_id", "agent")
