"""Jobs for the calculator agent, which must use its tools for all arithmetic.

The model is pluggable and defaults to replaying the ``agent_replies`` log. Jobs checkpoint each
run's state, including turns and tool results, to ``passes``. A rerun skips checkpointed work and
resumes the runs that received no reply.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    when,
)

from tallyloom.functions.arrays import last, length
from tallyloom.functions.scores import is_finite
from tallyloom.operators.agent import (
    ANSWERED,
    MAX_REPLY_TOKENS,
    NO_REPLY,
    OPEN,
    Agent,
    AgentLoop,
    RecordedTurnModel,
    RunModel,
    TurnModel,
    answer,
    failure,
    final_text,
    get_logged_calls,
    replay_runs,
    build_request_messages,
    successful_tool_results,
    build_transcripts,
)
from tallyloom.operators.function_tools import as_tool
from tallyloom.operators.tools import Tool, add, multiply, run_tools, get_result_value
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table

# System prompt for the calculator agent.
INSTRUCTIONS = "You are a calculator. Use the tools; never do mental math."

TOOLS = (add, multiply)
ARITHMETIC_TOOL_NAMES = [tool.name for tool in TOOLS]
STRICT_CALCULATOR = Agent(INSTRUCTIONS, TOOLS, max_turns=5, stop_on_error=True)
PACKAGED_CALCULATOR = Agent(INSTRUCTIONS, TOOLS, max_turns=6)

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
GROUNDING_TOLERANCE = 1e-6


def read_calculator_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calculator requests as runs (run_id, prompt, max_turns)."""
    requests = read_table(spark, data_dir, "agent_requests").where(
        col("entry") == "calculator"
    )
    return requests.select(
        "run_id", col("question").alias("prompt"), col("max_steps").alias("max_turns")
    )


def calculator_agent_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
) -> DataFrame:
    """Run the strict tool loop on every question, using each request's step limit.

    Calling an unknown tool or passing invalid arguments ends the run with 'tool_error'.
    """
    return _run_strict_calculator(spark, data_dir, output_dir, model).select(
        "run_id",
        "status",
        answer().alias("answer"),
        length("turns").alias("turns"),
        length(successful_tool_results(*ARITHMETIC_TOOL_NAMES)).alias("tool_calls"),
        last(successful_tool_results(*ARITHMETIC_TOOL_NAMES)).alias("last_result"),
    )


def agent_transcripts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
) -> DataFrame:
    """Return the transcript of each strict-loop run: question, turns and tool results."""
    return build_transcripts(
        _run_strict_calculator(spark, data_dir, output_dir, model),
        ARITHMETIC_TOOL_NAMES,
    )


def agent_pending_turns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next request for each run awaiting a reply, and return its content blocks.

    Writes one JSON line per run to ``request_batch``, containing the system prompt, tool schemas
    and message history. The model's previous turns are included in full.
    """
    pending = _run_strict_calculator(spark, data_dir, None, None).where(
        col("status") == NO_REPLY
    )
    requests = pending.select(
        "run_id",
        (length("turns") + 1).alias("next_step"),
        lit(INSTRUCTIONS).alias("system"),
        parse_json(lit(json.dumps([tool.schema for tool in TOOLS]))).alias("tools"),
        lit(MAX_REPLY_TOKENS).alias("max_tokens"),
        build_request_messages(ARITHMETIC_TOOL_NAMES).alias("messages"),
    )
    position_cols = (col(name).cast("long") for name in ("message_no", "block_no"))
    return (
        Workspace(spark, output_dir)
        .publish("request_batch", requests, "json")
        .select(
            "run_id", "next_step", posexplode("messages").alias("message_no", "message")
        )
        .select("*", posexplode("message.content").alias("block_no", "block"))
        .select("run_id", *position_cols, "next_step", "message.role", "block.*")
    )


def calculator_packaged_agent_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
    tools: Sequence[Tool | Callable] = TOOLS,
) -> DataFrame:
    """Run the packaged agent on every question for up to six turns, feeding back tool errors.

    ``answer`` is the model's summary, or the error if the summary is empty. ``tools`` may be plain
    functions and may have different return types.
    """
    agent = replace(PACKAGED_CALCULATOR, tools=[as_tool(tool) for tool in tools])
    model = model or RecordedTurnModel(read_table(spark, data_dir, "agent_replies"))
    loop = AgentLoop(agent, model, Workspace(spark, output_dir).table("passes"))
    summary = coalesce(final_text(), lit(""))
    error = coalesce(failure(), lit(""))
    return loop.run(read_calculator_runs(spark, data_dir).drop("max_turns")).select(
        "run_id",
        summary.alias("summary"),
        error.alias("error"),
        when(summary != "", summary).otherwise(error).alias("answer"),
        length("turns").alias("attempts"),
        length("results").alias("tool_calls"),
        length(array_compact("results.error")).alias("failed_calls"),
    )


def agent_loop_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Simulate a crash: stop the packaged agent after ``stop_after`` steps, then resume it.

    The loop runs one step per pass, as it would with a live model, and checkpoints every pass.
    The restarted loop recovers its state from the output directory alone.
    """
    output = Workspace(spark, output_dir)
    model = RecordedTurnModel(
        read_table(spark, data_dir, "agent_replies"), steps_per_pass=1
    )
    runs = read_calculator_runs(spark, data_dir).drop("max_turns")
    loop = AgentLoop(PACKAGED_CALCULATOR, model, output.table("passes"))
    interrupted_state = loop.run(runs, max_passes=stop_after).select(
        "run_id",
        (col("status") == OPEN).alias("open_at_stop"),
        length("turns").alias("turns_before"),
    )

    final_state = AgentLoop(PACKAGED_CALCULATOR, model, output.table("passes")).resume()
    return final_state.join(interrupted_state, "run_id").select(
        "run_id",
        "open_at_stop",
        "turns_before",
        (length("turns") - col("turns_before")).alias("turns_after"),
        "status",
        answer().alias("answer"),
        successful_tool_results(*ARITHMETIC_TOOL_NAMES).alias("results"),
    )


def tool_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and execute every logged calculator tool call, returning errors as values."""
    turn_log = read_table(spark, data_dir, "agent_replies")
    calls = get_logged_calls(read_calculator_runs(spark, data_dir), turn_log)
    results = run_tools(calls, TOOLS).drop("input", "faults")
    results = results.withColumn(
        "result", get_result_value(col("result"), ARITHMETIC_TOOL_NAMES)
    )
    return results.withColumnsRenamed({"id": "tool_use_id", "name": "tool"})


def calculator_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the last number in each answer matches the run's last successful tool result."""
    runs = read_calculator_runs(spark, data_dir).drop("max_turns")
    state = replay_runs(
        PACKAGED_CALCULATOR, runs, read_table(spark, data_dir, "agent_replies")
    )
    without_commas = F.replace(final_text(), lit(","), lit(""))
    numbers = regexp_extract_all(without_commas, lit(NUMBER_PATTERN), 0)

    tool_result = col("last_result")
    stated_value = col("stated")
    tolerance = GROUNDING_TOLERANCE * greatest(lit(1.0), F.abs(tool_result))
    verdict = (
        when(tool_result.isNull(), "no_tools")
        .when(stated_value.isNull(), "no_number")
        .when(
            is_finite(tool_result) & (F.abs(stated_value - tool_result) <= tolerance),
            "grounded",
        )
        .otherwise("mismatch")
    )
    return (
        state.where(col("status") == ANSWERED)
        .select(
            "run_id",
            last(successful_tool_results(*ARITHMETIC_TOOL_NAMES)).alias("last_result"),
            last(numbers).cast("double").alias("stated"),
        )
        .withColumn("verdict", verdict)
    )


def _run_strict_calculator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: TurnModel | RunModel | None,
) -> DataFrame:
    model = model or RecordedTurnModel(read_table(spark, data_dir, "agent_replies"))
    loop = AgentLoop(
        STRICT_CALCULATOR, model, Workspace(spark, output_dir).table("passes")
    )
    return loop.run(read_calculator_runs(spark, data_dir))
