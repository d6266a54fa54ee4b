"""Agents whose tools are plain Python functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, inline, lit, transform, when

from tallyloom.functions.replies import reply_text
from tallyloom.operators.agent import (
    Agent,
    AgentLoop,
    RecordedTurnModel,
    RunModel,
    TurnModel,
    failure,
    final_text,
)
from tallyloom.operators.function_tools import as_tool
from tallyloom.operators.live_agent import CALL_POSITION_KEY, LiveRunModel
from tallyloom.operators.rehearsal import RehearsedCrash, crashes, replaying_turns
from tallyloom.operators.search import DOCUMENT_FIELDS, Corpus
from tallyloom.operators.service import Service
from tallyloom.operators.tools import (
    CallPlace,
    Tool,
    result_schema,
    run_tools,
    get_result_value,
)
from tallyloom.plans.calculator import (
    ARITHMETIC_TOOL_NAMES,
    PACKAGED_CALCULATOR,
    read_calculator_runs,
)
from tallyloom.plans.chat import build_docs_assistant, read_non_null_messages
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


class Message(TypedDict):
    role: str
    content: str


@dataclass(frozen=True)
class Summary:
    chunks: int
    lines: int
    words: int


# Tools used by the jobs below. Their docstrings are sent to the model as tool descriptions.
def add(a: float, b: float) -> float:
    """Add two numbers."""
    return a + b


def multiply(a: float, b: float) -> float:
    """Multiply two numbers."""
    return a * b


def open_page(query: str) -> str:
    """Open a page outside the documentation."""
    raise ConnectionError("offline")


def chat(message: str, memory: list[Message]) -> list[Message]:
    """Add a user's message to the history of a conversation."""
    return [*memory, Message(role="user", content=message)]


def tally(chunks: list[list[str]]) -> Summary:
    """Count the chunks, lines and words of a text that is given as chunks of lines."""
    text = "\n".join(line for lines in chunks for line in lines)
    return Summary(len(chunks), 1 + text.count("\n"), len(text.split()))


def run_with_tools(
    agent: Agent,
    runs: DataFrame,
    tools: Sequence[Tool | Callable],
    model: TurnModel | RunModel,
    workspace: Workspace,
) -> DataFrame:
    """Run an agent with the given tools or functions on runs (run_id, prompt); return their state.

    Writes every turn and tool result to ``passes``, and each run's answer or error to ``outcomes``.
    """
    agent_with_tools = replace(agent, tools=[as_tool(tool) for tool in tools])
    state_df = AgentLoop(agent_with_tools, model, workspace.table("passes")).run(runs)
    outcomes_df = state_df.select(
        "run_id", final_text().alias("answer"), failure().alias("error")
    )
    workspace.table("outcomes", keys=["run_id"]).upsert(outcomes_df)
    return state_df


def function_tool_agent_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
) -> DataFrame:
    """Run the calculator and the chat assistant with the same tools and return all tool calls.

    The tools are three plain functions and the corpus search, and their result types differ. A
    call that is malformed or raises is returned to the model as an error. Each agent writes the
    ``run_with_tools`` tables to a subdirectory named after it.
    """
    workspace = Workspace(spark, output_dir)
    model = model or RecordedTurnModel(read_table(spark, data_dir, "agent_replies"))
    assistant = build_docs_assistant(
        Corpus(read_table(spark, data_dir, "help_docs")), DOCUMENT_FIELDS
    )
    tools = [add, multiply, *assistant.tools, open_page]

    def run_agent(name: str, agent: Agent, runs: DataFrame) -> DataFrame:
        state_df = run_with_tools(
            agent, runs, tools, model, Workspace(spark, f"{workspace.path}/{name}")
        )
        return state_df.select(lit(name).alias("agent"), "run_id", inline("results"))

    questions_df = read_calculator_runs(spark, data_dir).drop("max_turns")
    messages_df = read_non_null_messages(spark, data_dir).select(
        "run_id", col("message").alias("prompt")
    )
    tool_calls_df = run_agent("calculator", PACKAGED_CALCULATOR, questions_df).union(
        run_agent("chat", assistant, messages_df)
    )
    documents = transform("result.search_docs", lambda hit: hit.dropFields("doc_id"))
    return tool_calls_df.select(
        "agent",
        "run_id",
        "step",
        "block_no",
        col("name").alias("tool"),
        coalesce("result.add", "result.multiply").alias("result_number"),
        documents.alias("result_docs"),
        "error",
    )


def call_tools(
    calls_df: DataFrame,
    key: str,
    tools: Sequence[Tool | Callable],
    workspace: Workspace,
) -> DataFrame:
    """Validate and execute calls (key, name, input) and upsert the outcomes into ``tool_calls``."""
    outcomes_df = run_tools(calls_df, [as_tool(tool) for tool in tools])
    return workspace.table("tool_calls", keys=[key]).upsert(outcomes_df)


def object_argument_tool_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 'chat' and 'tally' submissions as tool calls with structured arguments and results.

    Calls with invalid arguments are not executed; ``faults`` holds the JSON Pointer of each
    invalid argument. Writes ``tool_calls``.
    """
    tools = [chat, tally]
    calls_df = (
        read_table(spark, data_dir, "run_inputs")
        .select(
            "submission_id", col("entry").alias("name"), col("inputs").alias("input")
        )
        .where(col("name").isin([tool.__name__ for tool in tools]))
        .distinct()
    )
    return call_tools(
        calls_df, "submission_id", tools, Workspace(spark, output_dir)
    ).select(
        "submission_id",
        col("name").alias("entry"),
        "faults",
        "error",
        col("result.chat").alias("history"),
        col("result.tally").alias("summary"),
    )


def run_call_by_call(
    agent: Agent,
    runs: DataFrame,
    tools: Sequence[Tool | Callable],
    service: Service,
    store_dir: str,
) -> DataFrame:
    """Run an agent on runs (run_id, prompt), persisting each turn and tool call before the next.

    Writes ``calls`` and the ``run_with_tools`` tables. Returns the stored calls for these runs,
    where a model turn is call 0 of its step. ``restored`` flags calls from a previous execution.
    """
    workspace, tools = Workspace(runs.sparkSession, store_dir), [
        as_tool(tool) for tool in tools
    ]
    model = LiveRunModel(service, workspace.table("calls"))
    model.recover()
    restored_df = model.calls(runs).select(
        *CALL_POSITION_KEY, lit(True).alias("restored")
    )
    run_with_tools(agent, runs, tools, model, workspace)
    parsed_result = from_json("result", result_schema(runs.sparkSession, tools))
    calls_df = (
        model.calls(runs)
        .join(restored_df, CALL_POSITION_KEY, "left")
        .fillna({"restored": False})
    )
    return calls_df.withColumn("result", parsed_result)


def agent_crash_replay_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate a calculator agent crash partway through a turn's tool calls, then restart it.

    Model replies are replayed from the log. On the first attempt, any tool call after the first in
    a turn crashes its task. The restart relies only on persisted state; ``restored`` flags the
    calls recovered from it.
    """
    store_dir = Workspace(spark, store_dir).path
    agent = PACKAGED_CALCULATOR
    runs_df = (
        read_calculator_runs(spark, data_dir).drop("max_turns").fillna({"prompt": ""})
    )
    service = replaying_turns(
        read_table(spark, data_dir, "agent_replies"), agent.max_turns
    )
    run_agent = partial(
        run_call_by_call, agent, runs_df, service=service, store_dir=store_dir
    )

    crashed = crashes(
        partial(run_agent, [_make_crashing_tool(add), _make_crashing_tool(multiply)])
    )
    is_model_turn = col("call_no") == 0
    return run_agent([add, multiply]).select(
        "run_id",
        "step",
        "call_no",
        when(is_model_turn, reply_text("blocks")).alias("reply_text"),
        when(~is_model_turn, col("name")).alias("tool"),
        get_result_value(col("result"), ARITHMETIC_TOOL_NAMES).alias("result"),
        "error",
        (col("restored") & crashed).alias("restored"),
    )


def _make_crashing_tool(operation: Callable[[float, float], float]) -> Tool:
    def crash_or_compute(a: float, b: float, place: CallPlace) -> float:
        if place.call_no > 1:
            raise RehearsedCrash
        return operation(a, b)

    base_tool = as_tool(operation)
    return replace(
        as_tool(crash_or_compute),
        name=base_tool.name,
        description=base_tool.description,
    )
