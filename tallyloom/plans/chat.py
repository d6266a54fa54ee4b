"""Jobs for the documentation assistant, which answers chat messages by searching help documents.

The model is pluggable and defaults to replaying the ``agent_replies`` log.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    flatten,
    inline_outer,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.functions.arrays import length, coalesce_to_empty_array
from tallyloom.operators.agent import (
    ANSWERED,
    Agent,
    AgentLoop,
    RecordedTurnModel,
    RunModel,
    TurnModel,
    failure,
    final_text,
    add_logged_turns,
    successful_tool_results,
)
from tallyloom.operators.dialogue import (
    EXCHANGES_SCHEMA,
    add_memory_stats,
    extract_exchanges,
)
from tallyloom.operators.memory import (
    count_earlier_messages,
    build_full_memory,
    add_recent_memory,
    build_sliding_window_memory,
)
from tallyloom.operators.row_step import NULL_INPUT
from tallyloom.operators.search import Corpus, with_search_key
from tallyloom.operators.tools import (
    SEARCH_DOCS,
    SEARCH_SIGNATURE,
    validate_calls,
    search_tool,
)
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table

# System prompt for the documentation assistant.
INSTRUCTIONS = (
    "You are a friendly internal docs assistant. Use search_docs to find relevant snippets. "
    "Always cite the doc title in your final answer."
)
MAX_TURNS = 8
MAX_MEMORY_EXCHANGES = 10

RESULTS_SCHEMA = """run_id bigint, conv_id bigint, summary string, error string, attempts bigint,
    charts array<string>, code string, doc_ids array<bigint>, memory_messages bigint"""

# Takes chat runs and their conversations' earlier exchanges, and returns each run's final state.
Assistant = Callable[[DataFrame, DataFrame], DataFrame]


def build_docs_assistant(corpus: Corpus, hit_fields: Sequence[str] = ()) -> Agent:
    """Build the assistant for a corpus. Search hits include ``doc_id`` and ``hit_fields``."""
    return Agent(INSTRUCTIONS, [search_tool(corpus, hit_fields)], MAX_TURNS)


def build_chat_runs(messages: DataFrame) -> DataFrame:
    """Convert deduplicated messages to agent runs. Null messages get a turn limit of 0."""
    max_turns = when(col("message").isNull(), 0)
    return messages.withColumn("max_turns", max_turns).withColumnRenamed(
        "message", "prompt"
    )


def add_chat_outcomes(state: DataFrame) -> DataFrame:
    """Add non-null ``summary``, ``error``, ``attempts`` and ``doc_ids`` to each finished run."""
    error = when(col("prompt").isNull(), NULL_INPUT).otherwise(failure())
    return state.withColumns(
        {
            "summary": coalesce(final_text(), lit("")),
            "error": coalesce(error, lit("")),
            "attempts": length("turns"),
            "doc_ids": flatten(successful_tool_results(SEARCH_DOCS))["doc_id"],
        }
    )


def docs_chat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
    hit_fields: Sequence[str] = (),
) -> DataFrame:
    """Answer every chat message by searching the corpus in a tool loop of up to eight turns.

    A model that uses memory processes each conversation in order and receives all earlier messages
    and its own answers. A model that reads search results needs ``hit_fields``, such as title and
    body. A rerun keeps existing answers and resumes the runs that received no reply.

    Writes ``passes``, containing every turn and search result, and ``chat_results``.
    """
    output = Workspace(spark, output_dir)
    results_table = output.table("chat_results", RESULTS_SCHEMA, keys=["run_id"])
    model = model or RecordedTurnModel(read_table(spark, data_dir, "agent_replies"))
    agent = build_docs_assistant(
        Corpus(read_table(spark, data_dir, "help_docs")), hit_fields
    )

    messages = _read_messages(spark, data_dir)
    state = AgentLoop(agent, model, output.table("passes")).run(
        build_chat_runs(messages)
    )
    memory_counts = count_earlier_messages(messages).select("run_id", "memory_messages")
    outcomes = add_chat_outcomes(state.join(memory_counts, "run_id")).select(
        "run_id",
        "conv_id",
        "summary",
        "error",
        "attempts",
        array().cast("array<string>").alias("charts"),
        lit("").alias("code"),
        "doc_ids",
        "memory_messages",
    )
    return results_table.upsert(outcomes)


def continue_dialogues(
    messages: DataFrame, assistant: Assistant, output: Workspace
) -> DataFrame:
    """Answer deduplicated messages (run_id, conv_id, sent_at, message) using stored chat history.

    Upserts the results into ``exchanges``, whose logical order is (sent_at, run_id), and returns
    the full table.
    """
    exchanges_table = output.table("exchanges", EXCHANGES_SCHEMA, keys=["run_id"])
    history = exchanges_table.read(only=messages.select("conv_id").distinct())
    state = assistant(
        build_chat_runs(messages), history.join(messages, "run_id", "left_anti")
    )
    exchanges_table.upsert(extract_exchanges(state))
    return exchanges_table.read()


def chat_dialogue_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
    hit_fields: Sequence[str] = (),
) -> DataFrame:
    """Answer every conversation in order, and report each message's memory size and checksum.

    Later runs with the same ``output_dir`` continue the stored conversations. Logged answers do
    not depend on search results, so ``help_docs`` is only required with a custom ``model``.
    """
    output = Workspace(spark, output_dir)

    def run_assistant(runs: DataFrame, history: DataFrame) -> DataFrame:
        if model is None:
            return _read_logged_runs(spark, data_dir, runs)
        agent = build_docs_assistant(
            Corpus(read_table(spark, data_dir, "help_docs")), hit_fields
        )
        return AgentLoop(agent, model, output.table("passes")).run(
            runs, earlier=history
        )

    exchanges = continue_dialogues(
        read_non_null_messages(spark, data_dir), run_assistant, output
    )
    memory_cols = [
        "memory_entries",
        "memory_answers",
        "memory_bytes",
        "memory_checksum",
    ]
    return add_memory_stats(exchanges).select(
        "run_id", "conv_id", "answer", *memory_cols
    )


def chat_citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each answer cites the title of a document retrieved during its run."""
    calls = (
        _read_logged_runs(spark, data_dir, read_non_null_messages(spark, data_dir))
        .where(col("status") == ANSWERED)
        .withColumn("answer", lower(final_text()))
        .select("run_id", "answer", inline_outer(flatten("turns.calls")))
    )
    search_args = col("arguments")[SEARCH_DOCS]
    validated_calls = validate_calls(calls, {SEARCH_DOCS: SEARCH_SIGNATURE})
    keyed_calls = with_search_key(
        validated_calls, search_args["query"], search_args["max_results"]
    )
    searches = materialize(
        keyed_calls.select("run_id", "answer", "needle", "max_results")
    )

    is_cited = (col("title") != "") & contains("answer", lower("title"))
    retrieval_stats = (
        Corpus(read_table(spark, data_dir, "help_docs"))
        .with_hit_rows(searches, "run_id", ["title"])
        .select("run_id", "doc_id", when(is_cited, col("doc_id")).alias("cited"))
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("retrieved_docs"),
            sort_array(collect_list("cited")).alias("cited_doc_ids"),
        )
    )
    verdict = (
        when(col("searches") == 0, "no_search")
        .when(col("retrieved_docs") == 0, "no_hits")
        .when(length("cited_doc_ids") == 0, "uncited")
        .otherwise("cited")
    )
    return (
        searches.groupBy("run_id")
        .agg(count("needle").alias("searches"))
        .join(retrieval_stats, "run_id", "left")
        .fillna(0, ["retrieved_docs"])
        .withColumns(
            {
                "cited_doc_ids": coalesce_to_empty_array("cited_doc_ids"),
                "verdict": verdict,
            }
        )
    )


def chat_event_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every run's events to ``chat_events`` as JSON Lines, and return the rows read back.

    Each run emits a 'message' event, one 'tool_call' per call, and a final 'answer' or 'error'.
    """

    def make_event(kind: str, payload: Column, tool: Column | None = None) -> Column:
        name = lit(tool).cast("string")
        return struct(
            lit(kind).alias("kind"), name.alias("tool"), payload.alias("payload")
        )

    answer_event = when(col("status") == ANSWERED, make_event("answer", final_text()))
    events = concat(
        array(make_event("message", col("message"))),
        transform(
            flatten("turns.calls"),
            lambda c: make_event("tool_call", c["input"], c["name"]),
        ),
        array(answer_event.otherwise(make_event("error", failure()))),
    )
    event_rows = (
        _read_logged_runs(spark, data_dir, read_non_null_messages(spark, data_dir))
        .select("run_id", "conv_id", posexplode(events).alias("event_no", "event"))
        .select("run_id", col("event_no").cast("long"), "conv_id", "event.*")
    )
    return Workspace(spark, output_dir).publish("chat_events", event_rows, "json")


def chat_recent_memory(
    spark: SparkSession, data_dir: str, exchanges: int = MAX_MEMORY_EXCHANGES
) -> DataFrame:
    """Attach a sliding window of the preceding exchanges, including answers, to each message."""
    runs = _read_logged_runs(
        spark, data_dir, count_earlier_messages(read_non_null_messages(spark, data_dir))
    )
    return add_recent_memory(runs.withColumn("answer", final_text()), exchanges)


def conversation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the full preceding history to each user message in the completed conversations."""
    return build_full_memory(read_table(spark, data_dir, "conversations"))


def conversation_sliding_memory(
    spark: SparkSession, data_dir: str, remembered: int = 20
) -> DataFrame:
    """Attach the previous ``remembered`` messages to each user message in completed conversations.

    Unlike ``conversation_memory``, this scales to conversations of any length.
    """
    return build_sliding_window_memory(
        read_table(spark, data_dir, "conversations"), remembered
    )


def read_non_null_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, non-null chat messages."""
    return _read_messages(spark, data_dir).where(col("message").isNotNull())


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages").distinct()


def _read_logged_runs(
    spark: SparkSession, data_dir: str, messages: DataFrame
) -> DataFrame:
    return add_logged_turns(
        messages, read_table(spark, data_dir, "agent_replies"), MAX_TURNS
    )
