"""Streaming jobs that answer chat messages and maintain conversation memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    lit,
    pmod,
    reverse,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.internal import InternalFunction

from tallyloom.operators.agent import AgentLoop, RecordedTurnModel, RunModel, TurnModel
from tallyloom.operators.dialogue import EXCHANGES_SCHEMA, extract_exchanges
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.operators.search_index import IndexedCorpus
from tallyloom.plans.chat import (
    add_chat_outcomes,
    build_chat_runs,
    build_docs_assistant,
)
from tallyloom.session import materialize
from tallyloom.sources.store import Buckets, Workspace
from tallyloom.sources.tables import SCHEMAS, read_table, stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    append_new_rows,
    process_available,
)
from tallyloom.streaming.keyed_input import KeyedInput

ANSWERS_SCHEMA = """run_id bigint, conv_id bigint, summary string, error string, attempts bigint,
    doc_ids array<bigint>"""

# Memory is stored newest message first, with timestamps in microseconds.
MEMORY_STATE_SCHEMA = "messages bigint, memory array<struct<sent_at:bigint, run_id:bigint, message:string>>"
MEMORY_TABLE_SCHEMA = f"conv_id bigint, shard int, {MEMORY_STATE_SCHEMA}"


def stream_chat_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TurnModel | RunModel | None = None,
    hit_fields: Sequence[str] = (),
    store_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Answer each incoming chat message exactly once, appending a JSON line to ``answers``.

    A model that reads memory receives the full conversation history so far, including answers.
    Each micro-batch persists its turns and search results under ``passes``, so a replay does not
    repeat any requests. ``messages`` is used for deduplication, and ``exchanges`` stores messages
    with their answers, bucketed by conversation. Searches use ``search_index`` in the store.
    """
    output = Workspace(spark, output_dir)
    messages_table = output.table(
        "messages", SCHEMAS["chat_messages"], by_day_of="sent_at"
    )
    exchanges_table = output.table("exchanges", EXCHANGES_SCHEMA)
    answers_table = output.table("answers", ANSWERS_SCHEMA, file_format="json")
    corpus = IndexedCorpus(
        read_table(spark, data_dir, "help_docs"), output.store(store_dir)
    )
    agent = build_docs_assistant(corpus, hit_fields)
    reply_log = (
        None if model else KeyedInput(data_dir, "agent_replies", "run_id", output)
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        messages = append_new_rows(
            messages_table, batch_df.distinct(), batch_number, ["run_id"]
        )
        batch_model = model or RecordedTurnModel(reply_log.rows_for(messages))
        loop = AgentLoop(agent, batch_model, output.table(f"passes/{batch_number}"))
        history = (
            read_matching_rows(exchanges_table, messages, ["conv_id"], batch_number)
            if loop.reads_memory
            else None
        )
        state = loop.run(build_chat_runs(messages), earlier=history)
        exchanges_table.append(
            extract_exchanges(state),
            batch_number,
            Buckets.for_rows(messages, "conv_id"),
        )
        outcomes = add_chat_outcomes(state)
        columns = ["run_id", "conv_id", "summary", "error", "attempts", "doc_ids"]
        answers_table.append(outcomes.select(*columns), batch_number)

    process_available(
        stream_table(spark, data_dir, "chat_messages", batch_bytes),
        output,
        process_batch,
    )
    return answers_table.read()


def stream_chat_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remembered: int = 20,
    shards: int = 8,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain each conversation's message count and last ``remembered`` messages in ``memories``.

    Messages are ordered by event time, even if they arrive late. Memory is held in Spark's state
    store, so each micro-batch upserts its changes without reading the table. To mitigate skew, each
    conversation is salted into up to ``shards`` shards. There is no watermark, so every message ID
    also stays in the state indefinitely.
    """
    output = Workspace(spark, output_dir)
    memories_table = output.table(
        "memories", MEMORY_TABLE_SCHEMA, keys=["conv_id", "shard"]
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # State only advances if the micro-batch is computed, so force it even if the write is skipped.
        batch_df = materialize(batch_df)
        buckets = Buckets.for_keys("conv_id", batch_df.count())
        # Spark ignores the store's rebalance hint in stateful queries. Without this repartition,
        # each task would write to every bucket.
        batch_df = batch_df.repartitionById(buckets.folders, buckets.number.cast("int"))
        memories_table.upsert(batch_df, batch_number, buckets)

    sent_at_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
    )
    # Unlike collect_list, this keeps the state bounded. Spark 4.1 has no public API for it.
    latest_messages = InternalFunction.collect_top_k(
        struct("sent_at", "run_id", "message"), max(remembered, 1), reverse=False
    )
    updates = (
        stream_table(spark, data_dir, "chat_messages", batch_bytes)
        .dropna(subset="message")
        .dropDuplicates(["run_id"])
        .withColumns(
            {"sent_at": sent_at_micros, "shard": pmod(F.hash("run_id"), lit(shards))}
        )
        .groupBy("conv_id", "shard")
        .agg(
            count("*").alias("messages"),
            F.slice(latest_messages, 1, remembered).alias("memory"),
        )
    )
    process_available(updates, output, process_batch, "update")

    latest_first = sort_array(flatten(collect_list("memory")), asc=False)
    recent_messages = reverse(F.slice(latest_first, 1, remembered))
    memory = transform(
        recent_messages, lambda message: message.dropFields("sent_at")
    ).alias("memory")
    return (
        memories_table.read()
        .groupBy("conv_id")
        .agg(F.sum("messages").alias("messages"), memory)
    )
