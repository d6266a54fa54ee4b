"""Conversation memory: the history preceding a message, oldest first, as (role, content)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    collect_set,
    flatten,
    get,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.functions.replies import message
from tallyloom.operators.ordering import (
    add_row_numbers,
    add_preceding_values,
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.operators.pages import explode_positions

CHAT_ORDER = ["sent_at", "run_id"]


def count_earlier_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``memory_messages``, the number of earlier non-null messages in the conversation."""
    blocked_df = assign_blocks_by_range(messages_df, ["conv_id"], CHAT_ORDER)
    sum_exprs = {"memory_messages": col("message").isNotNull().cast("long")}
    return add_exclusive_prefix_sums(blocked_df, ["conv_id"], CHAT_ORDER, sum_exprs)


def exchange_entries() -> Column:
    """Build a row's memory entries: its ``message`` if not null and its ``answer`` if not empty."""
    user_entry = when(col("message").isNotNull(), message("user", col("message")))
    assistant_entry = when(col("answer") != "", message("assistant", col("answer")))
    return array_compact(array(user_entry, assistant_entry))


def add_recent_memory(messages_df: DataFrame, max_exchanges: int) -> DataFrame:
    """Return the previous ``max_exchanges`` exchanges as ``memory`` for each non-null message.

    ``messages_df`` is the output of ``count_earlier_messages`` with an ``answer`` column added.
    """
    exchanges_df = messages_df.where(col("message").isNotNull()).select(
        "run_id", "conv_id", "memory_messages", exchange_entries().alias("exchange")
    )
    memory_df = add_preceding_values(
        exchanges_df,
        ["conv_id"],
        "memory_messages",
        col("exchange"),
        max_exchanges,
        "memory",
    )
    return memory_df.select("run_id", "conv_id", flatten("memory").alias("memory"))


def build_sliding_window_memory(
    conversations_df: DataFrame, window_size: int
) -> DataFrame:
    """Return each stored user message with the previous ``window_size`` messages as ``memory``."""
    order_by = ["turn", "role", "text"]
    messages_df = (
        conversations_df.where(col("turn").isNotNull())
        .select("conv_id", *order_by)
        .distinct()
    )
    numbered_df = add_row_numbers(
        assign_blocks_by_range(messages_df, ["conv_id"], order_by),
        ["conv_id"],
        order_by,
        "message_no",
    )
    entry = struct("role", col("text").alias("content"))
    return (
        add_preceding_values(
            numbered_df, ["conv_id"], "message_no", entry, window_size, "memory"
        )
        .where(col("role") == "user")
        .select("conv_id", "message_no", col("text").alias("message"), "memory")
    )


def build_full_memory(conversations_df: DataFrame) -> DataFrame:
    """Return each stored user message with all previous messages as ``memory``.

    The last memory contains the entire history, so each conversation must fit in a single row; use
    ``build_sliding_window_memory`` if it might not. Output size is quadratic in conversation
    length, and that part of the work is distributed across tasks.
    """
    entry = struct("turn", "role", col("text").alias("content"))
    sorted_entries = transform(
        sort_array(collect_set(entry)), lambda item: item.dropFields("turn")
    )
    histories_df = (
        conversations_df.where(col("turn").isNotNull())
        .groupBy("conv_id")
        .agg(sorted_entries.alias("history"))
    )
    position = col("message_no").cast("int")
    current = get("history", position)
    return (
        explode_positions(
            histories_df, ["conv_id"], array_size("history"), "message_no"
        )
        .where(current["role"] == "user")
        .select(
            "conv_id",
            "message_no",
            current["content"].alias("message"),
            F.slice("history", 1, position).alias("memory"),
        )
    )
