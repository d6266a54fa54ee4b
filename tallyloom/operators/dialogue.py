"""Extract exchanges from stored conversations and summarize the memory preceding each message.

An *exchange* is a message with its answer: (run_id, conv_id, sent_at, message, answer).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    transform,
)

from tallyloom.functions.arrays import length
from tallyloom.functions.checksum import PERIOD, crc32_contribution
from tallyloom.operators.agent import final_text
from tallyloom.operators.memory import CHAT_ORDER, exchange_entries
from tallyloom.operators.ordering import (
    BLOCK_COLUMN,
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.session import materialize

EXCHANGES_SCHEMA = "run_id bigint, conv_id bigint, sent_at timestamp_ntz, message string, answer string"


def extract_exchanges(state: DataFrame) -> DataFrame:
    """Return one exchange per chat run. The answer is empty if the run has no final turn."""
    answer = coalesce(final_text(), lit("")).alias("answer")
    message = col("prompt").alias("message")
    return state.select("run_id", "conv_id", "sent_at", message, answer)


def add_memory_stats(exchanges: DataFrame) -> DataFrame:
    """Compute stats for the memory before each exchange without building the full history.

    Adds ``memory_entries``, ``memory_answers``, and the ``memory_bytes`` and CRC-32
    ``memory_checksum`` of the entries formatted as ``role: content`` lines.
    """

    def format_entry(entry: Column) -> Column:
        return concat(entry["role"], lit(": "), entry["content"], lit("\n"))

    entries = exchange_entries()
    text = array_join(transform(entries, format_entry), "")
    exchange_stats = exchanges.withColumns(
        {"entries": length(entries), "size": octet_length(text), "crc": crc32(text)}
    )
    blocks = assign_blocks_by_range(
        exchange_stats.drop("message"), ["conv_id"], CHAT_ORDER
    )
    increments = {
        "memory_entries": col("entries"),
        "memory_answers": col("entries") - 1,
        "memory_bytes": col("size"),
    }
    with_offsets = add_exclusive_prefix_sums(
        blocks.withColumn("part", col(BLOCK_COLUMN)),
        ["conv_id"],
        CHAT_ORDER,
        increments,
    )

    # Shift each CRC back to the start of the conversation so any prefix can be combined with XOR.
    shifted_crc = crc32_contribution(
        "crc", pmod(-col("memory_bytes") - col("size"), lit(PERIOD))
    )
    contributions = materialize(
        with_offsets.withColumn("share", shifted_crc).withColumnRenamed(
            "part", BLOCK_COLUMN
        )
    )
    with_prefix_xor = add_exclusive_prefix_sums(
        contributions, ["conv_id"], CHAT_ORDER, {"folded": col("share")}, xor=True
    )
    with_checksum = with_prefix_xor.withColumn(
        "memory_checksum", crc32_contribution("folded", "memory_bytes")
    )
    return with_checksum.drop("entries", "size", "crc", "share", "folded")
