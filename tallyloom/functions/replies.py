"""Column expressions for parsing a single reply from a tool-calling model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    equal_null,
    lit,
    struct,
    transform,
    when,
)

from tallyloom.functions.arrays import coalesce_to_empty_array

TOOL_USE = "tool_use"


def is_final(stop_reason: Column | str) -> Column:
    """Return whether a reply ends its run: its stop reason is null or anything but ``tool_use``."""
    return ~equal_null(stop_reason, lit(TOOL_USE))


def reply_text(blocks: Column | str) -> Column:
    """Concatenate a reply's text blocks, returning '' if there are none."""
    text_blocks = F.filter(
        coalesce_to_empty_array(blocks), lambda block: block["type"] == "text"
    )
    return array_join(text_blocks["text"], "")


def extract_tool_calls(blocks: Column | str) -> Column:
    """Extract tool calls as (block_no, id, name, input), where ``block_no`` indexes all blocks."""

    def to_tool_call(block: Column, index: Column) -> Column:
        fields = [block[field].alias(field) for field in ("id", "name", "input")]
        call = struct(index.cast("long").alias("block_no"), *fields)
        return when(block["type"] == TOOL_USE, call)

    return array_compact(transform(coalesce_to_empty_array(blocks), to_tool_call))


def message(role: str, content: Column) -> Column:
    """Build a (role, content) struct for the conversation history."""
    return struct(lit(role).alias("role"), content.alias("content"))
