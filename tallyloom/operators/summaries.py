"""Compute summary statistics for a merged text from its chunks, without merging them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
    zeroifnull,
)


def summarize(chunks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``chunks``, ``failed_chunks``, ``lines``, ``words`` and ``first_line`` per group.

    ``chunks`` has one row per chunk, with ``chunk_id`` and the ``text_lines``, ``words``,
    ``byte_count`` and ``first_line`` of its text. All four are null for a failed chunk, which has
    no text. A merged text always has at least one line, but ``first_line`` is null if the text is
    empty.
    """
    has_text = col("text_lines").isNotNull()
    first_line = min_by("first_line", when(has_text, col("chunk_id")))
    merged_bytes = F.sum(col("byte_count") + 1) - 1
    return chunks.groupBy(*group_cols).agg(
        count("*").alias("chunks"),
        count_if(~has_text).alias("failed_chunks"),
        coalesce(F.sum("text_lines"), lit(1)).alias("lines"),
        zeroifnull(F.sum("words")).alias("words"),
        when(merged_bytes > 0, first_line).alias("first_line"),
    )
