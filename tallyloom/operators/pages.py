"""Pagination for building, shuffling and storing long lists.

A page holds at most ``PAGE_SIZE`` consecutive elements. It is small enough to fit in one row, so a
list of any length can be distributed across as many tasks as it has pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, shiftright, when

from tallyloom.session import task_count

PAGE_BITS = 9
PAGE_SIZE = 1 << PAGE_BITS


def page_index(position: Column | str) -> Column:
    """Return the index of the page containing a position."""
    return shiftright(position, PAGE_BITS)


def page_numbers(count: Column) -> Column:
    """Return the page numbers covering positions 0 to ``count - 1``, or null if there are none."""
    return when(count > 0, sequence(lit(0), page_index(count.cast("long") - 1)))


def explode_pages(df: DataFrame, keys: Sequence[str], count: Column) -> DataFrame:
    """Explode each row into one row per page covering positions 0 to ``count - 1``.

    Adds ``page_no`` and the page's ``positions``. The partition count is fixed because the rows are
    tiny, so adaptive query execution would otherwise coalesce all downstream work into one task.
    """
    pages_df = df.withColumn("page_no", explode(page_numbers(count)))
    page_start = col("page_no") * PAGE_SIZE
    positions = sequence(page_start, least(page_start + PAGE_SIZE, count) - 1)
    partitioned_df = pages_df.repartition(task_count(df.sparkSession), *keys, "page_no")
    return partitioned_df.withColumn("positions", positions)


def explode_positions(
    df: DataFrame, keys: Sequence[str], count: Column, position_col: str
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``position_col``."""
    pages_df = explode_pages(df, keys, count)
    return pages_df.withColumn(position_col, explode("positions")).drop(
        "page_no", "positions"
    )
