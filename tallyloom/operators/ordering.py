"""Running totals, row numbering and ordered lists within groups of any size.

A window function processes an entire group in one task. These operators first split each group into
*blocks*, contiguous ranges in the group's sort order. Blocks are processed in parallel and exchange
only one row of totals each. The block number is stored in ``BLOCK_COLUMN``, which is added by
``assign_blocks_by_position`` or ``assign_blocks_by_range``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyloom.functions.arrays import collect_ordered_list
from tallyloom.session import materialize

BLOCK_COLUMN = "_block"
BLOCK_BITS = 13

Order = Sequence[Column | str]


def block_index(position: Column | str) -> Column:
    """Return a position's block index; a block spans ``2 ** BLOCK_BITS`` consecutive positions."""
    return shiftright(position, BLOCK_BITS)


def assign_blocks_by_position(df: DataFrame, position_col: str) -> DataFrame:
    """Split groups into blocks by an increasing position, without an extra pass over the data.

    Gaps do not affect correctness, but prefer ``assign_blocks_by_range`` for sparse positions.
    """
    return df.withColumn(BLOCK_COLUMN, block_index(position_col))


def assign_blocks_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition groups into evenly sized blocks, for any distribution of ``order_by``.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def add_exclusive_prefix_sums(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    sum_exprs: Mapping[str, Column],
    xor: bool = False,
) -> DataFrame:
    """Add a column per entry in ``sum_exprs``, summing it over the group's preceding rows.

    ``order_by`` must have no ties within a group, and the summed values must not be null. With
    ``xor``, values are combined by bitwise XOR instead of addition.
    """

    def combine(a: Column, b: Column, sign: int) -> Column:
        return a.bitwiseXOR(b) if xor else a + sign * b

    agg_fn = bit_xor if xor else F.sum
    block_window = Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy(*order_by)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_carry_{name}" for name in sum_exprs}
    # A group's first block has no carry, so single-block groups (the common case) are dropped here.
    carry_df = (
        blocked_df.groupBy(*group_cols, BLOCK_COLUMN)
        .agg(*(agg_fn(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(
            *group_cols,
            BLOCK_COLUMN,
            *(
                agg_fn(name).over(group_window).alias(carry_cols[name])
                for name in sum_exprs
            ),
        )
        .dropna(subset=list(carry_cols.values()))
    )
    local_sums = {
        name: combine(agg_fn(expr).over(block_window), expr, -1)
        for name, expr in sum_exprs.items()
    }
    return (
        blocked_df.withColumns(local_sums)
        .join(carry_df, [*group_cols, BLOCK_COLUMN], "left")
        .withColumns(
            {
                name: combine(col(name), zeroifnull(carry_cols[name]), 1)
                for name in carry_cols
            }
        )
        .drop(BLOCK_COLUMN, *carry_cols.values())
    )


def add_row_numbers(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``output_col`` with each row's number within its group, counting from ``start``."""
    numbered_df = add_exclusive_prefix_sums(
        blocked_df, group_cols, order_by, {output_col: lit(1)}
    )
    return numbered_df.withColumn(output_col, col(output_col) + start)


def add_preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value: Column,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the values of up to ``window_size`` preceding rows, oldest first.

    ``position_col`` must number the group's rows without gaps. Each row is replicated to blocks
    that start within ``window_size`` rows after it, so every block can be processed independently.
    """
    position = col(position_col)
    replicated_df = df.withColumn(
        BLOCK_COLUMN,
        explode(sequence(block_index(position), block_index(position + window_size))),
    )
    preceding_window = (
        Window.partitionBy(*group_cols, BLOCK_COLUMN)
        .orderBy(position)
        .rowsBetween(-window_size, -1)
    )
    return (
        replicated_df.withColumn(output_col, collect_list(value).over(preceding_window))
        .where(col(BLOCK_COLUMN) == block_index(position))
        .drop(BLOCK_COLUMN)
    )


def collect_ordered_values(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Return one row per group, with its values in ``output_col`` ordered by ``position_col``.

    Nulls are preserved and duplicate rows are removed. Blocks are sorted in parallel and only
    concatenated at the end. Use this only when the result has to be a single array.
    """
    return (
        assign_blocks_by_position(df, position_col)
        .groupBy(*group_cols, BLOCK_COLUMN)
        .agg(collect_ordered_list(position_col, value).alias(output_col))
        .groupBy(*group_cols)
        .agg(
            flatten(
                sort_array(collect_list(struct(BLOCK_COLUMN, output_col)))[output_col]
            ).alias(output_col)
        )
    )
