"""A sort-merge range join that matches keys to their prefixes.

In sorted order, the keys with a given prefix form an interval, and any two such intervals are
nested or disjoint. Rules and rows can therefore be sorted together and matched in a single sweep: a
rule is pushed onto a stack where its interval opens and popped where it closes, so the stack at
each row holds that row's matching rules.

The key space is range-partitioned into blocks at sampled boundaries. Each rule is replicated to
every block its interval overlaps, so blocks are swept independently and neither table is broadcast.
Rows are also salted with a hash, which lets a hot key be split across blocks.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    inline,
    last,
    length,
    lit,
    lpad,
    sequence,
    struct,
    substring,
    when,
)

from tallyloom.llm.staging import get_shuffle_partitions

OPEN, ROW, CLOSE = 1, 0, -1
FIRST_SALT, LAST_SALT = -(2**31), 2**31 - 1

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
UPPER_BOUND_SENTINEL = b"\xff"

# These limit the sample to 2**20 keys of 96 bytes. They affect block balance, not the result.
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 1 << 16
SAMPLES_PER_BLOCK = 16
SPLITTER_BYTES = 96


def match_prefix_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Match materialized ``rows`` (key, row) against prefix ``rules`` (key, rule).

    Keys must be non-null strings, and rule keys must be unique. Returns (row, stack), where
    ``stack`` lists the rules whose key is a prefix of the row's key, shortest first.
    """
    key = col("key").cast("binary")
    row_events = rows.select(
        key, lit(ROW).alias("step"), F.hash("row").alias("salt"), "row"
    )
    rule_starts = rules.select(key, lit(FIRST_SALT).alias("salt"), "rule")
    sort_key = _place(col("key"), col("salt"))
    boundaries = _compute_range_boundaries(
        row_events.select(sort_key).union(rule_starts.select(sort_key))
    )

    upper_bound = concat("key", lit(UPPER_BOUND_SENTINEL))
    block_ids = sequence(
        _block(boundaries, sort_key),
        _block(boundaries, _place(upper_bound, lit(LAST_SALT))),
    )
    endpoints = array(
        struct("key", lit(OPEN).alias("step")),
        struct(upper_bound.alias("key"), lit(CLOSE).alias("step")),
    )
    rule_events = rule_starts.withColumn("block", explode(block_ids)).select(
        "block", "rule", inline(endpoints)
    )

    running_window = Window.partitionBy("block").orderBy("key", desc("step"))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        rule_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    def get_rule_at_level(level: int) -> Column:
        pushed_rule = when((col("step") == OPEN) & (col("depth") == level), col("rule"))
        return last(pushed_rule, ignorenulls=True).over(running_window)

    return (
        row_events.select(
            _block(boundaries, sort_key).alias("block"), "key", "step", "row"
        )
        .unionByName(rule_events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("slots", array(*map(get_rule_at_level, range(1, max_depth + 1))))
        .where(col("step") == ROW)
        .select("row", F.slice("slots", 1, col("depth")).alias("stack"))
    )


def _compute_range_boundaries(sort_keys: DataFrame) -> list[str]:
    """Return sorted boundaries that split a column of sort keys into roughly equal blocks."""
    num_blocks = min(
        BLOCKS_PER_PARTITION * get_shuffle_partitions(sort_keys), MAX_BLOCKS
    )
    fraction = min(num_blocks * SAMPLES_PER_BLOCK / max(sort_keys.count(), 1), 1.0)
    sample = sort_keys.sample(fraction, seed=0)
    return sorted(sort_key for (sort_key,) in sample.collect())[
        SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK
    ]


def _place(key: Column, salt: Column) -> Column:
    """Encode (key, salt) as an order-preserving string sort key.

    Long keys are truncated, and those equal after truncation sort by salt alone, so a rule in that
    range must span all salts.
    """
    separator = when(length(key) <= SPLITTER_BYTES, "-").otherwise("~")
    salt_hex = lpad(F.hex(salt.cast("long") - FIRST_SALT), 8, "0")
    return concat(F.hex(substring(key, 1, SPLITTER_BYTES)), separator, salt_hex)


def _block(boundaries: list[str], sort_key: Column) -> Column:
    """Binary search for the block index: the number of boundaries at or below ``sort_key``."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<string>")
    steps = [lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length() + 1))]

    def advance(state: Column, step: Column) -> Column:
        can_advance = get(boundary_array, state["block"] + step - 1) <= state["place"]
        return state.withField(
            "block", state["block"] + when(can_advance, step).otherwise(0)
        )

    initial_state = struct(sort_key.alias("place"), lit(0).alias("block"))
    return aggregate(array(*steps), initial_state, advance)["block"]
