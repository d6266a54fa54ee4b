"""Join helpers for skewed keys and for key sets small enough to broadcast."""

from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallyloom.session import task_count

SALT_COLUMN = "_salt"

# Each key gets one salt per ROWS_PER_SALT rows, capped at SALTS_PER_TASK times the task count.
ROWS_PER_SALT = 5000
SALTS_PER_TASK = 4

# Caps the broadcast list of salted keys (two numbers per key). Any key beyond the cap holds less
# than 1 / MAX_HOT_KEYS of all rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Size limit for broadcasting keys. Each key is estimated as its text size plus per-entry overhead.
MAX_BROADCAST_KEY_BYTES = 64 * 2**20
ENTRY_BYTES = 48


class HotKeys:
    """Finds the most frequent keys in ``rows`` and salts them to spread a join across tasks."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # Equal numbers of different widths hash differently, so cast both sides to the same types.
        cast_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
        self._hash = xxhash64(*cast_keys).alias("_hot_key")
        max_salts = SALTS_PER_TASK * task_count(rows.sparkSession)
        num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(max_salts))
        self._salts = (
            rows.groupBy(self._hash)
            .count()
            .where(col("count") > ROWS_PER_SALT)
            .orderBy(desc("count"), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .select("_hot_key", num_salts.alias("_salts"))
        )

    def salt(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign each row a salt by hashing ``spread_by``, which should vary within each key."""
        salt = pmod(xxhash64(spread_by), "_salts")
        return self._with_salts(rows).select(
            *rows.columns, zeroifnull(salt).alias(SALT_COLUMN)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = sequence(lit(0), zeroifnull(col("_salts") - 1))
        return self._with_salts(table).select(
            *table.columns, explode(salts).alias(SALT_COLUMN)
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", self._hash).join(
            broadcast(self._salts), "_hot_key", "left"
        )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys by ``spread_by`` to spread them across tasks.

    Adaptive query execution (AQE) alone can miss a hot key, because it uses compressed sizes and
    rows with the same key compress well. Detecting hot keys takes an extra pass over the keys of
    ``rows``, which is skipped if ``table`` is small enough for Spark to broadcast.
    """
    if is_broadcastable(table):
        return lookup(rows, table, keys, how)
    hot_keys = HotKeys(rows, keys)
    return lookup(
        hot_keys.salt(rows, spread_by),
        hot_keys.replicate(table),
        [*keys, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` in a way that lets AQE split skewed partitions.

    AQE will not split them if an upstream or downstream aggregation on the same key shares the
    join's shuffle, which is the usual case here. Null-safe equality gives the join its own shuffle.
    Null keys still never match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    table = table.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table, join_conditions, how).drop(*aliases.values())


def get_broadcastable_keys(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a materialized DataFrame's ``keys`` with a broadcast hint, or ``None`` if too large."""
    size_bytes = keys_df.agg(
        F.sum(octet_length(concat_ws("", *keys)) + ENTRY_BYTES)
    ).first()[0]
    return (
        broadcast(keys_df.select(*keys))
        if (size_bytes or 0) <= MAX_BROADCAST_KEY_BYTES
        else None
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to the materialized ``keys_df`` to reduce a later shuffle.

    This is best effort: it only pays off for small key sets, so unmatched rows may remain.
    """
    broadcast_keys = (
        None if is_broadcastable(table) else get_broadcastable_keys(keys_df, keys)
    )
    return (
        table
        if broadcast_keys is None
        else table.join(broadcast_keys, list(keys), "left_semi")
    )


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small table across all cores so expensive work does not run in one task."""
    return (
        rows.repartition(task_count(rows.sparkSession), *keys)
        if is_broadcastable(rows)
        else rows
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark underestimates the size of exploded rows and long arrays."""
    return rows.hint("merge")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark would broadcast a table. Needs a private API; ``False`` if that fails."""
    try:
        plan = table._jdf.queryExecution().optimizedPlan()
        return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()
    except (AttributeError, Py4JError):
        return False
