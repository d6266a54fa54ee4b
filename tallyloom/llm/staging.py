"""Helpers for checkpointing, filtering, batching, joining and merging intermediate DataFrames."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
)

from tallyloom.operators.joins import force_shuffle_join, salted_lookup
from tallyloom.session import SHUFFLE_PARTITIONS, materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

# With a few numeric columns per row, the broadcast hash table takes up to about 40 MB.
MAX_BROADCAST_ROWS = 250_000

# The Bloom filter has up to 2**20 64-bit words. Each hash sets three bits in a single word.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_HASH_SHIFTS = (24, 30, 36)

FAN_IN = 64


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and have Spark delete upstream shuffle files.

    Otherwise those files stay on disk until garbage collection happens to run. The plan must not
    contain a join: if one side turns out to be empty, Spark leaves the other running, and its tasks
    would then hang on a deleted shuffle.
    """
    conf = rows.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            # A DataFrame reads this setting when it is created.
            rows = rows.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(rows)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to ``BATCH_BYTES``, unless already set.

    Each task holds several off-heap copies of a batch, and the allocators retain that memory.
    Jobs that send full texts to Python call this; operators leave the setting to their caller.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a shuffle join.

    Size is measured by row count, so ``df`` must be materialized and have fixed-width columns.
    """
    return broadcast(df) if _is_broadcastable(df) else force_shuffle_join(df)


def size_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if small; otherwise shuffle, salting hot keys by ``spread_by``.

    ``lookup_df`` has the same requirements as the input to ``with_join_hint``.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_lookup(rows, force_shuffle_join(lookup_df), keys, spread_by, how)


def apply_bloom_filter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most ``rows`` whose ``key`` (a 64-bit hash) is not in ``lookup_df``.

    Broadcasts a bounded-size Bloom filter built from ``lookup_df`` to avoid shuffling ``rows``.
    """
    word_index = pmod(key, lit(BLOOM_FILTER_WORDS)).alias("_word_no")
    bitmask = expr(
        " | ".join(
            f"(1L << int(({key} >> {shift}) & 63))" for shift in BLOOM_HASH_SHIFTS
        )
    )
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index).agg(bit_or(bitmask).alias("_word"))
    )
    joined = rows.select("*", word_index).join(bloom_filter, "_word_no")
    return joined.where(bitmask.bitwiseAND(col("_word")) == bitmask).select(
        rows.columns
    )


def probe_index(
    probes: DataFrame, index: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join many ``probes`` with a low match rate to a materialized ``index`` on a 64-bit hash."""
    if not _is_broadcastable(index):
        probes = materialize(apply_bloom_filter(probes, index, key))
    return size_aware_join(probes, index, [key], spread_by)


def tree_merge(
    partials: DataFrame,
    key: str,
    value: str,
    parts: int,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Tree-aggregate rows (key, part, value), where ``0 <= part < parts``, into one row per key.

    ``merge_fn`` reduces an array of at most ``FAN_IN`` values to one, so group size stays bounded
    as ``parts`` grows.
    """
    while True:
        parent = floor(col("part") / FAN_IN).alias("part")
        partials = partials.groupBy(key, parent).agg(collect_list(value).alias(value))
        partials = partials.withColumn(value, merge_fn(col(value)))
        parts = -(-parts // FAN_IN)
        if parts <= 1:
            return partials.drop("part")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
