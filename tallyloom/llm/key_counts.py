"""Provide each block of texts with corpus-wide counts of its keys, such as shingles.

One row per key would shuffle several times the size of the corpus. Instead, each block
pre-aggregates its keys and sends them to their hash buckets as arrays of four-byte hash tags.
Totals are sent back only for keys that occur more than once.

No task receives data from more than ``FAN_IN`` senders. With more blocks than that, counts are
summed by tree aggregation through intermediate nodes (*relays*), each level covering a narrower
range of buckets. This keeps the arrays long and bounds the input to any one task, even for a hot
key that occurs in every block.
"""

from collections.abc import Callable
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, pmod, xxhash64

from tallyloom.llm.buffers import mix_hashes, mark_run_starts
from tallyloom.session import task_count

BLOCK_BYTES = 4 * 2**20
FAN_IN = 1024
MAX_COUNT = 2**31 - 1

# Each row holds one sender's keys for a range of buckets. A key's bucket is bucket + its shift.
PARTIAL_COUNTS_SCHEMA = (
    "sender int, bucket int, shifts array<int>, tags array<int>, counts array<int>"
)

CountLookup = Callable[[np.ndarray], np.ndarray]


def compute_num_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of ``block_bytes`` blocks needed for ``text``, at least one per task."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(task_count(documents.sparkSession), -(-total_bytes // block_bytes))


def map_with_counts(
    rows: DataFrame,
    blocks: int,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition ``rows`` into ``blocks`` blocks, count their keys, and apply ``transform``.

    ``extract_keys`` returns a block's 64-bit keys, one per occurrence. ``transform`` receives the
    same block and a function that maps its keys to their global counts. A key has the same count in
    every block. Rare tag collisions merge the counts of keys, so they never cause an undercount.
    """
    levels = max(ceil(log(blocks, FAN_IN)), 1)
    fan_in = ceil(blocks ** (1 / levels))
    range_size = fan_in ** (levels - 1)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        hashes = mix_hashes(keys)
        return (
            ((hashes >> 32) % (fan_in * range_size)) << 32 | (hashes & 0xFFFFFFFF)
        ).view(np.int64)

    def count_block(block: pa.Table) -> pa.Table:
        unique_slots, counts = np.unique(
            hash_to_slots(extract_keys(block)), return_counts=True
        )
        return _pack_counts(
            np.full(len(unique_slots), block["block"][0].as_py()),
            unique_slots,
            counts,
            range_size,
        )

    def transform_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return transform(
            block, lambda keys: _lookup_counts(hash_to_slots(keys), totals)
        )

    block_id = pmod(xxhash64(*rows.columns), lit(blocks)).cast("int")
    grouped = rows.withColumn("block", block_id).groupBy("block")
    totals = _aggregate_counts(
        grouped.applyInArrow(count_block, PARTIAL_COUNTS_SCHEMA), fan_in, range_size
    )
    return grouped.cogroup(totals.groupBy("sender")).applyInArrow(
        transform_block, schema
    )


def _aggregate_counts(
    partial_counts: DataFrame, fan_in: int, range_size: int
) -> DataFrame:
    """Return the global totals of each sender's repeated keys, per ``range_size`` buckets."""

    def pack_repeated(
        sender: np.ndarray, slots: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        return _pack_counts(
            sender[totals > 1], slots[totals > 1], totals[totals > 1], range_size
        )

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        sender, slots, counts = _unpack_counts(group)
        inverse = np.unique(slots, return_inverse=True)[1]
        return pack_repeated(sender, slots, np.bincount(inverse, counts)[inverse])

    def combine_counts(group: pa.Table) -> pa.Table:
        _, slots, counts = _unpack_counts(group)
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        relay_ids = np.full(len(unique_slots), group["relay"][0].as_py())
        return _pack_counts(
            relay_ids, unique_slots, np.bincount(inverse, counts), range_size // fan_in
        )

    def propagate_totals(group: pa.Table, totals: pa.Table) -> pa.Table:
        sender, slots, _ = _unpack_counts(group)
        return pack_repeated(sender, slots, _lookup_counts(slots, totals))

    if range_size == 1:
        return partial_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, PARTIAL_COUNTS_SCHEMA
        )
    relays = partial_counts.withColumn(
        "relay", floor(col("sender") / fan_in).cast("int")
    )
    relays = relays.groupBy("relay", "bucket")
    totals = _aggregate_counts(
        relays.applyInArrow(combine_counts, PARTIAL_COUNTS_SCHEMA),
        fan_in,
        range_size // fan_in,
    )
    totals = totals.withColumn("first", col("bucket") - col("bucket") % range_size)
    return relays.cogroup(totals.groupBy("sender", "first")).applyInArrow(
        propagate_totals, PARTIAL_COUNTS_SCHEMA
    )


def _lookup_counts(slots: np.ndarray, totals: pa.Table) -> np.ndarray:
    _, repeated_slots, counts = _unpack_counts(totals)
    indices = pc.index_in(pa.array(slots), pa.array(repeated_slots))
    return np.append(counts, 1)[indices.fill_null(-1).to_numpy()]


def _pack_counts(
    sender: np.ndarray, slots: np.ndarray, counts: np.ndarray, range_size: int
) -> pa.Table:
    """Pack consecutive entries with the same sender and bucket range into one row."""
    base_bucket = (slots >> 32) // range_size * range_size
    run_starts = np.flatnonzero(mark_run_starts(sender) | mark_run_starts(base_bucket))
    offsets = pa.array(np.append(run_starts, len(slots)), pa.int32())

    def to_list_array(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

    return pa.table(
        {
            "sender": sender[run_starts].astype(np.int32),
            "bucket": base_bucket[run_starts].astype(np.int32),
            "shifts": to_list_array((slots >> 32) - base_bucket),
            "tags": to_list_array(slots),
            "counts": to_list_array(np.minimum(counts, MAX_COUNT)),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten rows into (sender, slot, count) arrays. A *slot* encodes both bucket and tag."""
    sizes = pc.list_value_length(packed["tags"]).to_numpy()
    sender, base_bucket = (
        np.repeat(packed[name].to_numpy(), sizes) for name in ("sender", "bucket")
    )
    list_columns = ("shifts", "tags", "counts")
    shifts, tags, counts = (
        pc.list_flatten(packed[name]).to_numpy() for name in list_columns
    )
    return (
        sender,
        (base_bucket + shifts).astype(np.int64) << 32 | tags.view(np.uint32),
        counts,
    )
