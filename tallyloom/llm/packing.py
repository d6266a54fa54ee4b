"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are hashed into partitions of bounded size, each packed by best-fit decreasing. A lower
bound from dual-feasible functions (Fekete and Schepers, "New Classes of Fast Lower Bounds for Bin
Packing Problems", 2001) identifies partitions whose sequence count is already optimal. In the
other partitions, sequences with spare capacity are reshuffled and their pieces are repacked.
"""

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.arrays import collect_ordered_list
from tallyloom.llm.buffers import sizes_to_offsets, mark_run_starts
from tallyloom.llm.staging import with_join_hint
from tallyloom.llm.tokens import ID_BYTES, encode_texts
from tallyloom.session import materialize

CAPACITY = 2048
PIECES_PER_PARTITION = 50_000

# Rounding function orders and number of thresholds to evaluate for the lower bound.
ROUNDING_ORDERS = range(1, 11)
NUM_THRESHOLDS = 128

PLACEMENT_SCHEMA = """item bigint, length bigint, sequence_id bigint, offset bigint, room bigint,
    partition bigint, partition_sequences bigint, lower_bound bigint"""

log = logging.getLogger(__name__)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) into pieces (doc_id, piece, start, length, ids).

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Documents
    longer than ``capacity`` are split into full-length pieces, with the remainder in the first.
    ``ids`` holds little-endian 32-bit token IDs. Every row is treated as a document, even if its
    ``doc_id`` is null or duplicated.
    """
    ids = concat("ids", lit(eos_id.to_bytes(ID_BYTES, "little")))
    encoded = encode_texts(documents.select("doc_id", "text"), tokenizer_path)
    num_tokens = (F.length("whole") / ID_BYTES).cast("long")
    first_end = (num_tokens - 1) % capacity + 1
    ends = posexplode(sequence(first_end, num_tokens, lit(capacity))).alias(
        "piece", "end"
    )
    byte_start, byte_length = (
        (col(name) * ID_BYTES).cast("int") for name in ("start", "length")
    )
    return (
        encoded.select("doc_id", ids.alias("whole"))
        .select("doc_id", "whole", ends)
        .withColumn("start", greatest(col("end") - capacity, lit(0)))
        .withColumn("length", col("end") - col("start"))
        .withColumn("ids", substring("whole", byte_start + 1, byte_length))
        .drop("whole", "end")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Also adds ``partition_sequences`` and ``lower_bound``: the sequence count and its lower bound
    for the partition that last packed the piece. Repacking repeats until no partition has an
    optimality gap, only one partition remains, or a round saves no sequences. A round never
    increases the sequence count.

    Every row is packed, including duplicates, and ties on length keep their input order. A null
    length is treated as 0, and a length above ``capacity`` raises an error.
    """
    indexed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("piece")
        )
    )

    def shuffle_and_pack(items: DataFrame, num_partitions: int, seed: int) -> DataFrame:
        partition = pmod(xxhash64("sequence_id", lit(seed)), lit(num_partitions))
        partitioned = items.select(
            "item", "length", "sequence_id", partition.alias("partition")
        )
        return materialize(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _repack(table, capacity), PLACEMENT_SCHEMA
            )
        )

    # Start with one sequence per piece.
    length = zeroifnull("piece.length").cast("long").alias("length")
    pending = indexed.select("item", length, col("item").alias("sequence_id"))
    num_items = num_sequences = indexed.count()
    can_improve = (col("partition_sequences") > col("lower_bound")) & (col("room") > 0)
    is_first_piece = col("item") == col("sequence_id")
    finished = []
    for iteration in count():
        num_partitions = max(-(-num_items // partition_pieces), 1)
        packed = shuffle_and_pack(pending, num_partitions, iteration)
        num_before = num_sequences
        num_after, num_items, num_sequences = packed.agg(
            *map(count_if, (is_first_piece, can_improve, can_improve & is_first_piece))
        ).first()
        log.info(
            "packed %d sequences into %d, of which %d may improve",
            num_before,
            num_after,
            num_sequences,
        )
        if (
            not num_items
            or num_partitions == 1
            or (iteration and num_after == num_before)
        ):
            break
        finished.append(packed.where(~can_improve))
        pending = packed.where(can_improve)

    for finished_df in finished:
        packed = packed.union(finished_df)
    added_cols = ["sequence_id", "offset", "partition_sequences", "lower_bound"]
    input_cols = [
        col("piece")[name].alias(name) for name in pieces.drop(*added_cols).columns
    ]
    return indexed.join(
        with_join_hint(packed.select("item", *added_cols)), "item"
    ).select(*input_cols, *added_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows: (sequence_id, doc_ids, offsets, ids).

    Each row holds one sequence, so its size is bounded by the capacity. Null and duplicate document
    IDs are preserved, and empty input produces no rows.
    """

    def collect_by_offset(col_name: str) -> Column:
        return collect_ordered_list("offset", col_name)

    return packed.groupBy("sequence_id").agg(
        collect_by_offset("doc_id").alias("doc_ids"),
        collect_by_offset("offset").alias("offsets"),
        aggregate(
            collect_by_offset("ids"), lit(b""), lambda acc, x: concat(acc, x)
        ).alias("ids"),
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest bin it fits in; return the bin IDs."""
    bins_by_space = [[] for _ in range(capacity + 1)]
    # Bit r of space_mask is set while some bin has exactly r units of free space.
    space_mask, bins, num_bins = 0, [], 0
    for length in lengths.tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
        bins.append(bin_id)
    return np.array(bins, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function transforms lengths so that items that fit in a bin together still do,
    so the sum of the transformed lengths gives a bound. Each threshold maps lengths below it to 0,
    and lengths above ``capacity - threshold`` to ``capacity``. Every threshold is evaluated both
    on its own and followed by each rounding step function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    threshold = np.linspace(0, (capacity + 1) // 2, NUM_THRESHOLDS).astype(np.int64)[
        :, None
    ]
    transformed = np.where(
        sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
    )
    bounds = [-(-(transformed @ counts) // capacity)]
    for order in ROUNDING_ORDERS:
        steps, remainder = np.divmod(transformed * (order + 1), capacity)
        rounded = np.where(remainder == 0, transformed * order, steps * capacity)
        bounds.append(-(-(rounded @ counts) // (capacity * order)))
    return max(int(np.max(bounds)), min(len(lengths), 1))


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the current packing if it uses fewer bins."""
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    if not 0 <= lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"lengths must be from 0 to {capacity}")
    current_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(pack_best_fit(lengths, capacity), current_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.flatnonzero(mark_run_starts(bins))
    offsets = sizes_to_offsets(lengths)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts][bins],
            "offset": offsets[:-1] - offsets[bin_starts][bins],
            "room": capacity - np.add.reduceat(lengths, bin_starts)[bins],
            "partition": partition["partition"],
            "partition_sequences": np.full(len(items), len(bin_starts)),
            "lower_bound": np.full(len(items), lower_bound(lengths, capacity)),
        }
    )
