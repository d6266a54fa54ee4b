"""Match many search strings (needles) against many texts without a cross join.

Texts are scanned in place, emitting candidate substrings that pass a ``NeedleFilter``. An equi-join
between those substrings and the needles then removes the few false positives. Shuffle volume stays
close to the number of requested matches, regardless of how many needles there are or how similar
they are.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyloom.operators.joins import salted_lookup, repartition_if_small
from tallyloom.operators.needle_filter import (
    LONG_NEEDLE_THRESHOLD,
    WORD_BYTES,
    NeedleFilter,
    pack_texts,
)
from tallyloom.session import materialize

ALL_MATCHES = 2**62

# A task keeps all candidates for its current batch in memory. With many needles there are several
# candidates per byte, so batches are capped by byte size as well as row count.
SCAN_ROWS = 2000
SCAN_BYTES = 1 << 16

# Approximate size of each output batch. Matches can overlap, so the extracted substrings can be far
# larger than their source texts.
REPORT_BYTES = 1 << 20

# Every Python worker holds a copy of the Bloom filter. A sparse filter needs less hashing, so it
# uses 32 words per entry up to 2**20 words (8 MiB), then two per entry up to 2**24 words (128 MiB).
# If the load would exceed four entries per word (about ten million needles), the needles are
# partitioned across multiple scans.
WORDS_PER_ENTRY = 32
MAX_SPARSE_BITS = 20
MIN_WORDS_PER_ENTRY = 2
MAX_FILTER_BITS = 24
MAX_FILTER_ENTRIES = 4 << MAX_FILTER_BITS

# Depths above this are rounded up to a power of two to limit the number of distinct values.
EXACT_DEPTH = 8

# Limit on the needles for which a task tracks emitted match counts. Needles longer than a digest
# are keyed by their digest.
MAX_COUNTED_NEEDLES = 1_000_000
DIGEST_SIZE = 32


class _Candidates(NamedTuple):
    """Candidate substrings in ``rows``, each with ``count`` matches starting at index ``first``."""

    rows: pa.RecordBatch
    needles: list[str]
    depth: np.ndarray
    first: np.ndarray
    count: np.ndarray
    row: np.ndarray
    field_no: np.ndarray


def find_matches(
    needles: DataFrame, texts: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each row of ``texts`` once per ``needle`` found in any of its ``fields``.

    The fields are replaced by ``field_no``, the index of the first one containing the needle.
    Matching is literal, and null fields never match. ``key`` must be non-null and identify a row of
    ``texts``; rows are deduplicated within each task.

    ``needles`` has non-null (needle, depth) rows and is read more than once. A needle's maximum
    depth is the number of matches the caller needs, taken in ``key`` order. Each task stops
    emitting matches for the needle at roughly that limit.
    """

    def emit_first_matches(batches: Iterator[_Candidates]) -> Iterator[pa.RecordBatch]:
        emitted_counts = {}
        for candidates in batches:
            if len(emitted_counts) > MAX_COUNTED_NEEDLES:
                emitted_counts.clear()
            needle_keys = list(map(_needle_key, candidates.needles))
            prior_counts = np.array(
                [emitted_counts.get(k, 0) for k in needle_keys], np.int64
            )
            new_counts = np.minimum(candidates.count, candidates.depth - prior_counts)
            emitted_counts.update(
                zip(needle_keys, (prior_counts + new_counts).tolist())
            )
            needle_idx = np.repeat(np.arange(len(new_counts)), new_counts)
            match_idx = (
                np.arange(len(needle_idx))
                + (candidates.first + new_counts - new_counts.cumsum())[needle_idx]
            )
            yield (
                candidates.rows.take(candidates.row[match_idx])
                .append_column(
                    "needle", pa.array(candidates.needles, pa.string()).take(needle_idx)
                )
                .append_column(
                    "field_no", pa.array(candidates.field_no[match_idx], pa.int32())
                )
            )

    candidate_matches = materialize(
        _scan(needles, texts, key, fields, emit_first_matches, "field_no int")
    )
    return salted_lookup(
        candidate_matches,
        needles.select("needle"),
        ["needle"],
        F.hash(*key),
        "left_semi",
    )


def count_matches(
    needles: DataFrame, texts: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Count the rows containing each ``needle``: (needle, matches, first_field_matches, first).

    ``first`` is the minimum ``key`` of those rows. Counts are pre-aggregated during the scan, so
    individual matches are never emitted.
    """

    def emit_partial_counts(batches: Iterator[_Candidates]) -> Iterator[pa.RecordBatch]:
        for candidates in batches:
            prefix_sums = np.append(0, np.cumsum(candidates.field_no == 0))
            first_field_counts = (
                prefix_sums[candidates.first + candidates.count]
                - prefix_sums[candidates.first]
            )
            yield (
                candidates.rows.take(candidates.row[candidates.first])
                .append_column("needle", pa.array(candidates.needles, pa.string()))
                .append_column("matches", pa.array(candidates.count))
                .append_column("first_field_matches", pa.array(first_field_counts))
            )

    count_cols = ["matches", "first_field_matches"]
    unlimited_needles = needles.withColumn("depth", lit(ALL_MATCHES))
    return (
        _scan(
            unlimited_needles,
            texts,
            key,
            fields,
            emit_partial_counts,
            ", ".join(f"{name} long" for name in count_cols),
        )
        .groupBy("needle")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min(struct(*key)).alias("first"),
        )
        .join(needles, "needle", "left_semi")
    )


def split_batch(
    batch: pa.RecordBatch, fields: Sequence[str], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch by row count and bytes in ``fields``. An oversized row gets its own batch."""
    return (
        batch[part] for part in _parts(_row_bytes(batch, fields), max_rows, max_bytes)
    )


def _row_bytes(batch: pa.RecordBatch, fields: Sequence[str]) -> np.ndarray:
    sizes = (pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in fields)
    return sum(sizes, np.zeros(len(batch), np.int64))


def _parts(sizes: np.ndarray, max_items: int, max_bytes: int) -> Iterator[slice]:
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < len(sizes):
        num_fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        num_items = min(max(num_fitting, 1), max_items)
        yield slice(start, start + num_items)
        start += num_items


def _scan(
    needles: DataFrame,
    texts: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    emit: Callable[[Iterator[_Candidates]], Iterator[pa.RecordBatch]],
    extra_schema: str,
) -> DataFrame:
    """Apply ``emit`` to each task's candidates, adding ``needle`` and ``extra_schema`` columns."""
    depth = least(F.max("depth"), lit(ALL_MATCHES))
    rounded_depth = when(depth <= EXACT_DEPTH, depth).otherwise(
        F.pow(2, ceil(log2(depth)))
    )
    needles = needles.groupBy("needle").agg(rounded_depth.cast("long").alias("depth"))
    needle_bytes = octet_length("needle")
    prefix_bytes = least(needle_bytes, lit(LONG_NEEDLE_THRESHOLD))
    num_jumps = bit_count(
        floor(greatest(needle_bytes - LONG_NEEDLE_THRESHOLD - 1, lit(0)) / WORD_BYTES)
    )
    entries, *needle_stats = needles.agg(
        coalesce(F.sum(floor(prefix_bytes / WORD_BYTES) + 2 * num_jumps + 2), lit(1)),
        collect_set(prefix_bytes),
        collect_set("depth"),
        zeroifnull(F.max(needle_bytes)),
    ).first()
    num_scans = -(-entries // MAX_FILTER_ENTRIES)
    bits = _filter_bits(-(-entries // num_scans))
    sorted_texts = repartition_if_small(texts, key).sortWithinPartitions(*key)
    passthrough_schema = texts.drop(*fields).schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(f"needle string, {extra_schema}")]
    )

    def run_scan(scan_idx: int) -> DataFrame:
        scan_needles = needles.where(
            pmod(xxhash64("needle"), lit(num_scans)) == scan_idx
        )
        bloom = NeedleFilter.build(scan_needles, bits, *needle_stats)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = _iter_deduplicated_slices(batches, key, fields)
            return emit(
                candidates
                for rows in slices
                for candidates in _iter_candidates(rows, fields, bloom)
            )

        results = sorted_texts.mapInArrow(scan_partition, schema)
        if scan_idx < num_scans - 1:
            results = materialize(results)
            bloom.words.destroy()
        return results

    return reduce(DataFrame.union, map(run_scan, range(num_scans)))


def _filter_bits(entries: int) -> int:
    sparse_bits = min((WORDS_PER_ENTRY * entries).bit_length(), MAX_SPARSE_BITS)
    return min(
        max(sparse_bits, (MIN_WORDS_PER_ENTRY * entries).bit_length()), MAX_FILTER_BITS
    )


def _iter_deduplicated_slices(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into small slices, dropping consecutive duplicates of ``key``."""
    previous_key = None
    for batch in filter(len, batches):
        # Split before filtering, because filtering copies the text data.
        for rows in split_batch(batch, fields, SCAN_ROWS, SCAN_BYTES):
            keys = np.column_stack(
                [rows[name].to_numpy(zero_copy_only=False) for name in key]
            )
            is_new_key = np.append(
                keys[0].tolist() != previous_key, (keys[1:] != keys[:-1]).any(axis=1)
            )
            previous_key = keys[-1].tolist()
            if is_new_key.any():
                yield rows.filter(is_new_key)


def _iter_candidates(
    rows: pa.RecordBatch, fields: Sequence[str], bloom: NeedleFilter
) -> Iterator[_Candidates]:
    """Yield all candidate substrings in ``rows``, in size-limited batches."""
    cells = pa.concat_arrays([rows[field] for field in fields])
    data, ends = pack_texts(cells)
    cell_idx, hashes, start, size = bloom.offers(data, ends)
    field_no, row_idx = np.divmod(cell_idx, len(rows))

    # Sort by (substring, row) and keep only the first matching field for each pair.
    pair_keys = np.unique(hashes, return_inverse=True)[1] * len(rows) + row_idx
    order = np.argsort(pair_keys * len(fields) + field_no)
    order = order[cells.is_valid().to_numpy(zero_copy_only=False)[cell_idx[order]]]
    order = order[np.diff(pair_keys[order], prepend=-1) != 0]
    first = np.flatnonzero(np.diff(pair_keys[order] // len(rows), prepend=-1))
    count, depth = np.diff(first, append=len(order)), bloom.depth_of(
        hashes[order[first]]
    )
    first, count, depth = first[depth > 0], count[depth > 0], depth[depth > 0]
    start = start[order[first]]
    size = size[order[first]]
    passthrough = rows.drop_columns(fields)
    row_idx = row_idx[order]
    field_no = field_no[order]

    # Each emitted match copies its substring and the row's passthrough string columns.
    string_cols = [
        field.name
        for field in passthrough.schema
        if field.type in (pa.string(), pa.large_string())
    ]
    cumulative_bytes = np.append(
        0, _row_bytes(passthrough, string_cols)[row_idx].cumsum()
    )
    max_matches = np.minimum(count, depth)
    output_bytes = (
        max_matches * size
        + cumulative_bytes[first + max_matches]
        - cumulative_bytes[first]
    )
    for part in _parts(output_bytes, len(first), REPORT_BYTES):
        spans = zip(start[part].tolist(), size[part].tolist())
        needles = [
            _try_decode(data[offset : offset + length]) for offset, length in spans
        ]
        is_valid_utf8 = np.array([needle is not None for needle in needles], bool)
        needles = [needle for needle in needles if needle is not None]
        needle_arrays = (
            column[part][is_valid_utf8] for column in (depth, first, count)
        )
        yield _Candidates(passthrough, needles, *needle_arrays, row_idx, field_no)


def _needle_key(needle: str) -> str | bytes:
    return (
        needle
        if len(needle) <= DIGEST_SIZE
        else hashlib.sha256(needle.encode()).digest()
    )


def _try_decode(data: bytes) -> str | None:
    """Decode UTF-8 bytes, or return ``None`` if they start or end in the middle of a character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
