"""Deduplicate exact substrings across a corpus by suffix sorting, keeping the first occurrence.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer (the n-gram
with the smallest hash), so equal windows share an anchor, and anchors partition the corpus into
buckets that can be sorted independently. Consecutive windows with the same anchor are shuffled
together as a *segment*.

1. Count the anchors. A window that is alone in its bucket is unique and is never shuffled.
2. Group the remaining segments by anchor and sort their suffixes by bucket-pointer refinement.
   Every window in a final bucket except the earliest is a duplicate.
3. Repeat these steps for buckets too large for one task, using entire windows as anchors.

Identical segments are deduplicated within each block before the shuffle, and again in salted groups
for oversized buckets, so only a few copies reach the next step regardless of skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
)

from tallyloom.functions.arrays import coalesce_to_empty_array
from tallyloom.llm.buffers import (
    HASH_MULTIPLIER,
    WORD_BYTES,
    slice_by_size,
    sliding_uint64_view,
    flatten_to_bytes,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tallyloom.llm.key_counts import (
    BLOCK_BYTES,
    CountLookup,
    compute_num_blocks,
    map_with_counts,
)
from tallyloom.llm.repeated_rows import collapse_duplicates
from tallyloom.llm.staging import materialize_and_release, get_shuffle_partitions
from tallyloom.llm.suffix_buckets import compute_bucket_pointers
from tallyloom.operators.joins import force_shuffle_join

MIN_BYTES = 100
MAX_BUCKET_SEGMENTS = 4096
PIECE_WINDOWS = 1 << 15
SCAN_BYTES = 1 << 15
SORT_BYTES = 1 << 17

# A document is keyed by its id and text hash. Together with ``start``, these define corpus order.
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]

# A row is a segment to sort, a deferred segment (null anchor), or a span to remove (null text).
SEGMENT_SCHEMA = (
    "doc bigint, variant bigint, start int, size int, anchor bigint, text binary"
)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring seen earlier in ``documents`` (doc_id, text).

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Matches never cross documents, may overlap, and are evaluated against the original input. Each
    output row has ``n_bytes``, the maximal removed ``spans`` as (start, end) byte offsets, the
    ``kept`` bytes, and ``kept_text``, where partially removed characters become U+FFFD.
    ``max_bucket`` affects only how work is distributed, never the result.

    Null text is treated as empty. Duplicate rows are counted once and all get the same result. Null
    ids sort last, and different texts with the same id are ordered by hash.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    pieces = _split_into_pieces(
        _to_keyed_bytes(collapse_duplicates(documents)), min_bytes
    )
    pass_result = _find_duplicate_spans(
        pieces, min_bytes, max(min_bytes // 3, 1), max_bucket
    )
    spans = pass_result.where(col("text").isNull())
    for bucket_limit in (max_bucket, np.inf):
        deferred = pass_result.where(col("text").isNotNull()).select(
            *POSITION_COLUMNS, "text"
        )
        if deferred.isEmpty():
            break
        pass_result = _find_duplicate_spans(
            deferred, min_bytes, min_bytes, bucket_limit
        )
        spans = spans.union(pass_result.where(col("text").isNull()))
    return _remove_spans(_to_keyed_bytes(documents), spans)


def _to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOCUMENT_KEY_COLUMNS``, and the text cast to binary."""
    text = coalesce("text", lit("")).cast("binary")
    return documents.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64(text).alias("variant"),
        text.alias("text"),
    )


def _split_into_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    last_start = length("text") - window
    start = explode(sequence(lit(0), last_start, lit(PIECE_WINDOWS)))
    piece = substring("text", col("start") + 1, PIECE_WINDOWS + window - 1).alias(
        "text"
    )
    return (
        texts.where(last_start >= 0)
        .withColumn("start", start)
        .select(*POSITION_COLUMNS, piece)
    )


def _find_duplicate_spans(
    pieces: DataFrame, window: int, gram: int, max_bucket: float
) -> DataFrame:
    """Return the spans to remove, plus the distinct segments deferred from oversized buckets."""

    def extract_anchors(block: pa.Table) -> np.ndarray:
        _, _, anchors, anchor_repeats = _split_into_segments(
            *flatten_to_bytes(block["text"]), window, gram
        )
        return np.concatenate([anchors, anchors[anchor_repeats]])

    def segment_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
        block = block.filter(_mark_key_changes(block, POSITION_COLUMNS))
        data, offsets = flatten_to_bytes(block["text"])
        starts, ends, anchors, _ = _split_into_segments(data, offsets, window, gram)
        counts = lookup_counts(anchors)
        starts, ends, anchors, counts = (
            x[counts > 1] for x in (starts, ends, anchors, counts)
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        raw_bytes = data.tobytes()
        texts = [
            raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        segments = {
            **{name: block[name].take(row_idx) for name in DOCUMENT_KEY_COLUMNS},
            "start": (
                block["start"].to_numpy()[row_idx] + starts - offsets[row_idx]
            ).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": pa.array(anchors.view(np.int64), mask=counts > max_bucket),
            "text": pa.array(texts, pa.binary()),
        }
        return pa.concat_tables(_deduplicate_segments(pa.table(segments)))

    def deduplicate_group(group: pa.Table) -> pa.Table:
        rows = group.drop_columns("group").sort_by(
            [(name, "ascending") for name in POSITION_COLUMNS]
        )
        distinct, segment_spans = _deduplicate_segments(
            rows.filter(rows["text"].is_valid())
        )
        window_spans = _find_duplicate_windows(
            distinct.filter(distinct["anchor"].is_valid()), window, gram
        )
        deferred = distinct.filter(distinct["anchor"].is_null())
        return pa.concat_tables(
            [
                rows.filter(rows["text"].is_null()),
                segment_spans,
                *window_spans,
                deferred,
            ]
        )

    # Use smaller blocks when every window is its own segment, as segmenting expands them far more.
    num_blocks = compute_num_blocks(
        pieces, BLOCK_BYTES if gram < window else BLOCK_BYTES // 8
    )
    salt = pmod(
        xxhash64(*POSITION_COLUMNS), lit(-(-num_blocks // min(max_bucket, num_blocks)))
    )
    shuffle_key = coalesce(
        "anchor",
        when(col("text").isNotNull(), xxhash64("text", salt)),
        xxhash64(*POSITION_COLUMNS),
    )
    num_groups = max(2 * num_blocks, get_shuffle_partitions(pieces))
    return materialize_and_release(
        map_with_counts(
            pieces, num_blocks, extract_anchors, segment_block, SEGMENT_SCHEMA
        )
        .withColumn("group", pmod(F.hash(shuffle_key), lit(num_groups)))
        .groupBy("group")
        .applyInArrow(deduplicate_group, SEGMENT_SCHEMA)
    )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments. Each text must be at least ``window`` bytes long.

    Returns the segment starts, ends and anchors, and whether each anchor repeats within its
    segment. A segment can contain two equal windows only if its anchor repeats.
    """
    batch_results = []
    for row_slice in slice_by_size(np.diff(offsets), SCAN_BYTES):
        base = offsets[row_slice.start]
        local_offsets = offsets[row_slice.start : row_slice.stop + 1] - base
        ngram_hashes = _hash_ngrams(data[base : base + local_offsets[-1]], gram)
        anchors, width = ngram_hashes, 1
        while step := min(width, window - gram + 1 - width):
            anchors, width = np.minimum(anchors[:-step], anchors[step:]), width + step

        is_start = mark_run_starts(anchors)
        past_last_window = local_offsets[1:-1] - window + 1
        is_start[local_offsets[:-1]] = is_start[past_last_window] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(anchors)) + window - 1
        anchor_repeats = np.logical_or.reduceat(
            (ngram_hashes[window - gram :] == anchors) & ~is_start, starts
        )
        in_bounds = (
            ends <= local_offsets[np.searchsorted(local_offsets, starts, "right")]
        )
        batch_results.append(
            [
                x[in_bounds]
                for x in (base + starts, base + ends, anchors[starts], anchor_repeats)
            ]
        )
    return tuple(map(np.concatenate, zip(*batch_results)))


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every ``gram``-byte substring by combining the hashes of two shorter substrings."""
    width = min(WORD_BYTES, gram)
    hashes = mix_hashes(
        sliding_uint64_view(data)[: len(data) - width + 1] << (64 - 8 * width)
    )
    while step := min(width, gram - width):
        prefix_hashes = hashes[:-step] * HASH_MULTIPLIER
        hashes = (prefix_hashes ^ (prefix_hashes >> 32)) + hashes[step:]
        width = width + step
    return hashes


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first segment per text and spans for its duplicates. Expects corpus order."""
    text_codes = pc.dictionary_encode(
        segments["text"].combine_chunks()
    ).indices.to_numpy()
    is_first = mark_run_starts(np.maximum.accumulate(text_codes))
    duplicates = segments.filter(~is_first)
    return segments.filter(is_first), _build_spans(
        duplicates, 0, duplicates["size"].to_numpy()
    )


def _find_duplicate_windows(
    segments: pa.Table, window: int, gram: int
) -> list[pa.Table]:
    """Suffix-sort distinct segments given in corpus order; return spans for duplicate windows."""
    if not len(segments):
        return []
    segments = segments.sort_by("anchor")
    is_bucket_start = mark_run_starts(segments["anchor"].to_numpy())
    anchor_repeats = _split_into_segments(
        *flatten_to_bytes(segments["text"]), window, gram
    )[-1]
    segments = segments.filter(
        ~(is_bucket_start & np.roll(is_bucket_start, -1)) | anchor_repeats
    )

    bucket_offsets = np.append(
        np.flatnonzero(mark_run_starts(segments["anchor"].to_numpy())), len(segments)
    )
    bucket_bytes = np.diff(
        sizes_to_offsets(segments["size"].to_numpy())[bucket_offsets]
    )
    spans = []
    for bucket_slice in slice_by_size(bucket_bytes, SORT_BYTES):
        batch = segments[
            bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
        ]
        data, offsets = flatten_to_bytes(batch["text"])
        window_counts = np.diff(offsets) - window + 1
        positions = concat_ranges(offsets[:-1], window_counts)
        row_idx = np.repeat(np.arange(len(batch)), window_counts)
        pointers = compute_bucket_pointers(data, offsets, window)[positions]
        first_positions = np.full(len(data), len(data))
        np.minimum.at(first_positions, pointers, positions)
        is_duplicate = first_positions[pointers] < positions
        positions = positions[is_duplicate]
        row_idx = row_idx[is_duplicate]

        run_starts = np.flatnonzero(
            mark_run_starts(positions - np.arange(len(positions)))
            | mark_run_starts(row_idx)
        )
        sizes = np.diff(run_starts, append=len(positions)) + window - 1
        row_idx = row_idx[run_starts]
        spans.append(
            _build_spans(
                batch.select(POSITION_COLUMNS).take(row_idx),
                positions[run_starts] - offsets[row_idx],
                sizes,
            )
        )
    return spans


def _build_spans(
    segments: pa.Table, shifts: np.ndarray | int, sizes: np.ndarray
) -> pa.Table:
    """Build one span per segment, merging each span that extends the previous one."""
    starts = segments["start"].to_numpy() + shifts
    ends = starts + sizes
    is_span_start = _mark_key_changes(segments, DOCUMENT_KEY_COLUMNS)
    is_span_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return pa.table(
        {
            **{
                name: segments[name].filter(is_span_start)
                for name in DOCUMENT_KEY_COLUMNS
            },
            "start": starts.astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": pa.nulls(len(starts), pa.int64()),
            "text": pa.nulls(len(starts), pa.binary()),
        }
    )


def _mark_key_changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    return np.logical_or.reduce(
        [mark_run_starts(rows[name].to_numpy()) for name in columns]
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    span_bounds = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list(col("start") + col("size"))).alias("ends"),
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(get("starts", index) > get("ends", index - 1), lit(True))

    merged_spans = span_bounds.select(
        *DOCUMENT_KEY_COLUMNS,
        F.filter("starts", lambda _, index: has_gap_before(index)).alias("start"),
        F.filter("ends", lambda _, index: has_gap_before(index + 1)).alias("end"),
    )
    # Only serialize texts to the Python worker if they have spans to remove.
    affected_text = when(col("start").isNotNull(), col("text"))
    kept_bytes = coalesce(
        arrow_udf(_extract_between_spans, "binary")(affected_text, "start", "end"),
        "text",
    )
    return texts.join(
        force_shuffle_join(merged_spans), DOCUMENT_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce_to_empty_array(arrays_zip("start", "end")).alias("spans"),
        kept_bytes.alias("kept"),
        make_valid_utf8(kept_bytes.cast("string")).alias("kept_text"),
    )


def _extract_between_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    """Return the bytes outside the spans. Spark's built-ins would copy the text once per span."""

    def strip_spans(text: bytes, span_starts: list[int], span_ends: list[int]) -> bytes:
        gaps = zip([0, *span_ends], [*span_starts, len(text)])
        return b"".join(text[start:end] for start, end in gaps)

    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [None if row[0] is None else strip_spans(*row) for row in rows], pa.binary()
    )
