"""A Bloom filter that finds candidate matches in a text for needles (patterns) of any length.

Strings are hashed incrementally, eight bytes at a time. The filter stores each needle's full hash
and the intermediate hashes of its *stems* (partial matches), so almost every text position is
pruned after one step. An additional entry encodes the needle's depth. False positives are possible,
but false negatives are not.

Most positions are rejected before hashing. A needle's *prefix*, up to its first four bytes, selects
one byte of the filter and sets the bit in it that encodes the size of the needle's first step.

After the first ``LONG_NEEDLE_THRESHOLD`` bytes, hashing advances in *skips* of eight bytes times a
power of two, longest first, and each stem has a marker entry for the next skip. Overlapping skips
reuse the hashes of their halves, so a long run of one character costs only a few steps per position
for any needle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

WORD_BYTES = 8
PREFIX_BYTES = 4
POSITIONS_PER_BATCH = 1 << 16

# Needles of at least this many bytes share a single length bucket.
LONG_NEEDLE_THRESHOLD = 64

# The high bits of a hash select a filter word. Its six-bit fields at these offsets select the
# three bits to set in that word.
FIELD_OFFSETS = (0, 6, 12)

# 2**64 divided by the golden ratio, the usual constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Stems(NamedTuple):
    """Partial matches from ``start`` to ``end`` that may extend to a needle within ``limit``."""

    row: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    limit: np.ndarray

    def grown(self, content: np.ndarray, size: int) -> "_Stems":
        hashes = _extend(self.hashes, content, np.uint64(WORD_BYTES))
        return self._replace(hashes=hashes, end=self.end + size)


@dataclass(frozen=True)
class NeedleFilter:
    """A broadcast Bloom filter with its needles' ``lengths``, ascending ``depths`` and max size."""

    words: Broadcast
    lengths: frozenset[int]
    depths: Sequence[int]
    longest: int

    @classmethod
    def build(
        cls,
        needles_df: DataFrame,
        index_bits: int,
        lengths: list[int],
        depths: list[int],
        max_length: int,
    ) -> "NeedleFilter":
        """Build and broadcast a filter of ``2 ** index_bits`` words from (needle, depth) rows."""

        def compute_batch_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = compute_filter_masks(
                    batch["needle"], batch["depth"].to_numpy(), index_bits
                )
                yield pa.record_batch(
                    [x.view(np.int64) for x in columns], ["word_no", "word"]
                )

        masks_df = needles_df.mapInArrow(compute_batch_masks, "word_no long, word long")
        merged_masks = (
            masks_df.groupBy("word_no").agg(bit_or("word").alias("word")).toArrow()
        )
        words = np.zeros(1 << index_bits, np.int64)
        words[merged_masks["word_no"].to_numpy()] = merged_masks["word"].to_numpy()
        broadcast_words = needles_df.sparkSession.sparkContext.broadcast(
            words.view(np.uint64)
        )
        return cls(broadcast_words, frozenset(lengths), sorted(depths), max_length)

    def offers(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the distinct candidate matches in each text, given the output of ``pack_texts``.

        Returns their row indices, hashes, start offsets in ``data`` and sizes.
        """
        rows = np.arange(len(ends) * (0 in self.lengths))
        candidates = [(rows, np.zeros(len(rows), np.uint64), 0 * rows, 0 * rows)]
        # Skips can only reuse the hashes of their halves within a single batch of positions.
        batch_size = max(POSITIONS_PER_BATCH, self.longest)
        for batch_start in range(0, ends[-1], batch_size):
            positions = np.arange(batch_start, min(batch_start + batch_size, ends[-1]))
            candidates.append(
                _deduplicate_per_row(list(self._grow(data, ends, positions)))
            )
        return _deduplicate_per_row(candidates)

    def depth_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each needle's depth; non-needles usually get 0."""
        max_depths = np.zeros(len(hashes), np.int64)
        for depth in self.depths:
            max_depths[self._may_hold(_hash_with_depth(hashes, np.uint64(depth)))] = (
                depth
            )
        return max_depths

    def _grow(
        self, data: bytes, ends: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        words = _uint64_view(data)
        for size, stems in enumerate(self._openings(words, ends, positions), 1):
            yield self._finish(words, stems, 0, [size])
        stems = self._keep(stems.grown(words[stems.end], WORD_BYTES))
        for stem_length in range(WORD_BYTES, LONG_NEEDLE_THRESHOLD, WORD_BYTES):
            if not len(stems.row):
                return
            yield self._finish(words, stems, stem_length)
            stems = self._keep(stems.grown(words[stems.end], WORD_BYTES))
        yield self._finish(words, stems, LONG_NEEDLE_THRESHOLD)
        for level in _skip_levels(self.longest):
            marked = stems._replace(hashes=_hash_with_skip_level(stems.hashes, level))
            extendable = self._keep(marked, WORD_BYTES << level)
            if len(extendable.row):
                extended = extendable.grown(
                    _skip_hashes(words, extendable.end, level), WORD_BYTES << level
                )
                extended = self._keep(extended)
                yield self._finish(words, extended, LONG_NEEDLE_THRESHOLD)
                stems = _Stems(*map(np.append, stems, extended))

    def _openings(
        self, words: np.ndarray, ends: np.ndarray, positions: np.ndarray
    ) -> Iterator[_Stems]:
        """For each first-step size, yield the positions whose prefix has that size's bit set."""
        filter_bytes = self.words.value.view(np.uint8)
        first_words = words[positions[0] : positions[-1] + 1].copy()
        for size in range(1, WORD_BYTES + 1):
            if size <= PREFIX_BYTES:
                size_flags = filter_bytes.take(
                    _prefix_byte_index(first_words, np.uint64(size), self._bits)
                )
            start = positions[np.flatnonzero((size_flags & 1 << size - 1) != 0)]
            row = np.searchsorted(ends, start, "right")
            yield _Stems(row, np.zeros(len(row), np.uint64), start, start, ends[row])

    def _keep(self, stems: _Stems, room: int = 0) -> _Stems:
        """Keep stems that may be in the filter and have more than ``room`` bytes of text left."""
        indices = np.flatnonzero(
            self._may_hold(stems.hashes) & (stems.limit - stems.end > room)
        )
        return _Stems(*(column[indices] for column in stems))

    def _finish(
        self,
        words: np.ndarray,
        stems: _Stems,
        stem_length: int,
        sizes: Sequence[int] = range(1, WORD_BYTES + 1),
    ) -> tuple[np.ndarray, ...]:
        """Return candidates ending ``sizes`` bytes past stems of at least ``stem_length`` bytes."""
        sizes = np.array(
            [
                x
                for x in sizes
                if min(stem_length + x, LONG_NEEDLE_THRESHOLD) in self.lengths
            ],
            np.int64,
        )
        full_hashes = _extend(
            stems.hashes, words[stems.end], sizes.view(np.uint64)[:, None]
        )
        in_bounds = sizes[:, None] <= stems.limit - stems.end
        hits = np.flatnonzero(self._may_hold(~full_hashes.ravel()) & in_bounds.ravel())
        size_idx, stem_idx = np.divmod(hits, len(stems.row))
        start = stems.start[stem_idx]
        return (
            stems.row[stem_idx],
            full_hashes.take(hits),
            start,
            stems.end[stem_idx] + sizes[size_idx] - start,
        )

    def _may_hold(self, entries: np.ndarray) -> np.ndarray:
        word = self.words.value.take((entries >> (64 - self._bits)).view(np.int64))
        maybe_present = word != 0
        indices = np.flatnonzero(maybe_present)
        mask = _bloom_mask(entries[indices])
        maybe_present[indices] = (word[indices] & mask) == mask
        return maybe_present

    @property
    def _bits(self) -> int:
        return len(self.words.value).bit_length() - 1


def compute_filter_masks(
    needles: pa.Array, depths: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the needles' word indices and bit masks for a filter of ``2 ** index_bits`` words."""
    hashes, stem_hashes = _hash_needles(needles)
    entries = np.concatenate(
        [~hashes, _hash_with_depth(hashes, depths.view(np.uint64)), *stem_hashes]
    )

    data, ends = pack_texts(needles)
    sizes = np.diff(ends, prepend=0)
    first_words = _uint64_view(data)[(ends - sizes)[sizes > 0]]
    step_sizes = sizes[sizes > 0].clip(max=WORD_BYTES)
    prefix_bit = (
        8
        * _prefix_byte_index(
            first_words, step_sizes.clip(max=PREFIX_BYTES).view(np.uint64), index_bits
        )
        + step_sizes
        - 1
    )
    word_no, bit = np.divmod(prefix_bit.view(np.uint64), 64)
    return np.append(entries >> (64 - index_bits), word_no), np.append(
        _bloom_mask(entries), 1 << bit
    )


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into a padded buffer; return the buffer and each text's end offset."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return (
        b"".join([*values, bytes(WORD_BYTES)]),
        np.fromiter(map(len, values), np.int64).cumsum(),
    )


def _deduplicate_per_row(candidates: list[tuple]) -> tuple[np.ndarray, ...]:
    row, hashes, *rest = map(np.concatenate, zip(*candidates))
    keys = hashes + row.view(np.uint64)
    order = np.argsort(keys)
    unique_indices = order[
        np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    ]
    return tuple(column[unique_indices] for column in (row, hashes, *rest))


def _hash_needles(needles: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the needles' full hashes, along with all their stem hashes and skip markers."""
    data, ends = pack_texts(needles)
    words = _uint64_view(data)
    remaining = np.diff(ends, prepend=0)
    hashes = np.zeros(len(ends), np.uint64)
    stem_hashes = []

    def extend_stems(indices: np.ndarray, content: np.ndarray, size: int) -> None:
        hashes[indices] = _extend(hashes[indices], content, np.uint64(WORD_BYTES))
        remaining[indices] -= size
        stem_hashes.append(hashes[indices])

    for _ in range(0, LONG_NEEDLE_THRESHOLD, WORD_BYTES):
        indices = np.flatnonzero(remaining > WORD_BYTES)
        extend_stems(indices, words[ends[indices] - remaining[indices]], WORD_BYTES)
    for level in _skip_levels(LONG_NEEDLE_THRESHOLD + remaining.max(initial=0)):
        indices = np.flatnonzero(remaining > WORD_BYTES << level)
        hashes[indices] = _hash_with_skip_level(hashes[indices], level)
        stem_hashes.append(hashes[indices])
        extend_stems(
            indices,
            _skip_hashes(words, ends[indices] - remaining[indices], level),
            WORD_BYTES << level,
        )
    indices = np.flatnonzero(remaining)
    hashes[indices] = _extend(
        hashes[indices],
        words[ends[indices] - remaining[indices]],
        remaining[indices].view(np.uint64),
    )
    return hashes, stem_hashes


def _skip_levels(max_length: int) -> range:
    """Return the skip levels used by needles of up to ``max_length`` bytes, in descending order."""
    return range(
        (max(int(max_length) - LONG_NEEDLE_THRESHOLD - 1, 0) // WORD_BYTES).bit_length()
    )[::-1]


def _skip_hashes(words: np.ndarray, starts: np.ndarray, level: int) -> np.ndarray:
    """Hash ``2 ** level`` words from each start offset, computing shared halves only once."""
    if level == 0:
        return words[starts]
    half_starts, inverse = np.unique(
        [starts, starts + (WORD_BYTES << level - 1)], return_inverse=True
    )
    left, right = _skip_hashes(words, half_starts, level - 1)[
        inverse.reshape(2, len(starts))
    ]
    return _extend(_hash_with_skip_level(left, level), right, np.uint64(WORD_BYTES))


def _uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))


def _prefix_byte_index(
    words: np.ndarray, size: np.ndarray, index_bits: int
) -> np.ndarray:
    """Map each word's first ``size`` bytes to a byte index in ``2 ** index_bits`` filter words."""
    return ((words & (1 << 8 * size) - 1) * HASH_MULTIPLIER >> (61 - index_bits)).view(
        np.int64
    )


def _extend(hashes: np.ndarray, words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mix the first ``size`` bytes of each word into the running hash."""
    mixed = hashes ^ (words << (64 - 8 * size))
    for _ in range(2):
        mixed = (mixed ^ (mixed >> 32)) * HASH_MULTIPLIER + size
    return mixed ^ (mixed >> 32)


def _hash_with_depth(hashes: np.ndarray, depth: np.ndarray) -> np.ndarray:
    return _extend(~hashes, depth, np.uint64(WORD_BYTES))


def _hash_with_skip_level(hashes: np.ndarray, level: int) -> np.ndarray:
    return _extend(~hashes, np.uint64(level), np.uint64(1))


def _bloom_mask(entries: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (1 << (entries >> offset & 63) for offset in FIELD_OFFSETS)
    )
