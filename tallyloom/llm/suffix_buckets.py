"""Suffix sorting to a fixed depth by bucket-pointer refinement.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction", 2007.
"""

import numpy as np

from tallyloom.llm.buffers import WORD_BYTES, sliding_uint64_view, mark_run_starts


def compute_bucket_pointers(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of a batch of texts by their first ``depth`` bytes.

    Returns each suffix's *bucket pointer*: the start index of its bucket in the suffix array. Two
    suffixes of at least ``depth`` bytes share a pointer if and only if those bytes are equal.

    Suffixes are initially bucketed by their first q bytes. Each bucket is then refined by sorting
    on the pointers of the suffixes at a fixed offset. Those pointers have already been refined, so
    each iteration doubles the sorted depth. Singleton buckets need no further refinement.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)
    sorted_depth = min(WORD_BYTES, depth)
    unresolved = np.flatnonzero(suffix_lengths >= sorted_depth)
    qgrams = sliding_uint64_view(data)[unresolved].byteswap() >> (64 - 8 * sorted_depth)
    unresolved = _refine_buckets(pointers, unresolved, qgrams)
    while sorted_depth < depth:
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        unresolved = unresolved[suffix_lengths[unresolved] >= sorted_depth]
        keys = pointers[unresolved] << 32 | pointers[unresolved + offset]
        unresolved = _refine_buckets(pointers, unresolved, keys)
    return pointers


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by ``keys``, update ``pointers``, and return the non-singleton suffixes."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    positions = np.arange(len(order))
    old_pointers = pointers[suffixes]
    is_bucket_start = mark_run_starts(keys[order])
    old_starts = np.maximum.accumulate(positions * mark_run_starts(old_pointers))
    pointers[suffixes] = (
        old_pointers + np.maximum.accumulate(positions * is_bucket_start) - old_starts
    )
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
