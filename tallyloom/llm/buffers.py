"""Process Arrow text columns as flat NumPy buffers to avoid Python loops over bytes or words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the usual constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_BYTES = 8

BATCH_BYTES = 1 << 19


def slice_by_size(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_batches(
    data: np.ndarray, offsets: np.ndarray, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``flatten_to_bytes`` output on text boundaries into batches of about ``batch_bytes``."""
    for row_slice in slice_by_size(np.diff(offsets), batch_bytes):
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        yield data[batch_offsets[0] : batch_offsets[-1]], batch_offsets - batch_offsets[
            0
        ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
    return hashes ^ (hashes >> 32)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the word hashes and each text's offsets into them."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with the remaining byte count.
    chunk_counts = (ends - starts + WORD_BYTES - 1) // WORD_BYTES
    chunk_starts = np.repeat(starts, chunk_counts) + WORD_BYTES * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64_view(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, WORD_BYTES)
    )
    hashes = np.add.reduceat(
        mix_hashes(mix_hashes(chunks) + remaining_bytes),
        sizes_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)
