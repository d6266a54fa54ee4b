"""Language-independent, document-level text statistics used as features for a quality model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyloom.llm.buffers import (
    HASH_MULTIPLIER,
    iter_byte_batches,
    flatten_to_bytes,
    mark_run_starts,
    segment_sums,
    hash_words,
)

# UTF-8 continuation bytes are not counted as characters. Unlisted bytes are classified as symbols.
BYTE_CLASSES = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "space": b" \t\v\f\r",
    "newline": b"\n",
    "stop": b".",
    "pause": b",;:",
    "shout": b"!?",
    "joiner": b"'\"()-",
    "foreign": range(0xC0, 0x100),
    "continuation": range(0x80, 0xC0),
    "symbol": b"",
}
BYTE_CLASS_LOOKUP = np.full(256, len(BYTE_CLASSES) - 1, np.uint8)
for _number, _members in enumerate(BYTE_CLASSES.values()):
    BYTE_CLASS_LOOKUP[list(_members)] = _number

STATISTIC_NAMES = [
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "pauses_per_word",
    "shouts_per_word",
    "repeated_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
]


def text_statistics(text: Column | str) -> Column:
    """Return an array of finite doubles in ``STATISTIC_NAMES`` order; zeros for null/empty text."""

    def compute_features(texts: pa.Array) -> pa.Array:
        batch_stats = [
            _compute_statistics(*batch)
            for batch in iter_byte_batches(*flatten_to_bytes(texts))
        ]
        values = np.concatenate(
            [np.empty(0), *(stats.ravel() for stats in batch_stats)]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(STATISTIC_NAMES)), values
        )

    return arrow_udf(compute_features, "array<double>")(text)


def _compute_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_texts = len(offsets) - 1
    num_classes = len(BYTE_CLASSES)
    bin_idx = np.repeat(
        np.arange(num_texts) * num_classes, np.diff(offsets)
    ) + BYTE_CLASS_LOOKUP.take(data)
    counts = dict(
        zip(
            BYTE_CLASSES,
            np.bincount(bin_idx, None, num_texts * num_classes)
            .reshape(num_texts, -1)
            .T,
        )
    )
    visible_counts = (
        np.diff(offsets) - counts["space"] - counts["newline"] - counts["continuation"]
    )
    cased_counts = counts["lower"] + counts["upper"]

    word_hashes, word_offsets = hash_words(data, offsets)
    word_counts = np.diff(word_offsets)
    repeated_word_counts, top_word_counts = _count_repeated_ngrams(
        word_hashes, word_offsets, 1
    )

    def capped_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.minimum(numerator / np.maximum(denominator, 1), 1)

    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(visible_counts / np.maximum(word_counts, 1)),
            np.log1p(word_counts / (counts["newline"] + 1)),
            capped_ratio(cased_counts + counts["foreign"], visible_counts),
            capped_ratio(counts["upper"], cased_counts),
            capped_ratio(counts["digit"], visible_counts),
            capped_ratio(counts["symbol"], visible_counts),
            *(
                capped_ratio(counts[name], word_counts)
                for name in ("stop", "pause", "shout")
            ),
            capped_ratio(repeated_word_counts, word_counts),
            capped_ratio(top_word_counts, word_counts),
            *(
                capped_ratio(
                    _count_repeated_ngrams(word_hashes, word_offsets, n)[0], word_counts
                )
                for n in (2, 5)
            ),
        ]
    )


def _count_repeated_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, how many word n-grams repeat an earlier one and the highest frequency."""
    text_indices = np.arange(len(offsets) - 1)
    row_idx = np.repeat(text_indices, np.diff(offsets))
    ngram_hashes = word_hashes
    for shift in range(1, n):
        ngram_hashes = ngram_hashes * HASH_MULTIPLIER + np.roll(word_hashes, -shift)
    in_bounds = np.arange(len(word_hashes)) + n <= offsets[1:][row_idx]

    # Pack the row index into the high bits so that a single sort groups the n-grams of all texts.
    row_bits = len(offsets).bit_length()
    keys = np.sort(
        (row_idx.view(np.uint64) << (64 - row_bits) | ngram_hashes >> row_bits)[
            in_bounds
        ]
    )
    run_starts = np.flatnonzero(mark_run_starts(keys))
    occurrences = np.diff(run_starts, append=len(keys))
    row_idx = (keys[run_starts] >> (64 - row_bits)).view(np.int64)
    max_occurrences = np.zeros(len(text_indices), np.int64)
    np.maximum.at(max_occurrences, row_idx, occurrences)
    return (
        segment_sums(
            occurrences - 1, np.searchsorted(row_idx, np.arange(len(offsets)))
        ),
        max_occurrences,
    )
