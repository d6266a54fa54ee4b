"""Build per-document word shingle sets, ordered rarest first, for prefix-filtered joins."""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyloom.llm.buffers import (
    HASH_MULTIPLIER,
    iter_byte_batches,
    flatten_to_bytes,
    mix_hashes,
    sizes_to_offsets,
    mark_run_starts,
    hash_words,
)
from tallyloom.llm.key_counts import CountLookup, compute_num_blocks, map_with_counts
from tallyloom.llm.repeated_rows import COPIES_COLUMN, collapse_duplicates

# The hash space is split into 256 fixed ranges. A signature holds the parity of each range's count.
SIGNATURE_COLUMNS = [f"parity_{i}" for i in range(4)]
POSTING_COLUMNS = ["shingle", *SIGNATURE_COLUMNS]
SHINGLE_SET_SCHEMA = f"""doc_id bigint, copies bigint, n_shingles bigint, digest binary, shared array<bigint>,
    prefix array<struct<{", ".join(f"{name}:bigint" for name in POSTING_COLUMNS)}>>"""


def build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, copies, n_shingles, digest, shared, prefix) after ``collapse_duplicates``.

    Shingles are ordered by document frequency. Those unique to one document sort first and cannot
    match, so they are only counted. ``shared`` lists the rest, and ``prefix`` lists the shared
    shingles among the set's first ``n - ceil(threshold * n) + 1``, each with the signature of the
    shingles that follow it.

    ``digest`` identifies the set. It is null, and both lists are empty, if the document has a null
    id or too few shared shingles to reach ``threshold``. Among identical sets within a block, only
    the first has its lists populated.
    """

    def extract_keys(block: pa.Table) -> np.ndarray:
        return np.concatenate(compute_shingle_sets(block["text"], width))

    def build_block_sets(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        sets = compute_shingle_sets(block["text"], width)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        doc_freqs = np.split(lookup_counts(np.concatenate(sets)), sizes.cumsum()[:-1])
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        has_id = block["doc_id"].is_valid().to_numpy()

        digests, seen = [None] * len(sets), set()
        shared = [np.empty(0, np.uint64)] * len(sets)
        prefixes = [np.empty((0, len(POSTING_COLUMNS)), np.uint64)] * len(sets)
        for row, (shingles, doc_freq) in enumerate(zip(sets, doc_freqs)):
            is_shared = doc_freq > 1
            if has_id[row] and np.count_nonzero(is_shared) >= min_overlaps[row] > 0:
                digests[row] = _digest(shingles)
                if digests[row] not in seen:
                    seen.add(digests[row])
                    shared[row] = shingles[is_shared][
                        np.argsort(doc_freq[is_shared], kind="stable")
                    ]
                    prefixes[row] = _build_prefix(
                        shared[row], len(shared[row]) - min_overlaps[row] + 1
                    )

        postings = pa.StructArray.from_arrays(
            np.concatenate(prefixes).view(np.int64).T, POSTING_COLUMNS
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                COPIES_COLUMN: block[COPIES_COLUMN],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": _to_list_array(
                    shared, pa.array(np.concatenate(shared).view(np.int64))
                ),
                "prefix": _to_list_array(prefixes, postings),
            }
        )

    texts = collapse_duplicates(documents.select(col("doc_id").cast("long"), "text"))
    return map_with_counts(
        texts,
        compute_num_blocks(texts),
        extract_keys,
        build_block_sets,
        SHINGLE_SET_SCHEMA,
    )


def compute_set_digest(text: Column | str, width: int) -> Column:
    """Return the ``digest`` of a text's shingle set, as computed by ``build_ordered_sets``."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(map(_digest, compute_shingle_sets(texts, width)), pa.binary())

    return arrow_udf(compute_digests, "binary")(text)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    sets = []
    for batch in iter_byte_batches(*flatten_to_bytes(pc.ascii_lower(texts))):
        word_hashes, offsets = hash_words(*batch)
        # Zero-pad each text so shingles never cross texts and a short text still yields one.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            shingles = (
                shingles * HASH_MULTIPLIER + padded[shift : shift + len(shingles)]
            )
        shingles = mix_hashes(shingles)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            num_shingles = max(end - start - width + 1, min(end - start, 1))
            text_shingles = np.sort(
                shingles[start + row * (width - 1) :][:num_shingles]
            )
            sets.append(text_shingles[mark_run_starts(text_shingles)])
    return sets


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles, digest_size=16).digest()


def _build_prefix(shingles: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` shingles, each with the signature of the suffix after it."""
    bits = np.zeros((len(shingles), len(SIGNATURE_COLUMNS)), np.uint64)
    bits[np.arange(len(shingles)), shingles >> 62] = np.uint64(1) << (
        shingles >> 56 & 63
    )
    cumulative_xor = np.bitwise_xor.accumulate(bits)
    return np.column_stack(
        [shingles[:length], cumulative_xor[:length] ^ cumulative_xor[-1]]
    )


def _to_list_array(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    offsets = sizes_to_offsets(np.array([len(part) for part in parts]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
