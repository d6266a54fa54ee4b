"""Compute token counts and token ids by batch-encoding texts in Arrow UDFs.

Texts are split at *safe boundaries*, where whitespace, a comma or a period follows a word. No token
spans such a boundary, so the parts encode to the same ids as the full text. This allows batches to
be balanced by byte size, and lets each task cache the encodings of repeated parts. Text without a
safe boundary cannot be split and is encoded in a single call, regardless of its length.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull
from tokenizers import Tokenizer

from tallyloom.llm.buffers import (
    slice_by_size,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

TEXT_BATCH_BYTES = 1 << 22
ENCODE_BATCH_BYTES = 1 << 13
WORDS_PER_TEXT = 64
MAX_REMEMBERED_BYTES = 6 * 2**20

# Whitespace characters (including U+180E, for older Unicode versions) and their final UTF-8 bytes.
WHITESPACE_CHARACTERS = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in WHITESPACE_CHARACTERS]
)
IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# (separators to split before, whether to drop the separator), from finest-grained to no splitting.
SPLIT_STRATEGIES = [
    (b" \n,.", False),
    (b" \n", False),
    (b" ", False),
    (b" ", True),
    (b"", False),
]

# A word with a single leading space, and the marker for that space in byte-level vocabularies.
SPACE_PREFIXED_WORD_PATTERN = r"^ [^\p{Z}\p{C}]+$"
BPE_SPACE_MARKER = "Ġ"


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the length of ``text`` in UTF-8 bytes and in tokens.

    Accepts a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file. No special
    tokens are added, and there is no truncation or padding. Special tokens within a text get the
    library's default handling. The UDF returns only counts to the JVM. Null text is treated as
    empty, and no rows are dropped.
    """

    def count_batch(encoder: _CachingEncoder, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_idx, cache_idx in encoder.batches(texts):
            np.add.at(counts, row_idx, encoder.lengths[cache_idx])
        return pa.array(counts)

    n_tokens = _make_encoding_udf(documents, tokenizer_path, count_batch, "long")(
        "text"
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token ids packed as little-endian uint32. Tokenizes like ``count_tokens``."""

    def encode_batch(encoder: _CachingEncoder, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        ids = bytearray()
        for row_idx, cache_idx in encoder.batches(texts):
            lengths = encoder.lengths[cache_idx]
            np.add.at(counts, row_idx, lengths)
            ids.extend(
                encoder.ids[
                    concat_ranges(sizes_to_offsets(encoder.lengths)[cache_idx], lengths)
                ]
            )
        offsets = pa.array(ID_BYTES * sizes_to_offsets(counts), pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, offsets, pa.py_buffer(ids)]
        )

    ids = _make_encoding_udf(documents, tokenizer_path, encode_batch, "binary")("text")
    return documents.withColumn("ids", ids)


def _make_encoding_udf(
    rows: DataFrame, path: str, batch_fn: Callable, return_type: str
) -> Callable:
    """Create an Arrow UDF that applies ``batch_fn`` to each batch, using one encoder per task.

    The tokenizer file (a few megabytes) is broadcast, so executors do not need a local copy.
    """
    kind = Path(path).suffix
    if kind not in (".json", ".model"):
        raise ValueError(f"expected a .json or .model tokenizer, not {path}")
    broadcast_model = rows.sparkSession.sparkContext.broadcast(Path(path).read_bytes())

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _CachingEncoder(broadcast_model.value, kind)
            yield batch_fn(encoder, texts)

    # Mark as nondeterministic, or the optimizer duplicates the call in every filter on its result.
    return arrow_udf(encode_batches, return_type).asNondeterministic()


class _CachingEncoder:
    """A tokenizer wrapper that caches the token ids and token count of each distinct text part."""

    def __init__(self, model: bytes, kind: str):
        if kind == ".json":
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            vocabulary = tokenizer.get_vocab().items()
            self._spaced_ids = np.array(
                [
                    token_id
                    for token, token_id in vocabulary
                    if token[:1] == BPE_SPACE_MARKER
                ]
            )
            special_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
        else:
            # Import lazily so that sentencepiece remains an optional dependency.
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=model)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self._spaced_ids, special_tokens = np.empty(0), []

        self._choose_boundaries(special_tokens)

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and cache index of each part, in batches of similar byte size."""
        data, offsets = flatten_to_bytes(texts)
        consumed_bytes = 0
        for start in range(0, len(data), TEXT_BATCH_BYTES):
            end = min(start + TEXT_BATCH_BYTES, len(data))
            part_offsets = np.append(
                consumed_bytes, self._boundaries(data, offsets, start, end)
            )
            if len(part_offsets) > 1:
                parts_per_row = np.diff(np.searchsorted(part_offsets[:-1], offsets))
                row_idx = np.repeat(np.arange(len(texts)), parts_per_row)
                parts = _to_string_array(data, part_offsets)
                if self._drops_space:
                    is_text_start = part_offsets[:-1] == offsets[row_idx]
                    parts = pc.if_else(
                        is_text_start, parts, pc.utf8_slice_codeunits(parts, 1)
                    )
                yield row_idx, self._number(parts)
                consumed_bytes = part_offsets[-1]

    def _boundaries(
        self, data: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return the byte offsets of text ends and safe boundaries in ``(start, end]``."""
        chunk = data[start : end + 2]
        is_boundary = np.zeros(end - start, bool)
        for separator in self._separators:
            is_boundary[: len(chunk[1:-1])] |= chunk[1:-1] == separator
        positions = np.flatnonzero(is_boundary)
        prev_bytes = chunk[positions]
        is_punctuation = chunk[positions + 1] > ord(" ")
        is_boundary[positions] = np.where(
            is_punctuation, IS_LETTER[prev_bytes], ~IS_WHITESPACE_END_BYTE[prev_bytes]
        )
        # Never split off a text's last byte, which could leave a part containing only a space.
        text_ends = offsets - start - 1
        is_boundary[
            text_ends[(text_ends > 0) & (text_ends <= len(is_boundary))] - 1
        ] = False
        is_boundary[text_ends[(text_ends >= 0) & (text_ends < len(is_boundary))]] = True
        return start + 1 + np.flatnonzero(is_boundary)

    def _number(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each part, encoding and caching any misses."""
        cache_offsets = sizes_to_offsets(pc.binary_length(self._parts).to_numpy())
        if cache_offsets[-1] > MAX_REMEMBERED_BYTES:
            # Evict the newest entries, since the parts seen first tend to be the most frequent.
            num_retained = (
                int(np.searchsorted(cache_offsets, MAX_REMEMBERED_BYTES // 2)) - 1
            )
            self._parts, self.lengths = (
                self._parts[:num_retained],
                self.lengths[:num_retained],
            )
            self.ids = self.ids[: self.lengths.sum()]

        num_cached = len(self._parts)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._parts, parts]))
        self._parts, new_parts = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[num_cached:],
        )
        can_concat = (
            pc.match_substring_regex(new_parts, SPACE_PREFIXED_WORD_PATTERN).to_numpy(
                False
            )
            & self._joins_words
        )
        lengths = np.zeros(len(new_parts), np.int64)
        concat_ids, lengths[can_concat] = self._encode_joined(
            new_parts.filter(can_concat)
        )
        individual_ids, lengths[~can_concat] = self._encode_each(
            new_parts.filter(~can_concat)
        )
        ids = np.zeros(lengths.sum(), "<u4")
        concat_mask = np.repeat(can_concat, lengths)
        ids[concat_mask], ids[~concat_mask] = concat_ids, individual_ids
        self.ids, self.lengths = np.append(self.ids, ids), np.append(
            self.lengths, lengths
        )
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts individually; return the flattened token ids and the count per text."""
        ids, lengths = [np.empty(0, "<u4")], []
        for batch in slice_by_size(
            pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES
        ):
            encoded = self._encode(texts[batch].to_numpy(zero_copy_only=False).tolist())
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but concatenate space-prefixed words first to halve the cost."""
        data, offsets = flatten_to_bytes(words)
        text_offsets = np.append(offsets[:-1:WORDS_PER_TEXT], len(data))
        ids, _ = self._encode_each(_to_string_array(data, text_offsets))
        return ids, np.diff(
            np.flatnonzero(np.isin(ids, self._spaced_ids)), append=len(ids)
        )

    def _choose_boundaries(self, special_tokens: list[str]) -> None:
        """Select the first split strategy that preserves the token ids of a set of edge cases.

        Some tokenizers prepend a space to every input, which replaces the space dropped at the
        split. Falls back to no splitting.
        """
        words = ["of", "The", "é", "12", "'s", ".", "語", *special_tokens[:8]]
        delimiters = [" ", "  ", "\n", " \n", "\n\n ", ".", ", "]
        probes = ["".join(probe) for probe in product(words, delimiters, [*words, ""])]
        expected_ids = list(chain.from_iterable(self._encode(probes)))
        uses_space_marker = np.isin(
            self._encode([" of"])[0][:1], self._spaced_ids
        ).any()
        for separators, drops_space in SPLIT_STRATEGIES:
            self._separators, self._drops_space = separators, drops_space
            self._joins_words = bool(uses_space_marker and separators)
            self._parts = pa.array([], pa.large_string())
            self.ids, self.lengths = np.empty(0, "<u4"), np.empty(0, np.int64)
            split_ids = [
                self.ids[
                    concat_ranges(
                        sizes_to_offsets(self.lengths)[cache_idx],
                        self.lengths[cache_idx],
                    )
                ]
                for _, cache_idx in self.batches(pa.array(probes))
            ]
            if np.concatenate(split_ids).tolist() == expected_ids:
                return


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
