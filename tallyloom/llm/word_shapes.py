"""Word-shape tokenization and features for a vocabulary-independent tagger.

A token is an alphanumeric sequence or any other single non-whitespace character. Each token is
encoded as an integer *symbol* combining its *form* (the specific punctuation mark or cue word, or
otherwise its character classes), its length bin, and the type of whitespace gap preceding it.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyloom.llm.buffers import sliding_uint64_view, sizes_to_offsets

# Number of context tokens on each side of a token.
CONTEXT_TOKENS = 4

# Character class bit flags. A token's shape is the bitwise OR of its characters' flags.
LOWER = 1
UPPER = 2
DIGIT = 4
NOT_HEX = 8
MARK = 16
SPACE = 32
NUM_SHAPES = 16

# Words that appear in or near PII, matched case-insensitively on their first eight letters.
CUE_WORDS = """at dot com org net tel phone call fax card ssn ip password passwd pwd secret token key
    bearer version""".split()

# Form IDs, in order: shapes, ASCII marks, one ID for all non-ASCII marks, cue words, and padding.
FIRST_MARK = NUM_SHAPES
FIRST_CUE = NUM_SHAPES + 129
NO_TOKEN = FIRST_CUE + len(CUE_WORDS)
LENGTH_BIN_EDGES = [2, 3, 4, 5, 6, 8, 10, 13, 15, 16, 17, 20, 21, 24, 32]
GLUED, SPACED, APART = range(3)
FORMS = NO_TOKEN + 1
LENGTHS = len(LENGTH_BIN_EDGES) + 1
GAPS = 3

# A lone surrogate never occurs in valid text, so it is safe as padding between texts in a batch.
PAD_TOKEN = "\ud800"
LOOKBACK_CHARS = 2
PADDING = LOOKBACK_CHARS * "\n" + CONTEXT_TOKENS * f"{PAD_TOKEN}\n"

CHARS_PER_BATCH = 1 << 17
TOKEN_BOUNDARY = re.compile(r"[\W_]")


class Tokens(NamedTuple):
    """Token offsets and symbols for concatenated texts, plus the start offset of each text."""

    start: np.ndarray
    end: np.ndarray
    symbols: np.ndarray
    text_starts: np.ndarray


def _build_character_classes() -> np.ndarray:
    """Build the class lookup for the Unicode BMP. Higher code points use its last entry, a mark."""
    characters = np.arange(0x10000, dtype="<u4").view("<U1")
    case = np.where(np.strings.isupper(characters), UPPER, LOWER)
    classes = np.where(np.strings.isalnum(characters), case | NOT_HEX, MARK).astype(
        np.uint8
    )
    classes[np.strings.isspace(characters)] = SPACE
    for hex_chars, char_class in (
        (b"abcdef", LOWER),
        (b"ABCDEF", UPPER),
        (b"0123456789", DIGIT),
    ):
        classes[list(hex_chars)] = char_class
    return classes


def _build_symbol_features() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each symbol to its feature IDs and its *outline* ID.

    Outlines distinguish individual marks, alphabetic words, numbers and words containing digits,
    the last two also by length. The features are form, form x length, form x gap, and gap x coarse
    category (word, contains a digit, punctuation or padding).
    """
    dims = FORMS, LENGTHS, GAPS
    form, length, gap = np.unravel_index(np.arange(np.prod(dims)), dims)
    is_mark = (form >= FIRST_MARK) & (form < FIRST_CUE)
    has_digit = (form < NUM_SHAPES) & ((form & DIGIT) > 0)
    category = np.select([has_digit, is_mark, form == NO_TOKEN], [1, 2, 3])
    values = np.column_stack(
        [form, form * LENGTHS + length, form * GAPS + gap, category * GAPS + gap]
    )
    features = values + sizes_to_offsets(
        np.array([FORMS, FORMS * LENGTHS, FORMS * GAPS])
    )

    coarse_form = np.where((category > 1) | (form == DIGIT), form, category)
    return (
        features,
        np.unique(coarse_form * LENGTHS + length * has_digit, return_inverse=True)[1],
    )


CHARACTER_CLASSES = _build_character_classes()
CUE_KEYS = np.sort(
    [np.uint64(int.from_bytes(cue.encode()[:8], "little")) for cue in CUE_WORDS]
)
FEATURES, OUTLINES = _build_symbol_features()


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize a batch of texts, with ``CONTEXT_TOKENS`` padding tokens around each text.

    The input is processed in bounded segments that end on token boundaries, so no token is split.
    """
    joined = PADDING.join(["", *texts, ""])
    offset = LOOKBACK_CHARS
    segments = []
    while offset < len(joined):
        segment_end = TOKEN_BOUNDARY.search(
            joined, min(offset + CHARS_PER_BATCH, len(joined) - 1)
        ).end()
        segment_start = offset - LOOKBACK_CHARS
        start, end, symbols = _tokenize_segment(joined[segment_start:segment_end])
        segments.append(
            (
                segment_start + start.astype(np.int32),
                segment_start + end.astype(np.int32),
                symbols,
            )
        )
        offset = segment_end
    sizes = np.array([len(text) + len(PADDING) for text in texts], np.int64)
    return Tokens(
        *map(np.concatenate, zip(*segments)), len(PADDING) + sizes_to_offsets(sizes)
    )


def _tokenize_segment(segment: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token start offsets, end offsets and symbols.

    The first ``LOOKBACK_CHARS`` characters are used only to determine the preceding gap.
    """
    code_points = np.frombuffer(
        f"{segment} ".encode("utf-32-le", "surrogatepass"), "<u4"
    )
    classes = CHARACTER_CLASSES.take(code_points, mode="clip")
    ascii_codes = np.minimum(code_points, 128).astype(np.uint8)
    is_nonspace = classes != SPACE
    is_alnum = classes < MARK
    is_boundary = ~(is_alnum[LOOKBACK_CHARS:] & is_alnum[LOOKBACK_CHARS - 1 : -1])
    start = LOOKBACK_CHARS + np.flatnonzero(is_nonspace[LOOKBACK_CHARS:] & is_boundary)
    end = (
        LOOKBACK_CHARS
        + 1
        + np.flatnonzero(is_nonspace[LOOKBACK_CHARS:-1] & is_boundary[1:])
    )

    shape = np.bitwise_or.reduceat(classes, start) % NUM_SHAPES
    form = np.where(is_alnum[start], shape, FIRST_MARK + ascii_codes[start]).astype(
        np.int64
    )
    unused_bits = (64 - 8 * np.minimum(end - start, 8)).view(np.uint64)
    prefix = (
        sliding_uint64_view(ascii_codes | 0x20)[start] << unused_bits >> unused_bits
    )
    cue_index = np.minimum(np.searchsorted(CUE_KEYS, prefix), len(CUE_WORDS) - 1)
    form = np.where(CUE_KEYS[cue_index] == prefix, FIRST_CUE + cue_index, form)
    form[code_points[start] == ord(PAD_TOKEN)] = NO_TOKEN
    length = np.searchsorted(LENGTH_BIN_EDGES, np.arange(64), "right").take(
        end - start, mode="clip"
    )
    is_single_space = is_nonspace[start - 2] & (ascii_codes[start - 1] != ord("\n"))
    gap = np.select([is_nonspace[start - 1], is_single_space], [GLUED, SPACED], APART)
    return start, end, ((form * LENGTHS + length) * GAPS + gap).astype(np.uint16)
