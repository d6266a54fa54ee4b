from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import suffix_dedup
from tallyloom.llm.suffix_buckets import compute_bucket_pointers
from tallyloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import assert_rows, edited, prose, table


def corpus():
    passage = prose(60, 1).encode("ascii", "ignore").decode()
    text = prose(300, 2)
    texts = [
        None,
        "",
        "a" * 100,
        "a" * 101,
        "b" * 101,
        "ab " * 40_000,
        "é" * 300,
        text,
        text,
    ]
    texts += [passage[:99], f"<{passage[:99]}>", passage[:100], f"[{passage[:100]}]"]
    texts += [passage[150:220], passage[220:300], passage[150:300]]
    texts += [
        prose(12_000, 3) + text + prose(3000, 3),
        "à" + "語" * 50,
        "Ġ" + "語" * 50,
    ]
    texts += [edited(text, 6, seed) for seed in range(20)]
    texts += [
        f"{prose(n, n)} {passage[: 60 + n]} {prose(30, -n)}" for n in range(10, 90)
    ]
    return list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=4), st.integers(1, 25)
)
def test_bucket_pointers_order_suffixes_by_prefix(texts, depth):
    texts = [text * 2 for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    pointers = compute_bucket_pointers(
        np.frombuffer("".join(texts).encode(), np.uint8), offsets, depth
    )
    pairs = {
        (text[start : start + depth], pointers[offset + start])
        for text, offset in zip(texts, offsets)
        for start in range(len(text) - depth + 1)
    }
    ordered_pointers = [pointer for _, pointer in sorted(pairs)]
    assert len(pairs) == len(dict(pairs)) and ordered_pointers == sorted(
        set(ordered_pointers)
    )


@pytest.mark.parametrize("max_bucket", [4096, 3])
def test_matches_brute_force_for_any_max_bucket_size(spark, max_bucket):
    result_df = remove_duplicate_substrings(
        table(spark, corpus()), max_bucket=max_bucket
    )
    assert_rows(result_df.drop("kept_text"), remove_duplicate_spans(corpus(), 100))


@pytest.mark.parametrize("window", [1, 13])
def test_dense_duplicates_across_piece_boundaries(spark, monkeypatch, window):
    monkeypatch.setattr(suffix_dedup, "PIECE_WINDOWS", 50)
    rng = Random(window)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 200)))) for i in range(40)]
    result_df = remove_duplicate_substrings(table(spark, rows), window, max_bucket=100)
    assert_rows(result_df.drop("kept_text"), remove_duplicate_spans(rows, window))


def test_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [(1, "xàbcd"), (1, "xàbcd"), (None, "xàbcd!"), (2, "yĠbcd")]
    result_df = remove_duplicate_substrings(table(spark, rows), 4).select(
        "doc_id", "kept_text"
    )
    assert_rows(result_df, [(1, "xàbcd"), (1, "xàbcd"), (None, "!"), (2, "y\ufffd")])


def test_empty_table(spark):
    assert_rows(remove_duplicate_substrings(table(spark, [])), [])
