from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    lower_bound,
    pack_pieces,
)
from tallyloom.llm.tokens import get_tokenizer_path
from tests.llm.brute_force import min_bin_count
from tests.llm.corpora import assert_rows, prose, table


def group_and_check_sequences(pieces, capacity):
    """Group packed pieces by sequence, asserting each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate(
            (piece.length or 0 for piece in sequence), initial=0
        )
        assert offsets == [piece.offset for piece in sequence] and total <= capacity
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 21), st.lists(st.integers(0, 21), max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, lengths):
    lengths = sorted((min(length, capacity) for length in lengths), reverse=True)
    sizes = np.array(lengths, np.int64)
    loads = np.bincount(pack_best_fit(sizes, capacity), sizes)
    assert loads.max(initial=0) <= capacity
    assert (
        lower_bound(sizes, capacity) <= min_bin_count(lengths, capacity) <= len(loads)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 35), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "<|endoftext|>",
        prose(5000, 0),
    ]
    rows = [
        *enumerate(texts + [prose(n % 40, n) for n in range(150)]),
        (3, texts[3]),
        (None, "x"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, rows), get_tokenizer_path(), 64), 64, 50
    )
    pieces = packed_df.collect()
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert ids_by_sequence.keys() == group_and_check_sequences(pieces, 64).keys()

    expected = []
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected.append(
                (doc_id, piece_index, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual = [
        (
            *p[:3],
            np.frombuffer(ids_by_sequence[p.sequence_id], "<u4")[p.offset :][
                : p.length
            ].tolist(),
        )
        for p in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_repacking_continues_while_sequence_count_decreases(spark, caplog):
    rng = Random(0)
    pieces_df = table(
        spark, [(rng.randint(20, 60),) for _ in range(3000)], "length int"
    )
    with caplog.at_level("INFO", "tallyloom.llm.packing"):
        packed = pack_pieces(pieces_df, 100, partition_pieces=30).collect()
    assert len(packed) == 3000
    assert all(piece.lower_bound <= piece.partition_sequences for piece in packed)

    first_pass, *repack_rounds = (
        record.args for record in caplog.records if record.name.endswith("packing")
    )
    savings = [n_before - n_after for n_before, n_after, _ in repack_rounds]
    assert (
        len(group_and_check_sequences(packed, 100))
        == first_pass[1] - sum(savings)
        < first_pass[1]
    )
    n_before, n_after, improvable = repack_rounds[-1]
    assert all(savings[:-1]) and (
        n_after == n_before or not improvable or n_before <= 30
    )


def test_null_and_oversized_lengths_and_column_name_collisions(spark):
    packed_df = pack_pieces(table(spark, [(None,), (4,), (4,)], "length int"), 8)
    assert_rows(
        packed_df.select("offset", "item"), [(0, "extra"), (4, "extra"), (8, "extra")]
    )
    with pytest.raises(Exception, match="lengths must be from 0 to 8"):
        pack_pieces(table(spark, [(9,)], "length int"), 8)


def test_empty_table(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, []), get_tokenizer_path())
    )
    assert_rows(packed_df, [])
    assert_rows(assemble_sequences(packed_df), [])
