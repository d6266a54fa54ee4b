from math import floor, inf, nan
from random import Random

from tallyloom.llm import staging
from tallyloom.llm.query_blocks import QUERY_BYTES
from tallyloom.llm.top_k import top_k
from tests.llm.brute_force import nearest_neighbors, nullify_int64_overflow
from tests.llm.corpora import assert_rows, table
from tests.support import LARGE_TABLE_CONF, settings, shuffle_reads

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_tie_breaking_across_tiles_and_tree_levels(spark, monkeypatch):
    monkeypatch.setattr(staging, "FAN_IN", 3)
    rng = Random(0)
    vectors = [(i - 50, [rng.randint(-2, 2) for _ in range(3)]) for i in range(200)]
    vectors += [(i, [2, 2, 2]) for i in range(1000, 1100)]
    queries = vectors[::7]
    with settings(spark, LARGE_TABLE_CONF):
        result_df = top_k(
            table(spark, queries, INTEGER_VECTOR_SCHEMA),
            table(spark, vectors, INTEGER_VECTOR_SCHEMA),
            5,
            tile_rows=25,
        )
    assert_rows(result_df, nearest_neighbors(queries, vectors, 5))


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, [-1.0, 1.0, 8.0]), (4, [4.0, 0.25])]
    edge_case_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [-inf]),
        (None, [9.0]),
        (1, [0.0, 2.0]),
    ]
    vectors_df = table(
        spark, valid_rows + valid_rows[:2] + edge_case_rows, DOUBLE_VECTOR_SCHEMA
    )
    assert_rows(
        top_k(vectors_df, vectors_df, 5), nearest_neighbors(valid_rows, valid_rows, 5)
    )


def test_large_integers_rank_exactly(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [2**62]),
        (5, []),
    ]
    rows += [(6, [2**62, 1]), (7, [-(2**63)])]
    vectors_df = table(spark, rows, INTEGER_VECTOR_SCHEMA)
    assert_rows(
        top_k(vectors_df, vectors_df, 6, tile_rows=2),
        nullify_int64_overflow(nearest_neighbors(rows, rows, 6)),
    )


def test_quantized_components_beyond_64_bits_rank_exactly(spark):
    rows = list(
        enumerate([x, 0.3] for x in (1e8, 2e8, 3e8, 1e30, 2e30, -1e30, -2e30, -0.001))
    )
    quantized = [(i, [floor(256 * x) for x in vector]) for i, vector in rows]
    vectors_df = table(spark, rows, DOUBLE_VECTOR_SCHEMA)
    with settings(spark, LARGE_TABLE_CONF):
        assert_rows(
            top_k(vectors_df, vectors_df, 7, 256),
            nullify_int64_overflow(nearest_neighbors(quantized, quantized, 7)),
        )


def test_candidates_are_shuffled_once_regardless_of_block_count(spark):
    rng = Random(1)
    rows = [(i, [rng.randint(-99, 99) for _ in range(4)]) for i in range(3000)]
    queries_df = table(spark, rows[:40], INTEGER_VECTOR_SCHEMA)
    candidates_df = table(spark, rows, INTEGER_VECTOR_SCHEMA)
    with shuffle_reads(spark) as stages:
        result_df = top_k(
            queries_df, candidates_df, 2, block_bytes=2 * (QUERY_BYTES + 32)
        )
        assert_rows(result_df, nearest_neighbors(rows[:40], rows, 2))
    assert sum(map(sum, stages)) < 1.5 * len(rows)


def test_empty_and_single_row_tables(spark):
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    single_df = table(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    for queries_df, candidates_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert_rows(top_k(queries_df, candidates_df, 5), [])
