from math import cos, floor, inf, isqrt, nan, sin
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm.angles import compute_score_bounds
from tallyloom.llm.hard_negatives import (
    MiningConfig,
    build_angle_index,
    mine_hard_negatives,
)
from tallyloom.llm.vectors import to_exact_operands, stack_vectors
from tests.llm.brute_force import hard_negatives, nullify_int64_overflow
from tests.llm.corpora import assert_rows, table

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def whole(rows, scale=256):
    return [(i, label, [floor(scale * x) for x in vector]) for i, label, vector in rows]


def make_clustered_vectors(count, dim=12):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, dim))
    vectors = centroids[np.arange(count) % 6] + 0.15 * rng.normal(size=(count, dim))
    return [
        (i, i % 4, (rng.uniform(0.2, 2) * x).tolist()) for i, x in enumerate(vectors)
    ]


def test_clustered_vectors_across_blocks_and_tiles(spark):
    rows = make_clustered_vectors(600)
    index = build_angle_index(table(spark, rows, SCHEMA))
    result = mine_hard_negatives(
        index, col("vec_id") % 25 == 0, block_bytes=6000, tile_rows=40
    )
    expected = hard_negatives(whole(rows), lambda i: i % 25 == 0)
    assert len(expected) == 24 * 5 * 10
    assert_rows(result, expected)


def test_ties_parallel_vectors_and_boundary_scores(spark):
    rng = Random(0)
    rows = [(i - 40, i % 3, [float(rng.randint(-3, 10)), 0.0]) for i in range(90)]
    rows += [
        (i, i % 40, [float(rng.randint(-2, 2)) for _ in "xy"]) for i in range(100, 190)
    ]
    index = build_angle_index(table(spark, rows, SCHEMA), steps=1)
    result = mine_hard_negatives(index, lit(True), MiningConfig(3, 40), tile_rows=16)
    assert_rows(result, hard_negatives(whole(rows, 1), lambda i: True, 3, 40))


def test_bounds_contain_all_scores_and_prune_most_clustered_vectors(spark):
    index = build_angle_index(
        table(spark, make_clustered_vectors(900), SCHEMA), sample_rows=200
    ).toArrow()
    vectors = stack_vectors(index["embedding"])
    angles = stack_vectors(index["angles"])
    norms = index["norm"].to_numpy()
    candidate_masks = []
    for i in range(0, 900, 10):
        lower, upper = compute_score_bounds(norms[i], angles[i], norms, angles.T)
        scores = vectors @ vectors[i]
        assert ((lower <= scores) & (scores <= upper)).all()
        candidate_masks.append(
            (upper >= 0.3 * scores.max()) & (lower <= 0.9 * scores.max())
        )
    assert np.mean(candidate_masks) < 0.4


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (1, 0, [1.0, 2.0]),
        (2, 0, [3.0]),
        (3, 1, [2.0, 0.0, 8.0]),
        (4, 1, []),
        (5, 2, [0.0]),
    ]
    edge_cases = [
        (6, 1, None),
        (7, 1, [1.0, None]),
        (8, 1, [nan]),
        (9, 1, [inf]),
        (None, 1, [2.0]),
    ]
    edge_cases += [(10, None, [2.0]), (1, 0, [0.5, 2.0])]
    result = mine_hard_negatives(
        build_angle_index(table(spark, valid_rows * 2 + edge_cases, SCHEMA)), lit(True)
    )
    assert_rows(result, hard_negatives(whole(valid_rows), lambda i: True))


def test_scores_beyond_64_bits_rank_exactly(spark):
    magnitudes = [1.0, 2.0, 1e8, 2e8, 3e8, 4e8, 5e29, 6e29, 1e30, 5e299, 6e299, 1e300]
    rows = [
        (i, int(i % 3 == 2), [magnitude, 1.0]) for i, magnitude in enumerate(magnitudes)
    ]
    result = mine_hard_negatives(
        build_angle_index(table(spark, rows, SCHEMA)), lit(True)
    )
    assert_rows(
        result, nullify_int64_overflow(hard_negatives(whole(rows), lambda i: True))
    )


@pytest.mark.parametrize("bits", [24, 53, 62, 64])
def test_dot_product_is_exact_around_dtype_limits(bits):
    for max_value in range(isqrt(2**bits // 3) - 2, isqrt(2**bits // 3) + 3):
        left, right = to_exact_operands(*[np.full((1, 3), float(max_value))] * 2)
        assert int((left @ right[0])[0]) == 3 * max_value**2


def test_bounds_hold_for_large_norms_and_small_angles(spark):
    rng = np.random.default_rng(1)
    thetas = np.pi * rng.integers(0, 4, 300) / 2 + rng.normal(size=300) * 1e-4
    rows = [
        (i, 0, [1e4 * cos(theta), 1e4 * sin(theta)]) for i, theta in enumerate(thetas)
    ]
    index = build_angle_index(table(spark, rows, SCHEMA)).toArrow()
    vectors = stack_vectors(index["embedding"])
    angles = stack_vectors(index["angles"])
    norms = index["norm"].to_numpy()
    for row_idx, scores in enumerate(vectors @ vectors.T):
        lower, upper = compute_score_bounds(
            norms[row_idx], angles[row_idx], norms, angles.T
        )
        assert ((lower <= scores) & (scores <= upper)).all()


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0]), (1, 0, [1.0])]])
def test_returns_empty_when_no_triplets_exist(spark, rows):
    index = build_angle_index(table(spark, rows, SCHEMA))
    assert_rows(mine_hard_negatives(index, col("vec_id") == 0), [])
