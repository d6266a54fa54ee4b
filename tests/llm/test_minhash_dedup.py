import numpy as np
import pytest

from tallyloom.llm import hyperminhash
from tallyloom.llm.buffers import mix_hashes
from tallyloom.llm.hyperminhash import HyperMinHashSketcher
from tallyloom.llm.minhash_dedup import find_minhash_groups
from tests.llm.brute_force import cluster_near_duplicates
from tests.llm.corpora import assert_rows, edited, prose, table
from tests.support import LARGE_TABLE_CONF, settings, shuffle_reads

SKETCHER = HyperMinHashSketcher(0.85)


def expected(documents, width=3, threshold=0.85):
    return [
        (*row, row[0] == row[2])
        for row in cluster_near_duplicates(documents, width, threshold)
    ]


def sketch_random_pairs(n_shared, n_unique, n_pairs):
    """Sketch random set pairs with ``n_shared`` common hashes and ``n_unique`` unique to each set."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return [SKETCHER.registers(list(side)) for side in sides]


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 600, np.uint64)
    min_by_bucket = {}
    for raw_hash, mixed_hash in zip(hashes.tolist(), mix_hashes(hashes).tolist()):
        bucket = (raw_hash >> 32) * SKETCHER.buckets >> 32
        min_by_bucket[bucket] = min(min_by_bucket.get(bucket, 2**64), mixed_hash)
    for bucket, register in enumerate(SKETCHER.registers([hashes])[0].tolist()):
        zeros, _, rest = f"{min_by_bucket.get(bucket, 0):064b}".partition("1")
        expected_fields = (
            (len(zeros) + 1, 1023 - int(rest[:10], 2))
            if bucket in min_by_bucket
            else (0, 0)
        )
        assert divmod(register, 1024) == expected_fields


@pytest.mark.parametrize("scale", [1, 10, 200])
def test_pairs_at_threshold_pass_banding_and_similarity_filter(scale):
    left, right = sketch_random_pairs(34 * scale, 3 * scale, 500)
    band_matches = SKETCHER.band_keys(left) == SKETCHER.band_keys(right)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.85**SKETCHER.band_registers, abs=0.02)
    sizes = np.array([37 * scale])
    assert all(
        SKETCHER.may_link(x, sizes[0], y[None], sizes)[0] for x, y in zip(left, right)
    )


def test_similarity_filter_rejects_pairs_far_below_threshold():
    pairs = zip(*sketch_random_pairs(600, 200, 200))
    sizes = np.array([800])
    assert not any(SKETCHER.may_link(x, 800, y[None], sizes)[0] for x, y in pairs)


@pytest.mark.parametrize("size", [200, 5000])
def test_estimate_corrects_for_collisions_between_disjoint_sets(monkeypatch, size):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    (left, right), sizes = sketch_random_pairs(0, size, 300), np.array([size])
    mean_collisions = ((left == right) & (left != 0)).sum(axis=1).mean()
    assert mean_collisions == pytest.approx(
        SKETCHER.chance_agreements(size, sizes)[0], rel=0.08
    )
    estimates = [
        SKETCHER.estimate(x, size, y[None], sizes)[0] for x, y in zip(left, right)
    ]
    assert mean_collisions > 3 and abs(np.mean(estimates)) < 0.003


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force(spark, width, threshold):
    sizes = [8, 9, 30, 60, 150, 400]
    texts = [edited(prose(n, n), seed % 7, seed) for n in sizes for seed in range(25)]
    edit_chain = [prose(200, 1)]
    for seed in range(30):
        edit_chain.append(edited(edit_chain[-1], 3, seed))
    documents = [(37 * i % 211 - 9, text) for i, text in enumerate(texts + edit_chain)]
    result_df = find_minhash_groups(table(spark, documents), width, threshold)
    assert_rows(result_df, expected(documents, width, threshold))


def test_links_near_duplicates_across_chunks(spark, no_broadcasts):
    texts = [edited(prose(150, 0), 1 + seed % 6, seed) for seed in range(200)]
    texts += [edited(text, 1, 1000 + seed) for seed, text in enumerate(texts[5::6])]
    documents = list(enumerate(texts))
    result_df = find_minhash_groups(
        table(spark, documents), 3, 0.85, chunk_bytes=60_000
    )
    assert_rows(result_df, expected(documents))


def test_shuffle_size_is_linear_for_large_near_duplicate_group(spark):
    base_text = prose(150, 0)
    documents_df = table(
        spark, [(seed, edited(base_text, seed % 2, seed)) for seed in range(4000)]
    )
    with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
        rows = find_minhash_groups(documents_df, 3, 0.85, chunk_bytes=500_000).collect()
    assert len(rows) == 4000 and {row.component_id for row in rows} == {0}
    assert max(map(sum, stages)) < 10 * len(rows)


def test_edge_case_rows(spark):
    long_text, text = prose(150_000, 1), prose(80, 2)
    unique_id_rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "oNE\n"),
        (6, "É"),
        (7, "é"),
    ]
    unique_id_rows += [
        (8, long_text),
        (9, edited(long_text, 500, 0)),
        (10, text),
        (11, f"{text} more"),
    ]
    result_df = find_minhash_groups(
        table(spark, [*unique_id_rows, (11, "a b"), (None, text), unique_id_rows[9]]),
        3,
        0.85,
    )
    expected_extra_rows = [
        (11, 1, 10, False),
        (None, 78, None, True),
        (10, 78, 10, True),
    ]
    assert_rows(result_df, expected(unique_id_rows) + expected_extra_rows)


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, prose(20, 0))]])
def test_empty_and_single_row_tables(spark, documents):
    assert_rows(
        find_minhash_groups(table(spark, documents), 3, 0.85), expected(documents)
    )
