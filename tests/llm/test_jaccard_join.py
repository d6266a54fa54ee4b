from random import Random

import pytest

from tallyloom.llm import jaccard_join
from tallyloom.llm.components import find_connected_components
from tallyloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, edited, prose, table


def corpus():
    long_text = prose(30_000, 0)
    chain_words = prose(400, 1).split()
    texts = [
        None,
        "",
        " \t",
        "a",
        "A ",
        "a b",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "x " * 9,
        "x " * 99,
    ]
    texts += [long_text, edited(long_text, 100, 0), edited(long_text, 2000, 0)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (19, 20, 23)]
    texts += [edited(prose(60 + 40 * (n % 5), n % 5 + 2), n % 4, n) for n in range(100)]
    return list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark):
    result = find_similar_groups(table(spark, corpus()), 4, 0.85)
    assert_rows(result, brute_force.cluster_near_duplicates(corpus(), 4, 0.85))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = Random(1)
    rows = [
        (i, " ".join(rng.sample("abcdefghijkl", rng.randint(1, 10))))
        for i in range(400)
    ]
    nodes = {frozenset(text.split()): doc_id for doc_id, text in reversed(rows)}
    members = [(doc_id, nodes[frozenset(text.split())]) for doc_id, text in rows]
    edges_df, duplicates_df = find_similar_pairs(table(spark, rows), 1, threshold)
    assert_rows(
        edges_df, brute_force.similar([rows[i] for i in nodes.values()], 1, threshold)
    )
    assert_rows(
        duplicates_df, [(doc_id, node) for doc_id, node in members if doc_id != node]
    )


def test_large_group_verifies_linear_number_of_unique_pairs(
    spark, monkeypatch, no_broadcasts
):
    verified_pairs = []
    original_verify = jaccard_join._JaccardJoin.verify

    def spy_verify(join, pairs):
        verified_pairs.extend(pairs.select("a", "b").collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", spy_verify)
    rows = [(i, edited(prose(150, 0), 1, i)) for i in range(1500)]
    result = find_similar_groups(table(spark, rows))
    assert_rows(result.groupBy("component_id").count(), [(0, 1500)])
    assert len(set(verified_pairs)) == len(verified_pairs) < 4 * len(rows)


def test_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a b"), (2, "a b"), (2, "a b"), (3, "A  b"), (4, None), (5, None)]
    docs_df = table(spark, rows)
    expected = [(None, 1, None), (2, 1, 2), (2, 1, 2), (3, 1, 2), (4, 0, 4), (5, 0, 5)]
    assert_rows(find_similar_groups(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(None,), (2,), (4,), (5,)])


def test_different_texts_with_same_id_share_component(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (3, "b")]
    assert_rows(
        find_similar_groups(table(spark, rows)), [(doc_id, 1, 1) for doc_id, _ in rows]
    )


def test_retains_unique_text_sharing_id_with_duplicate(spark):
    rows = [(1, "a b"), (2, "A  b"), (2, "unique"), (2, None), (3, "a b"), (3, "a b")]
    deduped_df = drop_near_duplicates(table(spark, rows))
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b"), (2, "unique"), (2, None)]
    )


def test_empty_table(spark):
    assert_rows(find_similar_groups(table(spark, [])), [])


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(100, 400), k=2) for _ in range(200)),
    ]
    labels = brute_force.components(range(400), edges)
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert_rows(
        find_connected_components(table(spark, edges, "a bigint, b bigint")), expected
    )
