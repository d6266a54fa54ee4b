"""Heavily duplicated rows must not cause task skew, and every duplicate must be preserved."""

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import repeated_rows, shingle_sets, suffix_dedup
from tallyloom.llm.jaccard_join import find_similar_groups
from tallyloom.llm.key_counts import map_with_counts
from tallyloom.llm.repeated_rows import (
    MAX_DUPLICATES,
    collapse_duplicates,
    expand_duplicates,
)
from tests.llm.corpora import assert_rows, prose, table

TEXT, OTHER = prose(40, 1), prose(40, 2)
ROWS = (
    [(7, TEXT)] * 1500
    + [(None, OTHER), (None, None)] * 600
    + [(3, TEXT), (3, TEXT), (9, "")]
)


@pytest.fixture
def most_repeats(monkeypatch):
    """Record the count of the most frequent row in each DataFrame passed to ``map_with_counts``."""
    max_counts = []

    def record_max_count(df, *args):
        max_counts.append(df.groupBy(df.columns).count().agg(F.max("count")).first()[0])
        return map_with_counts(df, *args)

    for module in (shingle_sets, suffix_dedup):
        monkeypatch.setattr(module, "map_with_counts", record_max_count)
    return max_counts


@pytest.mark.parametrize("listed_ids, rows_left", [(1000, 6), (1, 5)])
def test_collapse_and_expand_round_trip(spark, monkeypatch, listed_ids, rows_left):
    monkeypatch.setattr(repeated_rows, "MAX_LISTED_IDS", listed_ids)
    collapsed_df = collapse_duplicates(table(spark, ROWS))
    assert collapsed_df.count() == rows_left
    assert_rows(expand_duplicates(collapsed_df).drop("copy"), ROWS)


def test_collapse_avoids_shuffle_when_ids_have_few_duplicates(spark):
    collapsed_df = collapse_duplicates(table(spark, ROWS[-3:]))
    assert (
        "Exchange" not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_find_similar_groups_handles_duplicate_skew(spark, most_repeats):
    expected = [(7, 36, 3)] * 1500 + [(None, 36, None), (None, 0, None)] * 600
    assert_rows(
        find_similar_groups(table(spark, ROWS)),
        [*expected, (3, 36, 3), (3, 36, 3), (9, 0, 9)],
    )
    assert max(most_repeats) <= MAX_DUPLICATES


def test_remove_duplicate_substrings_handles_duplicate_skew(spark, most_repeats):
    result_df = suffix_dedup.remove_duplicate_substrings(table(spark, ROWS)).select(
        "doc_id", "kept_text"
    )
    assert_rows(
        result_df,
        [(doc_id, "" if doc_id == 7 else text or "") for doc_id, text in ROWS],
    )
    assert max(most_repeats) <= MAX_DUPLICATES
