"""Tests that compare indexed search with a brute-force search of every query-document pair."""

import random
import tracemalloc
from string import ascii_lowercase

import pyarrow as pa
import pytest

from tallyloom.jobs import JOBS
from tallyloom.operators import search_index
from tallyloom.operators.search import Corpus
from tallyloom.operators.search_index import IndexedCorpus
from tallyloom.sources import store
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table
from tests.brute_force import EXPECTED
from tests.brute_force.search import make_search_fn
from tests.odd_tables import START
from tests.support import (
    InputTables,
    assert_same_rows,
    bytes_read,
    list_data_files,
    write_tables,
)
from tests.test_search import sample_needles, random_texts


def assert_search_matches_brute_force(spark, data_dir, queries):
    corpus = IndexedCorpus(
        read_table(spark, data_dir, "help_docs"), Workspace(spark, data_dir)
    )
    hits = corpus.hits(
        spark.createDataFrame(queries, "needle string, max_results long")
    )
    search = make_search_fn(InputTables(data_dir))
    expected = [
        (*query, hit_no, hit.doc_id)
        for query in queries
        for hit_no, hit in enumerate(search(*query), 1)
    ]
    assert_same_rows(hits.select("needle", "max_results", "hit_no", "doc_id"), expected)


@pytest.mark.parametrize("alphabet", ["ab", "aB \n.\\%é🙂\0"])
def test_index_matches_brute_force_across_query_lengths_and_limits(
    spark, tmp_path, monkeypatch, alphabet
):
    monkeypatch.setattr(search_index, "BLOCK_BITS", 5)
    monkeypatch.setattr(store, "KEYS_PER_BUCKET", 40)
    monkeypatch.setattr(search_index, "POSTINGS_PER_CHARACTER", 10**6)
    monkeypatch.delattr(Corpus, "_matches")
    rng = random.Random(1)
    texts = random_texts(rng, 150, alphabet)
    documents = [
        (3 * i - 50, rng.choice([None, "", text[:9]]), rng.choice([*texts, None, None]))
        for i, text in enumerate(texts)
    ]
    short_needles = {
        text[start : start + size]
        for text in texts[:9]
        for start in (0, 7)
        for size in range(9)
    }
    needles = sorted(
        {
            needle.lower()
            for needle in [*sample_needles(rng, texts, 40), *short_needles, "z"]
        }
    )
    queries = [(needle, rng.choice([1, 3, 20, -2, 2**63 - 1])) for needle in needles]
    assert_search_matches_brute_force(
        spark, write_tables(tmp_path, help_docs=documents), queries
    )


def test_reindexes_changed_corpus_and_falls_back_to_scan_for_costly_batch(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, help_docs=[(1, "Tasks", None)])
    assert_search_matches_brute_force(spark, data_dir, [("task", 3)])
    write_tables(tmp_path, help_docs=[(0, None, "More tasks")])
    assert_search_matches_brute_force(spark, data_dir, [("task", 3)])

    files = list_data_files(tmp_path)
    monkeypatch.setattr(search_index, "POSTINGS_PER_CHARACTER", 0)
    monkeypatch.delattr(IndexedCorpus, "_candidates")
    assert_search_matches_brute_force(spark, data_dir, [("task", 3)])
    assert list_data_files(tmp_path) == files


def test_micro_batch_of_selective_searches_reads_small_fraction_of_corpus(
    spark, tmp_path
):
    rng = random.Random(2)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(200_000)
    ]
    bodies = [" ".join(rng.choices(words, k=45)) for _ in range(60_000)]
    data_dir = write_tables(
        tmp_path / "data",
        help_docs=[(i, f"Page {i}", body) for i, body in enumerate(bodies)],
        search_requests=[(0, "page 7", 1, START)],
    )
    JOBS["stream_doc_search"](spark, data_dir, tmp_path / "output")

    searches = [(i, rng.choice(bodies)[20:29], 3, START) for i in range(1, 4)]
    write_tables(data_dir, search_requests=searches)
    with bytes_read(spark) as byte_counts:
        result = JOBS["stream_doc_search"](spark, data_dir, tmp_path / "output")
    assert_same_rows(result, EXPECTED["stream_doc_search"](InputTables(data_dir)))
    assert 0 < sum(byte_counts) < 0.05 * sum(map(len, bodies))


def test_indexing_long_texts_uses_bounded_memory():
    batch = pa.record_batch({"doc_id": range(300), "text": ["ab" * 5000] * 300})
    tracemalloc.start()
    posting_lists = pa.Table.from_batches(
        search_index._build_partial_postings(12, [batch])
    ).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    postings = [
        (row["gram"], doc_id) for row in posting_lists for doc_id in row["doc_ids"]
    ]
    ngrams = ["", "a", "b", "ab", "ba", "aba", "bab"]
    assert_same_rows(
        postings, [(ngram, doc_id) for ngram in ngrams for doc_id in range(300)]
    )
    assert peak_bytes < 48 * 2**20
