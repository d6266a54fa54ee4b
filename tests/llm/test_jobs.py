"""Test each corpus job on the sample tables against SQL, brute force or held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import jobs
from tallyloom.llm.license_notices import build_template_rows
from tallyloom.llm.merkle import LEAF_FIELDS, concat_sibling_digests
from tallyloom.llm.staging import ARROW_BATCH_BYTES_CONF, BATCH_BYTES
from tallyloom.llm.tables import COLUMN_TYPES
from tallyloom.llm.tokens import count_tokens, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, read_rows
from tests.result_schemas import format_schema

SQL = jobs.equivalent_sql()

SCHEMAS = {
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "benchmark_contamination": (
        "doc_id bigint, contaminated boolean, "
        "matches array<struct<item_id:bigint,containment:double>>"
    ),
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score bigint",
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "personal_data_report": (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    "license_report": (
        "doc_id bigint, license string, matches array<struct<license:string,containment:double>>"
    ),
    "packing_plan": (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint, partition_sequences bigint, lower_bound bigint"
    ),
    "repeated_passages": (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint",
    "corpus_manifest": (
        "doc_id bigint, position bigint, leaf string, subroot string, root string, "
        "proof array<string>, folded_root string, verified boolean"
    ),
    "minhash_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "hard_negatives": (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
        "positive_score bigint, negative_score bigint"
    ),
}


@pytest.fixture
def run(spark, sample_dir):
    def run_job(name):
        result_df = jobs.JOBS[name](spark, sample_dir)
        assert format_schema(result_df) == SCHEMAS[name]
        return result_df

    return run_job


@pytest.fixture
def documents(sample_dir):
    return [
        (i, text or "")
        for i, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]


@pytest.fixture
def token_ids(documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return {
        i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in documents
    }


@pytest.mark.parametrize("name", SQL)
def test_job_matches_equivalent_sql(run, sample_dir, name):
    with duckdb.connect() as connection:
        for table in COLUMN_TYPES:
            connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
        assert_rows(run(name), connection.execute(SQL[name]).fetchall())


def test_benchmark_contamination(run, sample_dir, documents):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (i, brute_force.rank_by_containment(text, items, 5, 0.8))
        for i, text in documents
    ]
    assert any(matches for _, matches in expected)
    assert_rows(
        run("benchmark_contamination"),
        [(i, bool(matches), matches) for i, matches in expected],
    )


def test_license_report(run, documents):
    templates = build_template_rows()
    expected = [
        (i, brute_force.match_licenses(text, templates)) for i, text in documents
    ]
    assert any(matches for _, matches in expected)
    assert_rows(run("license_report").drop("license"), expected)


def test_token_counts(run, documents, token_ids):
    counts = [(i, len(text.encode()), len(token_ids[i])) for i, text in documents]
    assert_rows(run("token_counts"), [(*row, row[2] > 512) for row in counts])


def test_only_jobs_set_session_arrow_batch_size(spark, run):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    count_tokens(spark.sql("SELECT 'a' AS text"), get_tokenizer_path())
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None
    run("token_counts")
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == str(BATCH_BYTES)


def test_personal_data_report(run, documents):
    rows_by_id = {row.doc_id: row for row in run("personal_data_report").collect()}
    assert len(rows_by_id) == len(documents)
    for doc_id, text in documents:
        spans, row = brute_force.find_pii_spans(text), rows_by_id[doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(character.isdigit() for character in text)


def test_packing_plan(run, token_ids):
    pieces = run("packing_plan").collect()
    for piece in pieces:
        ids = [*token_ids[piece.doc_id], 0][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.01 * total_tokens / 2048 + 1
    )


def test_repeated_passages(run, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force.remove_duplicate_spans(
            documents, 100
        )
    ]
    assert_rows(run("repeated_passages"), expected)


def test_quality_scores(spark, run, sample_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    train_rows = jobs.training_labels(spark, sample_dir).collect()
    assert not any(is_held_out(row.doc_id) for row in train_rows)
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = run("quality_scores").collect()
    assert all(
        row[1:] == (is_held_out(row.doc_id), row.score, row.score >= 0.3)
        for row in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in eval_rows)
        >= 0.9 * len(eval_rows)
        > 0
    )


def test_corpus_manifest(run, sample_dir):
    expected = brute_force.build_manifest(
        read_rows(sample_dir, "documents", *LEAF_FIELDS)
    )
    columns = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        concat_sibling_digests("proof"),
        "folded_root",
    )
    assert_rows(run("corpus_manifest").select(*columns), expected)
