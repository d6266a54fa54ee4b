from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm.tokens import get_tokenizer_path
from tallyloom.operators.durable import step_log
from tallyloom.sources.store import Workspace
from tests.llm.corpora import assert_rows, edited, prose, table
from tests.support import SimulatedCrash, crash_before, list_data_files, stored

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose(30, -1)

# Clean documents and documents with deliberate defects. The email address is fictitious.
CLEAN_DOCS = {i: prose(100 + i, 100 + i) for i in range(60)}
LOW_QUALITY_DOCS = {i: prose(80, i).replace(" ", "### ") for i in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[5], 201: edited(CLEAN_DOCS[50], 1, 0)}
CONTAMINATED_DOCS = {202: f"{prose(90, 202)} {BENCHMARK_ITEM}"}
PII_DOCS = {203: f"{prose(90, 203)} jo@example.org"}


def make_document_rows(texts):
    return [(i, text, None, "made-up", text and len(text) or 0) for i, text in texts]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            make_document_rows(
                (
                    CLEAN_DOCS
                    | LOW_QUALITY_DOCS
                    | DUPLICATE_DOCS
                    | CONTAMINATED_DOCS
                    | PII_DOCS
                ).items()
            ),
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | LOW_QUALITY_DOCS],
            "doc_id bigint, quality int",
        ),
        "benchmark": (
            [(1, BENCHMARK_ITEM), (None, None)],
            "item_id bigint, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_applies_all_stages_and_skips_completed_stages_on_resume(
    spark, data_dir, tmp_path
):
    with crash_before("steps/pii"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, tmp_path)
    files_before_resume = list_data_files(tmp_path / "steps" / "jaccard_join")
    pieces = corpus_pipeline.run(spark, data_dir, tmp_path, resume=True).collect()
    assert list_data_files(tmp_path / "steps" / "jaccard_join") == files_before_resume

    masked = CLEAN_DOCS | {203: f"{prose(90, 203)} [EMAIL]"}
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | PII_DOCS,
        masked,
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for (name, _), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = stored(spark, tmp_path, f"steps/{name}")
        assert stage_df.dtypes == input_dtypes
        assert_rows(
            stage_df.select(stage_df.columns[:5]), make_document_rows(texts.items())
        )

    log_df = step_log(Workspace(spark, tmp_path)).select("step_name", "items")
    assert_rows(
        log_df,
        list(zip(dict(corpus_pipeline.STAGES), map(len, [*expected_by_stage, pieces]))),
    )

    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    assert {
        p.doc_id: decode(np.frombuffer(p.ids, "<u4")[:-1].tolist()) for p in pieces
    } == masked


def test_trained_quality_filter_classifies_edge_cases_by_text_only(spark, data_dir):
    high_quality = [(None, CLEAN_DOCS[1]), (902, CLEAN_DOCS[2]), (902, CLEAN_DOCS[2])]
    low_quality = [
        (None, LOW_QUALITY_DOCS[100]),
        (903, LOW_QUALITY_DOCS[101]),
        (903, LOW_QUALITY_DOCS[101]),
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (904, prose(50_000, 0)),
        (905, prose(50_000, 0)),
    ]
    docs_df = table(
        spark,
        make_document_rows(
            [
                *(CLEAN_DOCS | LOW_QUALITY_DOCS).items(),
                *high_quality,
                *low_quality,
                *edge_cases,
            ]
        ),
        DOCUMENTS_SCHEMA,
    )
    retained = [
        row[:2]
        for row in corpus_pipeline.keep_good_quality(spark, docs_df, data_dir).collect()
    ]
    assert Counter(row for row in retained if row not in edge_cases) == Counter(
        [*CLEAN_DOCS.items(), *high_quality]
    )
    has_null, has_empty, has_long, has_long_duplicate = (
        row in retained for row in edge_cases
    )
    assert has_null == has_empty and has_long == has_long_duplicate


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_tables(spark, data_dir, name, stage):
    texts = [(900, None), (901, ""), (902, "twice"), (902, "twice"), (None, "no id")]
    docs_df = table(
        spark, make_document_rows([*texts, (903, prose(50_000, 0))]), DOCUMENTS_SCHEMA
    )
    result = stage(spark, docs_df, data_dir)
    if name == "best_fit_packing":
        assert_rows(
            result.where("piece = 0").select("doc_id"),
            docs_df.select("doc_id").collect(),
        )
    else:
        assert_rows(
            result,
            (docs_df.distinct() if name == "jaccard_join" else docs_df).collect(),
        )
    assert_rows(stage(spark, table(spark, [], DOCUMENTS_SCHEMA), data_dir), [])
