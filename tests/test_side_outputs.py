"""Tests for side outputs: tables that a job writes in addition to its returned DataFrame."""

import pytest

from tallyloom.jobs import JOBS
from tallyloom.plans import enrichment, submissions
from tests.brute_force.common import deduplicate
from tests.brute_force.submissions import (
    INPUT_VALIDATORS,
    parse_valid_submissions,
    verdict,
)
from tests.support import InputTables, assert_same_rows, collect_sorted_rows, stored


@pytest.mark.parametrize(
    "name, failed",
    [
        ("chunk_word_counts", "error is not null"),
        ("tolerant_row_step", "error is not null"),
        ("completion_retries", "status = 'failed'"),
    ],
)
def test_failed_rows_are_written_to_failures_table(
    spark, odd_dir, tmp_path, name, failed
):
    failures = collect_sorted_rows(JOBS[name](spark, odd_dir, tmp_path).where(failed))
    assert (
        failures
        and collect_sorted_rows(stored(spark, tmp_path, "failures")) == failures
    )


@pytest.mark.parametrize(
    "name, entry",
    [
        ("run_input_validation", None),
        ("nested_chunk_flatten", "tally"),
        ("chat_request_ingest", "chat"),
    ],
)
def test_invalid_submissions_are_quarantined_with_raw_inputs(
    spark, odd_dir, tmp_path, name, entry
):
    JOBS[name](spark, odd_dir, tmp_path)
    job_submissions = (
        s
        for s in deduplicate(InputTables(odd_dir).run_inputs)
        if entry in (None, s.entry)
    )
    invalid_rows = [
        (s.submission_id, s.entry, s.inputs, verdict(s))
        for s in job_submissions
        if verdict(s) != "ok"
    ]
    assert_same_rows(stored(spark, tmp_path, "quarantine"), invalid_rows)


def test_accepted_submissions_are_typed_with_defaults_applied(spark, odd_dir, tmp_path):
    submissions.run_input_validation(spark, odd_dir, tmp_path)
    for entry, validators in INPUT_VALIDATORS.items():
        accepted = stored(spark, tmp_path, f"accepted_{entry}")
        assert accepted.columns == ["submission_id", *validators, "inputs"]
        assert {row[0] for row in accepted.collect()} == parse_valid_submissions(
            InputTables(odd_dir), entry
        ).keys()
    research_rows = collect_sorted_rows(
        stored(spark, tmp_path, "accepted_research").select("question", "n")
    )
    assert {("why?", 2), ("Should we expand into the EU market?", 3)} < set(
        research_rows
    )


def test_chunks_table_includes_empty_chunks(spark, odd_dir, tmp_path):
    submissions.nested_chunk_flatten(spark, odd_dir, tmp_path)
    expected_chunks = [
        (submission_id, chunk_no, len(lines))
        for submission_id, inputs in parse_valid_submissions(
            InputTables(odd_dir), "tally"
        ).items()
        for chunk_no, lines in enumerate(inputs["chunks"])
    ]
    assert_same_rows(stored(spark, tmp_path, "chunks"), expected_chunks)


def test_enrichment_reports_row_count(spark, odd_dir, tmp_path):
    enrichment.enrich_values_job(spark, odd_dir, tmp_path)
    values = deduplicate(InputTables(odd_dir).value_items, 2)
    assert collect_sorted_rows(stored(spark, tmp_path, "report")) == [(len(values),)]
