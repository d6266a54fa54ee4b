"""Test the research jobs' persisted output and the model requests they make after a restart."""

import json
from datetime import timedelta

import pytest

from tallyloom.plans import research
from tallyloom.sources.reports import fetch_report
from tallyloom.sources.store import Workspace
from tests.brute_force import research as expected
from tests.odd_tables import START
from tests.support import (
    SimulatedCrash,
    InputTables,
    assert_same_rows,
    crash_before,
    list_table_files,
    stored,
)


class SpyModel:
    """Wrapper around the recorded model that tracks every prompt it receives."""

    name = "watched"

    def __init__(self, spark, data_dir):
        self.model = research.build_recorded_model(spark, data_dir)
        self.asked = []

    def replies(self, prompts_df, kind):
        self.asked += [(kind, row.prompt) for row in prompts_df.collect()]
        return self.model.replies(prompts_df, kind)


@pytest.mark.parametrize("job", [research.topic_brief_job, research.research_job])
def test_restart_requests_only_uncached_replies(spark, odd_dir, tmp_path, job):
    first_model = SpyModel(spark, odd_dir)
    second_model = SpyModel(spark, odd_dir)
    results = job(spark, odd_dir, store_dir=tmp_path, model=first_model).collect()
    assert len(first_model.asked) == len(set(first_model.asked))

    assert_same_rows(
        job(spark, odd_dir, store_dir=tmp_path, model=second_model), results
    )
    cached_prompts = {
        (kind, row.prompt)
        for kind in dict(first_model.asked)
        for row in stored(spark, tmp_path, f"replies/{kind}").collect()
    }
    assert (
        cached_prompts
        and set(second_model.asked) == set(first_model.asked) - cached_prompts
    )


def test_research_resumes_from_checkpoints_without_input_data(
    spark, odd_dir, empty_dir, tmp_path
):
    with crash_before("replies/answer"), pytest.raises(SimulatedCrash):
        research.research_job(spark, odd_dir, tmp_path)

    model = SpyModel(spark, odd_dir)
    resumed_df = research.research_job(
        spark, empty_dir, tmp_path, model=model, resume=True
    )
    assert_same_rows(resumed_df, expected.research_job(InputTables(odd_dir)))
    assert dict(model.asked).keys() == {"answer"}


def test_simulated_crash_does_not_repeat_calls_or_change_answers(
    spark, odd_dir, tmp_path
):
    model = SpyModel(spark, odd_dir)
    research.research_resume(spark, odd_dir, tmp_path, model)
    assert len(model.asked) == len(set(model.asked))
    answers_df = stored(spark, tmp_path, "steps/synthesis").select("run_id", "answer")
    assert_same_rows(
        answers_df, [(r.run_id, r.answer) for r in expected.asked(InputTables(odd_dir))]
    )


def test_rerun_overwrites_existing_reports(spark, odd_dir, tmp_path):
    reports = list(expected.research_html_reports(InputTables(odd_dir)))
    run_id, _, html = next(
        report for report in reports if "<h3><i>&</h3><p><b></p>" in report[2]
    )
    workspace = Workspace(spark, tmp_path)

    research.research_html_reports(spark, odd_dir, tmp_path)
    assert fetch_report(workspace, "run_id", run_id) == html
    research.research_html_reports(spark, odd_dir, tmp_path, escape_html=True)
    assert "<h3>&lt;i&gt;&amp;</h3><p>&lt;b&gt;</p>" in fetch_report(
        workspace, "run_id", run_id
    )
    assert fetch_report(workspace, "run_id", -1) is None
    assert stored(spark, tmp_path, "reports", keys=["run_id"]).count() == len(reports)


@pytest.mark.parametrize(
    "job", [research.prompt_batch_export, research.research_pending_prompts]
)
def test_prompt_batch_has_one_json_line_per_prompt(spark, odd_dir, tmp_path, job):
    prompts = job(spark, odd_dir, tmp_path).orderBy("prompt_sha256").collect()
    files = list_table_files(spark, tmp_path, "prompt_batch")
    lines = sorted(line for file in files for line in file.read_bytes().splitlines())
    assert list(map(json.loads, lines)) == [
        {
            "prompt_sha256": row.prompt_sha256,
            "messages": [{"role": "user", "content": row.prompt}],
        }
        for row in prompts
    ]


def test_answer_upsert_is_order_independent_idempotent_and_crash_safe(
    spark, odd_dir, tmp_path
):
    def upsert_days(first_day, last_day):
        dates = (
            START.date() + timedelta(days=offset) for offset in (first_day, last_day)
        )
        return research.research_answer_upsert(spark, odd_dir, tmp_path, *dates)

    upsert_days(1, 1)
    with crash_before("current_answers"), pytest.raises(SimulatedCrash):
        upsert_days(2, 2)
    upsert_days(2, 2)
    assert_same_rows(
        upsert_days(0, 1), expected.research_answer_upsert(InputTables(odd_dir))
    )
