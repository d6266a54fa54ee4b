"""Tests for streaming jobs with incremental input, restarts and crashes within a micro-batch."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.jobs import JOBS
from tallyloom.sources import store
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import stream_table
from tallyloom.streaming.batches import process_available
from tests.brute_force import EXPECTED
from tests.brute_force.text import lines_by_chunk
from tests.odd_tables import START, make_edge_case_tables
from tests.support import (
    LARGE_TABLE_CONF,
    InputTables,
    assert_same_rows,
    crash_before,
    list_table_files,
    list_data_files,
    rows_read,
    settings,
    shuffle_reads,
    stored,
    write_tables,
)

# Each stream's input table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_text_archive": ("chunk_lines", "summaries"),
    "stream_enrich_scores": ("value_items", "progress"),
    "stream_reply_store": ("model_calls", "first_replies"),
    "stream_research_answers": ("agent_requests", "research_results"),
    "stream_doc_search": ("search_requests", "search_results"),
    "stream_chat_answers": ("chat_messages", "answers"),
    "stream_chat_memory": ("chat_messages", "memories"),
    "stream_agent_progress": ("agent_replies", "held_turns"),
}

# A search reads about a dozen index buckets, a large fraction of the small sample index.
MAX_READ_FRACTIONS = dict.fromkeys(STREAMS, 0.03) | {
    "stream_doc_search": 0.2,
    "stream_chat_answers": 0.1,
}


@pytest.fixture(scope="module")
def eventful_run(spark, tmp_path_factory):
    """Run a stream over four input batches, with a crash in the second. Cached per stream."""
    dirs_by_stream = {}

    def run(name):
        if name not in dirs_by_stream:
            input_table, last_output_table = STREAMS[name]
            data_dir = tmp_path_factory.mktemp("data")
            output_dir = tmp_path_factory.mktemp("output")
            tables = make_edge_case_tables()
            rows = tables.pop(input_table)
            write_tables(data_dir, **tables, **{input_table: rows[0::4]})
            JOBS[name](spark, data_dir, output_dir)

            write_tables(data_dir, **{input_table: rows[1::4]})
            with crash_before(last_output_table), pytest.raises(
                StreamingQueryException, match="lost"
            ):
                JOBS[name](spark, data_dir, output_dir)

            write_tables(data_dir, **{input_table: rows[2::4]})
            write_tables(data_dir, **{input_table: rows[3::4]})
            JOBS[name](spark, data_dir, output_dir, batch_bytes=1)
            dirs_by_stream[name] = data_dir, output_dir
        return dirs_by_stream[name]

    return run


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_crash_and_restart(spark, eventful_run, name):
    data_dir, output_dir = eventful_run(name)
    assert len(Workspace(spark, output_dir).table(STREAMS[name][1]).commits) == 4
    files = list_data_files(output_dir)
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir), EXPECTED[name](InputTables(data_dir))
    )
    assert list_data_files(output_dir) == files


def test_each_line_is_archived_once(spark, eventful_run):
    data_dir, output_dir = eventful_run("stream_text_archive")
    lines = [
        row for rows in lines_by_chunk(InputTables(data_dir)).values() for row in rows
    ]
    archive = stored(spark, output_dir, "archived_lines").select(
        "chunk_id", "line_no", "line"
    )
    assert_same_rows(archive, [(r.chunk_id, r.line_no, r.line.upper()) for r in lines])


def test_each_score_is_stored_once(spark, eventful_run):
    data_dir, output_dir = eventful_run("stream_enrich_scores")
    scores = stored(spark, output_dir, "scores").drop("submitted_at")
    assert_same_rows(scores, EXPECTED["enrich_values_job"](InputTables(data_dir)))


def test_each_answer_is_one_json_line(spark, eventful_run):
    data_dir, output_dir = eventful_run("stream_chat_answers")
    files = list_table_files(spark, output_dir, "answers")
    run_ids = [
        json.loads(line)["run_id"]
        for f in files
        for line in f.read_bytes().splitlines()
    ]
    assert sorted(run_ids) == sorted(
        {message.run_id for message in InputTables(data_dir).chat_messages}
    )


@pytest.mark.parametrize("name", STREAMS)
def test_small_micro_batch_has_low_shuffle_and_read_volume(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    """Process a backlog, then a batch about 1% of its size, then a single row."""
    monkeypatch.setattr(store, "KEYS_PER_BUCKET", 256)
    source_dir = Path(sample_dir).with_name("sf0.1")
    input_table = STREAMS[name][0]
    for table in make_edge_case_tables().keys() - {input_table}:
        (tmp_path / f"{table}.parquet").symlink_to(source_dir / f"{table}.parquet")
    rows, shuffle_totals, read_totals = (
        getattr(InputTables(source_dir), input_table),
        [],
        [],
    )
    candidates = (
        row for row in rows[100:] if getattr(row, "entry", "research") == "research"
    )
    single_row = next(
        row for row in candidates if getattr(row, "reply", "") is not None
    )
    rows = [row for row in rows if row != single_row]
    for batch_rows in (
        rows[: -len(rows) // 100],
        rows[-len(rows) // 100 :],
        [single_row],
    ):
        write_tables(tmp_path, **{input_table: batch_rows})
        with settings(spark, LARGE_TABLE_CONF), shuffle_reads(
            spark
        ) as stages, rows_read(spark) as row_counts:
            JOBS[name](spark, tmp_path, tmp_path / "output")
        shuffle_totals.append(sum(map(sum, stages)))
        read_totals.append(sum(row_counts))
    assert shuffle_totals[1] < 0.05 * shuffle_totals[0]
    assert 0 < read_totals[2] < MAX_READ_FRACTIONS[name] * read_totals[0]


def test_late_file_is_read_regardless_of_modification_time(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_tables(data_dir, value_items=[(1, 0, 1.0, START)])
    existing_files = set(data_dir.glob("*/*"))
    JOBS["stream_enrich_scores"](spark, data_dir, output_dir)

    write_tables(data_dir, value_items=[(1, 1, 2.0, START)])
    os.utime(*set(data_dir.glob("*/*")) - existing_files, (1e9, 1e9))
    assert (
        JOBS["stream_enrich_scores"](spark, data_dir, output_dir).first().enriched == 2
    )


def test_micro_batches_run_with_adaptive_execution(spark, odd_dir, tmp_path):
    """Skewed joins rely on adaptive query execution, which Spark disables for stateful streams."""
    aqe_settings = []

    def record_aqe_setting(batch, batch_id):
        aqe_settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    process_available(
        stream_table(spark, odd_dir, "chunks", 1),
        Workspace(spark, tmp_path),
        record_aqe_setting,
    )
    assert aqe_settings == ["true"]
