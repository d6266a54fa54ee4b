"""Tests for the outputs and rerun behavior of the text jobs."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallyloom.plans import archiving, caches, chunks, documents
from tallyloom.sources.archive import read_ordered_pages
from tallyloom.sources.reports import fetch_report
from tallyloom.sources.store import StoredTable, Workspace
from tests.brute_force import text as expected
from tests.odd_tables import START
from tests.support import (
    InputTables,
    assert_same_rows,
    list_table_files,
    list_data_files,
    collect_sorted_rows,
    settings,
    stored,
    write_tables,
)

FIRST_LINE = "CHUNK 0, LINE 0: HELLO FROM WORKER ✨"


def archived_texts(archive) -> dict[int, str]:
    pages_by_batch = {}
    for page in archive.orderBy("chunk_id", "page_no").collect():
        pages_by_batch.setdefault(page.batch_id, []).append(page.text)
    return {batch_id: "\n".join(texts) for batch_id, texts in pages_by_batch.items()}


def expected_batch_texts(data_dir) -> dict[int, str]:
    batches = expected.batches(InputTables(data_dir)).items()
    return {
        batch_id: expected.merge_chunks(batch.values())
        for batch_id, batch in batches
        if any(batch.values())
    }


def write_single_batch(data_dir, lines_by_chunk, code_version="a"):
    return write_tables(
        data_dir,
        chunks=[
            (chunk_id, 1, code_version, START)
            for chunk_id in range(len(lines_by_chunk))
        ],
        chunk_lines=[
            (chunk_id, line_no, line, START)
            for chunk_id, lines in enumerate(lines_by_chunk)
            for line_no, line in enumerate(lines)
        ],
    )


def test_generate_text_with_defaults(spark, tmp_path):
    result = archiving.generate_text(spark, output_dir=tmp_path)
    assert collect_sorted_rows(result) == [
        (0, 4, 40, 320, (80, 80, 80, 80), FIRST_LINE)
    ]
    failures = (
        stored(spark, tmp_path, "chunk_words").select("chunk_id", "error").dropna()
    )
    assert collect_sorted_rows(failures) == [(4, "empty chunk")]


def test_generate_text_hardened_reuses_all_chunks_on_rerun(spark, tmp_path):
    def run():
        return collect_sorted_rows(
            archiving.generate_text_hardened(spark, store_dir=tmp_path)
        )

    summary = 1040, 8320, "5 chunks, 1040 lines, 8320 words", FIRST_LINE
    assert run() == [(0, 5, 0, 0, *summary)]
    files = list_data_files(tmp_path)
    assert run() == [(0, 5, 0, 5, *summary)]
    assert list_data_files(tmp_path) == files


def test_archive_contains_each_text_once_after_rerun(spark, odd_dir, tmp_path):
    archiving.text_archive_job(spark, odd_dir, tmp_path)
    archiving.archive_roundtrip(spark, odd_dir, tmp_path)
    assert archived_texts(stored(spark, tmp_path, "archive")) == expected_batch_texts(
        odd_dir
    )


def test_hardened_job_recomputes_on_input_or_code_change(spark, tmp_path):
    output_dir = tmp_path / "output"
    store_dir = tmp_path / "store"

    def run(name, *args):
        data_dir = write_single_batch(tmp_path / name, *args)
        return archiving.text_archive_hardened_job(
            spark, data_dir, output_dir, store_dir
        ).first()

    assert run("first", [["a"], ["b c"], []]).reused_chunks == 0
    assert run("new code", [["a"], ["b c"], []], "b").reused_chunks == 0
    assert run("edited", [["a"], ["ß"], [], ["b c"]]) == (
        1,
        "4 chunks, 3 lines, 4 words",
        1,
        2,
    )

    report = fetch_report(Workspace(spark, output_dir), "batch_id", 1)
    heading, location = report.removesuffix("</p>").split("<p>Archive: ")
    assert (
        heading
        == "<h2>Production Pipeline Report</h2><p>4 chunks, 3 lines, 4 words</p>"
    )
    path, batch_id = location.split("#")
    pages = read_ordered_pages(spark, path, int(batch_id))
    assert "\n".join(page.text for page in pages.toLocalIterator()) == "A\nSS\nB C"


def test_fingerprints_map_one_to_one_to_cached_results(spark, odd_dir, tmp_path):
    first_run = caches.chunk_result_cache(spark, odd_dir, tmp_path).collect()
    pairs = {(row.computed_by, row.fingerprint) for row in first_run} - {(None, None)}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()) - {None})
    assert stored(spark, tmp_path, "word_counts").count() == len(pairs)

    files = list_data_files(tmp_path)
    second_run = caches.chunk_result_cache(spark, odd_dir, tmp_path)
    expected_rows = [
        (r.chunk_id, r.outcome.replace("computed", "reused"), *r[2:]) for r in first_run
    ]
    assert_same_rows(second_run, expected_rows)
    assert list_data_files(tmp_path) == files


def test_identical_batches_share_one_archive(spark, odd_dir, tmp_path):
    caches.batch_summary_cache(spark, odd_dir, tmp_path)
    files = list_data_files(tmp_path / "archives")
    assert all(
        row.reused
        for row in caches.batch_summary_cache(spark, odd_dir, tmp_path).collect()
    )
    assert list_data_files(tmp_path / "archives") == files

    pointers = stored(spark, tmp_path, "batch_archives", keys=["batch_id"]).collect()
    texts = archived_texts(StoredTable(spark, pointers[0].archive).read())
    assert texts.keys() <= {row.computed_by for row in pointers}
    texts_by_batch = {
        row.batch_id: texts[row.computed_by]
        for row in pointers
        if row.computed_by in texts
    }
    assert texts_by_batch == expected_batch_texts(odd_dir)


def test_incremental_refresh_matches_full_refresh(spark, odd_dir, tmp_path):
    split_date = START.date() + timedelta(days=2)
    first_run = caches.daily_cache_refresh(
        spark, odd_dir, tmp_path, last_day=split_date
    )
    second_run = caches.daily_cache_refresh(
        spark, odd_dir, tmp_path, first_day=split_date + timedelta(days=1)
    )
    expected_rows = list(expected.daily_cache_refresh(InputTables(odd_dir)))
    assert_same_rows(first_run.union(second_run), expected_rows)

    files = list_data_files(tmp_path)
    assert_same_rows(
        caches.daily_cache_refresh(spark, odd_dir, tmp_path), expected_rows
    )
    assert list_data_files(tmp_path) == files

    lines_by_fingerprint = {}
    for page in stored(spark, tmp_path, "chunk_pages").orderBy("page_no").collect():
        lines_by_fingerprint.setdefault(page.fingerprint, []).extend(page.lines)
    distinct_inputs = {
        (c.code_version, lines)
        for c, lines in expected.inputs(InputTables(odd_dir)).items()
        if lines
    }
    assert sorted(lines_by_fingerprint.values()) == sorted(
        [line.upper() for line in lines] for _, lines in distinct_inputs
    )


def test_chunks_resubmitted_with_new_code_version_count_as_code_misses(spark, tmp_path):
    def refresh(code_version):
        data_dir = write_single_batch(
            tmp_path / code_version, [["a"], ["b"], ["b"]], code_version
        )
        return caches.daily_cache_refresh(spark, data_dir, tmp_path / "store").first()[
            1:
        ]

    assert refresh("old") == (1, 0, 2, 0, 2)
    assert refresh("new") == (1, 2, 0, 0, 4)


def test_failed_batches_publish_no_counts(spark, odd_dir, tmp_path):
    successful_batches = chunks.strict_word_tally(spark, odd_dir, tmp_path).where(
        "status = 'ok'"
    )
    published_counts = (
        stored(spark, tmp_path, "word_counts").groupBy("batch_id").sum("words")
    )
    assert collect_sorted_rows(published_counts) == collect_sorted_rows(
        successful_batches.select("batch_id", "words")
    )


def test_export_writes_raw_text_and_overwrites_on_rerun(
    spark, odd_dir, sample_dir, tmp_path
):
    documents.corpus_text_export(spark, sample_dir, tmp_path)
    documents.corpus_text_export(spark, odd_dir, tmp_path)
    exported_bytes = b"".join(
        map(Path.read_bytes, list_table_files(spark, tmp_path, "corpus_text"))
    )
    assert (
        exported_bytes.decode()
        == expected.merge_chunks([expected.document_texts(InputTables(odd_dir))]) + "\n"
    )


@pytest.mark.parametrize("split_bytes", ["2", "3", "64"])
def test_export_checksum_is_independent_of_file_split_size(
    spark, tmp_path, split_bytes
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    data_dir = write_tables(
        tmp_path, documents=list(enumerate([bom, f"{bom}ab\r\n", "", "cd"] * 3))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = documents.corpus_text_export(spark, data_dir)
        assert_same_rows(result, expected.corpus_text_export(InputTables(data_dir)))
