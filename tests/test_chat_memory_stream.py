"""Tests for the chat memory stream. All messages are synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from tallyloom.sources import store
from tallyloom.streaming import chat
from tallyloom.streaming.chat import stream_chat_memory
from tests.odd_tables import START
from tests.support import assert_same_rows, list_table_files, stored, write_tables


def said(run_id, conv_id, message, microseconds=0):
    return run_id, conv_id, message, START + timedelta(microseconds=microseconds)


def test_memory_is_aggregated_without_python_workers(spark, tmp_path):
    write_tables(tmp_path, chat_messages=[said(1, 1, "a")])
    with mock.patch.object(
        chat, "process_available", wraps=chat.process_available
    ) as process_spy:
        assert_same_rows(stream_chat_memory(spark, tmp_path), [(1, 1, [(1, "a")])])
    plan = process_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan


@pytest.mark.parametrize(("remembered", "shards"), [(0, 8), (3, 1), (3, 8)])
def test_handles_null_empty_duplicate_tied_and_late_messages(
    spark, tmp_path, remembered, shards
):
    first_batch = [
        said(5, 1, "a", 3),
        said(4, 1, "z", 3),
        said(9, 1, "b", 1),
        said(1, 1, "", 4),
    ]
    first_batch += [
        said(6, 1, None, 9),
        said(7, 2, None),
        said(10, None, "c"),
        said(11, 3, "d"),
    ]
    second_batch = [
        *first_batch,
        said(8, 1, "late", 3),
        said(12, 1, "oldest"),
        said(13, None, "e", -1),
    ]
    for rows in ([], first_batch * 2, second_batch, first_batch):
        write_tables(tmp_path, chat_messages=rows)
        actual = stream_chat_memory(
            spark, tmp_path, tmp_path / "output", remembered, shards
        )

    ordered_messages = {
        1: [(12, "oldest"), (9, "b"), (4, "z"), (5, "a"), (8, "late"), (1, "")],
        3: [(11, "d")],
        None: [(13, "e"), (10, "c")],
    }
    expected = [
        (conv_id, len(x), x[::-1][:remembered][::-1])
        for conv_id, x in ordered_messages.items()
    ]
    assert_same_rows(actual, expected)
    memories = stored(spark, tmp_path / "output", "memories").collect()
    assert max(len(row.memory) for row in memories) <= remembered


def test_micro_batch_writes_one_file_per_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "KEYS_PER_BUCKET", 64)
    conversations = list(enumerate([None, *range(199)]))
    write_tables(
        tmp_path,
        chat_messages=[said(run_id, conv_id, "a") for run_id, conv_id in conversations],
    )
    actual = stream_chat_memory(spark, tmp_path, tmp_path / "output")
    assert_same_rows(
        actual, [(conv_id, 1, [(run_id, "a")]) for run_id, conv_id in conversations]
    )
    files = list_table_files(spark, tmp_path / "output", "memories")
    assert len(files) == len({file.parent for file in files}) > 1
