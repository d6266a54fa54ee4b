"""Test the bucketed copy of an input table across appends, table replacement and crashes."""

import pytest

from tallyloom.sources import store
from tallyloom.sources.store import Workspace
from tallyloom.streaming.keyed_input import KeyedInput
from tests.odd_tables import START
from tests.support import (
    LARGE_TABLE_CONF,
    SimulatedCrash,
    assert_same_rows,
    crash_before,
    list_data_files,
    settings,
    write_tables,
)


def chunks(ids, version="a"):
    return [(chunk_id, chunk_id % 7, version, START) for chunk_id in ids]


@pytest.fixture
def open_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "KEYS_PER_BUCKET", 50)
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda data_dir: KeyedInput(
            data_dir, "chunks", "chunk_id", Workspace(spark, tmp_path / "out")
        )


def look_up(spark, keyed_input, *ids):
    return keyed_input.rows_for(
        spark.createDataFrame([(chunk_id,) for chunk_id in ids], "chunk_id long")
    )


def test_lookup_prunes_files_and_returns_all_matching_rows(spark, tmp_path, open_copy):
    keyed_input = open_copy(
        write_tables(tmp_path / "some data", chunks=chunks(range(1500)))
    )
    result_df = look_up(spark, keyed_input, 3, 900, 900, -1, None)
    assert_same_rows(result_df, chunks([3, 900]))
    assert (
        len(result_df.inputFiles())
        <= 4
        < 25
        < len(keyed_input.copy.read().inputFiles())
    )
    assert_same_rows(look_up(spark, keyed_input, *range(1200)), chunks(range(1200)))
    assert_same_rows(look_up(spark, keyed_input), [])


def test_copy_is_incremental_and_recovers_from_crash(spark, tmp_path, open_copy):
    data_dir = write_tables(tmp_path / "some data", chunks=chunks([1, 2]))
    open_copy(data_dir)
    files = list_data_files(tmp_path / "out")
    open_copy(data_dir)
    assert list_data_files(tmp_path / "out") == files

    write_tables(data_dir, chunks=chunks([3]))
    assert_same_rows(open_copy(data_dir).copy.written(1), chunks([3]))

    write_tables(data_dir, chunks=chunks([4]))
    with crash_before("keyed/chunks"), pytest.raises(SimulatedCrash):
        open_copy(data_dir)
    write_tables(data_dir, chunks=chunks([5]))
    assert_same_rows(
        look_up(spark, open_copy(data_dir), *range(9)), chunks(range(1, 6))
    )


def test_replaced_source_table_triggers_full_refresh(spark, tmp_path, open_copy):
    open_copy(write_tables(tmp_path / "old", chunks=chunks([1, 2])))
    keyed_input = open_copy(write_tables(tmp_path / "new", chunks=chunks([2, 3], "b")))
    assert_same_rows(look_up(spark, keyed_input, 1, 2, 3), chunks([2, 3], "b"))
