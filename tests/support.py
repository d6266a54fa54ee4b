"""Test helpers for reading and writing small tables and comparing results."""

import math
import uuid
from collections import namedtuple
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.store import StoredTable, Workspace
from tallyloom.sources.tables import SCHEMAS

# Force large-table query plans on small inputs: no broadcast joins or partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Make task metrics report the bytes actually requested. By default they miss vectored reads, which
# run in other threads, and include 64 KB of read-ahead for every seek.
EXACT_READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


def write_tables(data_dir, **tables) -> str:
    """Append rows, given as tuples, to each named table in ``data_dir`` as one Parquet file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


class InputTables:
    """Lazily load a directory's input tables as lists of named tuples, without Spark."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def __getattr__(self, name):
        table = pq.read_table(self.folder / f"{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        self.__dict__[name] = [row_type(**values) for values in table.to_pylist()]
        return self.__dict__[name]


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect a result as sorted tuples, also converting nested lists and structs to tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def assert_same_rows(result: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring row order and comparing floats approximately."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return a query's physical plan, or its final adaptive plan if it has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def stored(spark, workspace_dir, name: str, **options) -> DataFrame:
    """Read a table written by a job."""
    return Workspace(spark, workspace_dir).table(name, **options).read()


def list_data_files(directory) -> set[Path]:
    """Recursively list the data files under a directory."""
    return set(Path(directory).rglob("part-*"))


def list_table_files(spark, workspace_dir, name: str) -> list[Path]:
    """List a stored table's data files, sorted by path."""
    data_dirs = Workspace(spark, workspace_dir).table(name).folders()
    return sorted(file for data_dir in data_dirs for file in list_data_files(data_dir))


@contextmanager
def settings(spark, values: dict):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_reads(spark):
    """Yield a list, populated on exit, of shuffle records read per task, grouped by stage."""
    stage_reads = []
    with _task_metrics(spark) as metrics:
        yield stage_reads
    stage_reads += [
        [task.shuffleReadMetrics().recordsRead() for task in stage] for stage in metrics
    ]


@contextmanager
def bytes_shuffled(spark):
    """Yield a list, populated on exit, of shuffle bytes written by each task in the block."""
    byte_counts = []
    with _task_metrics(spark) as metrics:
        yield byte_counts
    byte_counts += [
        task.shuffleWriteMetrics().bytesWritten() for stage in metrics for task in stage
    ]


@contextmanager
def bytes_read(spark):
    """Yield a list, populated on exit, of bytes read from files by each task in the block."""
    byte_counts = []
    with settings(spark, EXACT_READ_METRICS_CONF), _task_metrics(spark) as metrics:
        yield byte_counts
    byte_counts += [
        task.inputMetrics().bytesRead() for stage in metrics for task in stage
    ]


@contextmanager
def rows_read(spark):
    """Yield a list, populated on exit, of file input row counts for each task in the block."""
    row_counts = []
    with _task_metrics(spark) as metrics:
        yield row_counts
    row_counts += [
        task.inputMetrics().recordsRead() for stage in metrics for task in stage
    ]


def count_spark_jobs(spark) -> int:
    """Return the number of Spark jobs submitted so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().nextJobId()


@contextmanager
def _task_metrics(spark):
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    stage_metrics = []
    yield stage_metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        stage_metrics.append([option.get() for option in metrics if option.isDefined()])


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def crash_before(table_name: str, after: int = 0):
    """Simulate a crash just before a commit to ``table_name`` once it has ``after`` commits."""
    original_commit = StoredTable._commit

    def commit_or_crash(table, *args):
        if table.path.endswith(f"/{table_name}") and len(table.commits) >= after:
            raise SimulatedCrash("the application was lost")
        original_commit(table, *args)

    with mock.patch.object(StoredTable, "_commit", commit_or_crash):
        yield


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.5e}" if isinstance(value, float) else value for value in row]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
