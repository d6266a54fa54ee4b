import asyncio
import time
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import PythonException

from tallyloom.operators.row_step import PerTaskFunction, RowStep, apply_step
from tests.support import collect_sorted_rows, settings


def run(spark, step, values):
    df = spark.createDataFrame([(value,) for value in values], "x long").coalesce(1)
    return collect_sorted_rows(apply_step(df, step, ["x"], "y"))


@pytest.mark.parametrize("awaited", [False, True])
def test_only_failed_rows_are_retried(spark, awaited):
    calls = Counter()

    def fail_x_times(x):
        calls[x] += 1
        if calls[x] <= x:
            raise RuntimeError(f"failure {calls[x]}")
        return calls[x]

    async def fail_x_times_async(x):
        return fail_x_times(x)

    step = RowStep(fail_x_times_async if awaited else fail_x_times, "long")
    assert run(spark, step, [0, 2, 3, None]) == [
        (0, 1, None, 1),
        (2, 3, None, 3),
        (3, None, "failure 3", 3),
        (None, None, "null input", 0),
    ]


def test_supports_multiple_inputs_and_nested_result_type(spark):
    step = RowStep(lambda text, n: {"parts": [text] * n}, "struct<parts:array<string>>")
    df = spark.createDataFrame([("a", 2)], "text string, n int")
    assert apply_step(df, step, ["text", "n"], "y").first().y.parts == ["a", "a"]


def test_wrong_result_type_fails_only_affected_row(spark):
    step = RowStep(lambda x: ["text", 2**70, 5][x], "long")
    assert [row[1:3] for row in run(spark, step, [0, 1, 2])] == [
        (None, "wrong result type"),
        (None, "wrong result type"),
        (5, None),
    ]


@pytest.mark.parametrize(
    "value, result_type",
    [
        (2.7, "long"),
        ({"n": [1, 2.7]}, "struct<n:array<int>>"),
        ("text", "array<string>"),
    ],
)
def test_result_is_not_coerced_to_declared_type(spark, value, result_type):
    step = RowStep(lambda _: value, result_type)
    assert run(spark, step, [0]) == [(0, None, "wrong result type", 1)]


def test_slow_sync_function_times_out(spark):
    step = RowStep(
        lambda seconds: time.sleep(seconds) or seconds, "long", retries=1, timeout=0.5
    )
    assert run(spark, step, [0, 60]) == [(0, 0, None, 1), (60, None, "timeout", 2)]


def test_strict_step_fails_job_on_row_error(spark):
    step = RowStep(lambda x: 1 // x, "long", strict=True)
    assert run(spark, step, [1]) == [(1, 1, None, 1)]
    with pytest.raises(PythonException, match="StepFailed: integer division"):
        run(spark, step, [1, 0])


def test_slow_async_function_times_out(spark):
    async def wait(seconds):
        await asyncio.sleep(seconds)
        return seconds

    step = RowStep(wait, "long", retries=1, timeout=0.2)
    assert run(spark, step, [0, 60]) == [(0, 0, None, 1), (60, None, "timeout", 2)]


def test_peak_concurrency_equals_configured_limit(spark):
    in_flight = set()

    async def count_in_flight(x):
        in_flight.add(x)
        await asyncio.sleep(0.01)
        count = len(in_flight)
        in_flight.remove(x)
        return count

    results = run(spark, RowStep(count_in_flight, "long", concurrency=4), range(30))
    assert max(row[1] for row in results) == 4


@pytest.mark.parametrize("awaited", [False, True])
def test_preserves_message_of_timeout_error_raised_by_function(spark, awaited):
    def raise_timeout(x):
        raise TimeoutError("upstream gave up")

    async def raise_timeout_async(x):
        raise_timeout(x)

    step = RowStep(
        raise_timeout_async if awaited else raise_timeout, "long", retries=0, timeout=60
    )
    assert run(spark, step, [0]) == [(0, None, "upstream gave up", 1)]


def test_per_task_function_is_initialized_once_for_all_batches(spark, tmp_path):
    @contextmanager
    def open_writer():
        with (tmp_path / "calls").open("a") as file:
            file.write("<")
            yield lambda x: file.write(str(x))
            file.write(">")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            len(run(spark, RowStep(PerTaskFunction(open_writer), "long"), range(7)))
            == 7
        )
    assert (tmp_path / "calls").read_text() == "<0123456>"


@pytest.mark.parametrize(
    "option", [{"backoff": 1}, {"concurrency": 2}, {"retries": -1}]
)
def test_invalid_options_raise_value_error(option):
    with pytest.raises(ValueError):
        RowStep(abs, "long", **option)
