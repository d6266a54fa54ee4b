"""Apply a Python function to every row, with retries, returning errors as values."""

import asyncio
import inspect
import signal
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import (
    AbstractAsyncContextManager,
    AbstractContextManager,
    contextmanager,
)
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice
from numbers import Integral
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, named_struct
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

NULL_INPUT = "null input"
TIMEOUT = "timeout"
WRONG_RESULT_TYPE = "wrong result type"


class StepFailed(RuntimeError):
    """Raised when a row fails permanently in a strict step."""


class _StepTimeoutError(Exception):
    """Raised when the step's own timeout expires, as opposed to a timeout inside the function."""


@dataclass(frozen=True)
class PerTaskFunction:
    """A callable initialized once per task, such as a client that cannot be pickled.

    ``open`` returns a sync or async context manager that yields the callable. Each non-empty task
    enters it once, and exits it after processing all rows or on failure.
    """

    open: Callable[[], AbstractContextManager | AbstractAsyncContextManager]


class Outcome(NamedTuple):
    value: Any
    error: str | None
    attempts: int


@dataclass(frozen=True)
class RowStep:
    """A row-level function with its result type and error-handling policy.

    A failed row is retried up to ``retries`` times. If it still fails, the error is returned as a
    value, or fails the job if ``strict`` is set.

    An attempt that exceeds ``timeout`` seconds is interrupted and counts as a failure. Only
    coroutine functions support ``concurrency`` (maximum in-flight calls per task) and ``backoff``
    (seconds before the first retry, doubled for each subsequent retry).
    """

    function: Callable[..., Any] | PerTaskFunction
    result_type: DataType | str
    retries: int = 2
    strict: bool = False
    concurrency: int = 1
    timeout: float | None = None
    backoff: float = 0.0

    def __post_init__(self) -> None:
        if self.retries < 0 or self.concurrency < 1:
            raise ValueError("retries must be at least 0 and concurrency at least 1")
        requires_async = self.concurrency > 1 or self.backoff > 0
        if (
            requires_async
            and not isinstance(self.function, PerTaskFunction)
            and not is_async_callable(self.function)
        ):
            raise ValueError("concurrency and backoff need a coroutine function")

    @property
    def value_type(self) -> DataType:
        """The result type, parsed if given as a DDL string."""
        declared_type = self.result_type
        return (
            DataType.fromDDL(declared_type)
            if isinstance(declared_type, str)
            else declared_type
        )


def apply_step(
    df: DataFrame, step: RowStep, input_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Apply the step to ``input_cols``, adding ``output_col``, ``error`` and ``attempts``.

    The function is not called for rows with a null input. Only the input columns are serialized to
    Python. The result is lazy, so materialize it before reuse to avoid running the function twice.
    """
    arrow_type = to_arrow_type(step.value_type)

    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if first := list(islice(batches, 1)):
            with task_session(step.function) as (loop, function):
                task_step = replace(step, function=function)
                yield from (
                    _run_batch(task_step, loop, x, arrow_type)
                    for x in chain(first, batches)
                )

    outcome_type = StructType().add("value", step.value_type).add("error", "string")
    step_udf = arrow_udf(
        run_task, outcome_type.add("attempts", "long")
    ).asNondeterministic()
    arguments = named_struct(
        *chain(*((lit(str(i)), column) for i, column in enumerate(input_cols)))
    )
    fields = {output_col: "value", "error": "error", "attempts": "attempts"}
    return (
        df.withColumn("_outcome", step_udf(arguments))
        .withColumns({name: col("_outcome")[field] for name, field in fields.items()})
        .drop("_outcome")
    )


@contextmanager
def task_session(
    function: Callable | PerTaskFunction,
) -> Iterator[tuple[asyncio.AbstractEventLoop, Callable]]:
    """Yield the task's event loop and function, initializing it if it is a ``PerTaskFunction``."""
    with asyncio.Runner() as runner:
        loop = runner.get_loop()
        if not isinstance(function, PerTaskFunction):
            yield loop, function
        elif isinstance(resource := function.open(), AbstractAsyncContextManager):
            task_function = loop.run_until_complete(resource.__aenter__())
            try:
                yield loop, task_function
            finally:
                loop.run_until_complete(resource.__aexit__(None, None, None))
        else:
            with resource as task_function:
                yield loop, task_function


async def attempt(step: RowStep, values: tuple) -> Outcome:
    """Call the step's function on one row within a task, applying its retry and timeout policy."""
    if None in values or not is_async_callable(step.function):
        return _call_with_retries(step, values)
    for attempt_no in range(1, step.retries + 2):
        try:
            async with asyncio.timeout(step.timeout) as deadline:
                return Outcome(await step.function(*values), None, attempt_no)
        except Exception as error:
            error_message = TIMEOUT if deadline.expired() else _format_error(error)
        if attempt_no <= step.retries:
            await asyncio.sleep(step.backoff * 2 ** (attempt_no - 1))
    return Outcome(None, error_message, attempt_no)


def is_async_callable(function: Callable) -> bool:
    """Check whether a function, partial or callable object returns a coroutine."""
    if isinstance(function, partial):
        return is_async_callable(function.func)
    return inspect.iscoroutinefunction(function) or inspect.iscoroutinefunction(
        function.__call__
    )


def _run_batch(
    step: RowStep,
    loop: asyncio.AbstractEventLoop,
    batch: pa.StructArray,
    value_type: pa.DataType,
) -> pa.Array:
    arguments = zip(
        *(column.to_pylist(maps_as_pydicts="lossy") for column in batch.flatten())
    )
    if is_async_callable(step.function):
        outcomes = loop.run_until_complete(_call_concurrently(step, arguments))
    else:
        outcomes = [_call_with_retries(step, values) for values in arguments]
    results = _to_arrow(outcomes, value_type)
    errors = results.field("error").drop_null()
    if step.strict and len(errors):
        raise StepFailed(errors[0].as_py())
    return results


def _call_with_retries(step: RowStep, values: tuple) -> Outcome:
    if None in values:
        return Outcome(None, NULL_INPUT, 0)
    for attempt_no in range(1, step.retries + 2):
        try:
            return Outcome(_call_with_timeout(step, values), None, attempt_no)
        except Exception as error:
            error_message = _format_error(error)
    return Outcome(None, error_message, attempt_no)


def _call_with_timeout(step: RowStep, values: tuple) -> Any:
    if step.timeout is None:
        return step.function(*values)

    def raise_timeout(*_) -> None:
        raise _StepTimeoutError

    start_time = time.monotonic()
    previous_handler = signal.signal(signal.SIGALRM, raise_timeout)
    try:
        signal.setitimer(signal.ITIMER_REAL, step.timeout)
        value = step.function(*values)
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, previous_handler)
    # The function may have swallowed the timeout exception.
    if time.monotonic() - start_time > step.timeout:
        raise _StepTimeoutError
    return value


async def _call_concurrently(
    step: RowStep, arguments: Iterable[tuple]
) -> list[Outcome]:
    semaphore = asyncio.Semaphore(step.concurrency)

    async def attempt_row(values: tuple) -> Outcome:
        async with semaphore:
            return await attempt(step, values)

    return await asyncio.gather(*map(attempt_row, arguments))


def _format_error(error: Exception) -> str:
    return (
        TIMEOUT
        if isinstance(error, _StepTimeoutError)
        else str(error) or type(error).__name__
    )


def _to_arrow(outcomes: list[Outcome], value_type: pa.DataType) -> pa.StructArray:
    """Convert a batch of outcomes to Arrow; a type mismatch fails only the affected row."""
    outcome_type = pa.struct(
        {"value": value_type, "error": pa.string(), "attempts": pa.int64()}
    )
    conversion_errors = (ValueError, TypeError, OverflowError)

    def mark_invalid(outcome: Outcome) -> Outcome:
        return Outcome(None, WRONG_RESULT_TYPE, outcome.attempts)

    def validate_type(outcome: Outcome) -> Outcome:
        try:
            pa.array([outcome.value], value_type)
        except conversion_errors:
            return mark_invalid(outcome)
        return outcome

    outcomes = [
        (
            mark_invalid(outcome)
            if _is_lossy_conversion(outcome.value, value_type)
            else outcome
        )
        for outcome in outcomes
    ]
    try:
        return pa.array(outcomes, outcome_type)
    except conversion_errors:
        return pa.array([validate_type(outcome) for outcome in outcomes], outcome_type)


def _is_lossy_conversion(value: Any, arrow_type: pa.DataType) -> bool:
    """Check whether Arrow would coerce a value, e.g. truncate a float or split a string."""
    if value is None:
        return False
    if pa.types.is_integer(arrow_type):
        return not isinstance(value, Integral)
    if pa.types.is_list(arrow_type) and isinstance(value, Iterable):
        return isinstance(value, (str, bytes)) or any(
            _is_lossy_conversion(x, arrow_type.value_type) for x in value
        )
    if pa.types.is_map(arrow_type) and isinstance(value, Mapping):
        return any(
            _is_lossy_conversion(item, arrow_type.item_type) for item in value.values()
        )
    if pa.types.is_struct(arrow_type) and isinstance(value, (Mapping, tuple)):
        members = (
            map(value.get, arrow_type.names) if isinstance(value, Mapping) else value
        )
        return any(
            _is_lossy_conversion(member, field.type)
            for member, field in zip(members, arrow_type)
        )
    return False
