"""Plain Python functions as tools, described by their own signatures and docstrings."""

import inspect
from collections.abc import Callable
from typing import Any, get_type_hints

from pyspark.sql.types import StructType

from tallyloom.functions.json_types import (
    infer_arguments_type,
    unwrap_callable,
    infer_serializer,
)
from tallyloom.functions.strict_json import JSON_POINTERS_TYPE, Faults, read_text
from tallyloom.operators.row_step import WRONG_RESULT_TYPE, RowStep, is_async_callable
from tallyloom.operators.tools import CallPlace, FunctionTool, Tool


def function_tool(
    function: Callable, retries: int = 0, timeout: float | None = None
) -> Tool:
    """Make a tool of a function or coroutine function. What it raises becomes that call's error.

    Every parameter needs a hint that ``functions.json_types`` understands, and gets its argument as
    that type; one with a default may be left out. The function never runs on faulty arguments. Its
    result stays typed as far as its hint has a fixed shape, and is JSON text beyond that.

    A parameter of the type ``CallPlace`` is hidden from the model, and tells where the call stands.
    What a partial binds is hidden too. A callable object is named after its class.
    """
    declared = unwrap_callable(function)
    hints = get_type_hints(declared)
    shape = infer_serializer(hints.pop("return", Any))
    places = [name for name, hint in hints.items() if hint is CallPlace]
    arguments = infer_arguments_type(function, places)

    def prepare(text: str, place: dict) -> tuple[dict, list[str]]:
        try:
            return (
                read_text(text, arguments) | dict.fromkeys(places, CallPlace(**place)),
                [],
            )
        except Faults as faults:
            return {}, faults.pointers

    def finish(result: Any, faults: list[str]) -> dict:
        try:
            return {"result": shape.write(result), "faults": faults}
        except TypeError:
            raise TypeError(WRONG_RESULT_TYPE) from None

    def call(text: str, place: dict) -> dict:
        given, faults = prepare(text, place)
        return finish(None if faults else function(**given), faults)

    async def call_and_wait(text: str, place: dict) -> dict:
        given, faults = prepare(text, place)
        return finish(None if faults else await function(**given), faults)

    caller = call_and_wait if is_async_callable(function) else call
    outcome = (
        StructType().add("result", shape.spark_type).add("faults", JSON_POINTERS_TYPE)
    )
    step = RowStep(caller, outcome, retries, timeout=timeout)
    titled = function if hasattr(function, "__name__") else declared
    if titled.__name__ == "__call__":
        titled = type(titled.__self__)
    return FunctionTool(
        titled.__name__, inspect.getdoc(titled) or "", arguments.json_schema, step
    )


def as_tool(tool: Tool | Callable) -> Tool:
    """Return a tool as it is, or make one of a function."""
    return tool if isinstance(tool, Tool) else function_tool(tool)
