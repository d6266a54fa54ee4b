"""Tools that a model may call: work on all calls at once as a table, or a function for each."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, coalesce, col, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tallyloom.functions.strict_json import (
    LIMIT,
    NUMBER,
    JSON_POINTERS_TYPE,
    STRING,
    Argument,
    Kind,
    Signature,
    json_schema,
    object_type,
    parse_arguments,
)
from tallyloom.operators.row_step import RowStep, apply_step, attempt
from tallyloom.operators.search import SEARCH_KEY, Corpus, with_search_key
from tallyloom.session import materialize
from tallyloom.sources.store import empty_dataframe

UNKNOWN_TOOL = "unknown tool"
BAD_ARGUMENTS = "bad arguments"

SEARCH_DOCS = "search_docs"
SEARCH_SIGNATURE = {
    "query": Argument(STRING),
    "max_results": Argument(LIMIT, required=False, nullable=True),
}


class CallPlace(NamedTuple):
    """Where a call stands, as far as is known; a key for making a tool's effect happen once."""

    run_id: int | None = None
    step: int | None = None
    call_no: int | None = None


@dataclass(frozen=True)
class Tool:
    """A tool. ``input_schema`` is the JSON Schema of its arguments."""

    name: str
    description: str
    input_schema: Mapping[str, Any]

    @property
    def schema(self) -> dict:
        """What a model is told about the tool."""
        return {
            name: getattr(self, name)
            for name in ("name", "description", "input_schema")
        }


@dataclass(frozen=True)
class TableTool(Tool):
    """A tool that runs on all its calls at once.

    ``run(calls, arguments, output)`` adds the column ``output`` to ``calls``. ``arguments`` is a
    struct as per the signature, and null in rows that are not well-formed calls of this tool. It
    may set ``error`` for those of its calls that fail. Unless it is lazy, give its ``result_type``.
    """

    signature: Signature
    run: Callable[[DataFrame, Column, str], DataFrame]
    result_type: DataType | None = None


@dataclass(frozen=True)
class FunctionTool(Tool):
    """A tool that runs call by call. Its ``step`` makes (result, faults) of input and place."""

    step: RowStep

    @property
    def result_type(self) -> DataType:
        """The type of the column that holds its results."""
        return self.step.value_type["result"].dataType

    async def call(
        self, text: str | None, place: CallPlace
    ) -> tuple[Any, list[str], str | None]:
        """Within a task, return the result, the faults and the error of one call."""
        outcome, error, _ = await attempt(self.step, (text or "", place._asdict()))
        if error is not None:
            return None, [], error
        return (
            outcome["result"],
            outcome["faults"],
            BAD_ARGUMENTS if outcome["faults"] else None,
        )


def column_tool(**kinds: Kind) -> Callable[[Callable[..., Column]], TableTool]:
    """Make a tool of a function on columns, taking its name and docstring as the tool's."""

    def as_tool(function: Callable[..., Column]) -> TableTool:
        def run(calls: DataFrame, arguments: Column, output: str) -> DataFrame:
            return calls.withColumn(
                output, function(**{name: arguments[name] for name in kinds})
            )

        signature = {name: Argument(kind) for name, kind in kinds.items()}
        description = function.__doc__ or ""
        return TableTool(
            function.__name__, description, json_schema(signature), signature, run
        )

    return as_tool


# The calculator's tools. Their docstrings are the descriptions that the model is given.
@column_tool(a=NUMBER, b=NUMBER)
def add(a: Column, b: Column) -> Column:
    """Add two numbers."""
    return a + b


@column_tool(a=NUMBER, b=NUMBER)
def multiply(a: Column, b: Column) -> Column:
    """Multiply two numbers."""
    return a * b


def search_tool(corpus: Corpus, fields: Sequence[str] = ()) -> TableTool:
    """Make the tool that searches ``corpus``. Its result lists hits as (doc_id, fields)."""

    def run(calls: DataFrame, arguments: Column, output: str) -> DataFrame:
        searches = materialize(
            with_search_key(calls, arguments["query"], arguments["max_results"])
        )
        return corpus.with_hit_lists(searches, "run_id", fields, output).drop(
            *SEARCH_KEY
        )

    description = "Find the documents that contain a phrase."
    schema = json_schema(SEARCH_SIGNATURE)
    hits = ArrayType(corpus.documents.select("doc_id", *fields).schema)
    return TableTool(SEARCH_DOCS, description, schema, SEARCH_SIGNATURE, run, hits)


def validate_calls(calls: DataFrame, signatures: Mapping[str, Signature]) -> DataFrame:
    """Check calls (name, input) against signatures, adding ``arguments``, ``error`` and ``faults``.

    ``arguments`` has a field per tool, which is null unless the row is a well-formed call of it.
    """
    name = col("name")
    text = col("input")
    checked = col("_checked")
    parsed = (
        parse_arguments(when(name == tool, text), signature).alias(tool)
        for tool, signature in signatures.items()
    )
    error = lit(UNKNOWN_TOOL)
    faults = array().cast(JSON_POINTERS_TYPE)
    for tool in signatures:
        rejected = checked[tool]["verdict"] != "ok"
        error = when(name == tool, when(rejected, BAD_ARGUMENTS)).otherwise(error)
        faults = when(name == tool, checked[tool]["faults"]).otherwise(faults)
    arguments = struct(*(checked[tool]["arguments"].alias(tool) for tool in signatures))
    return (
        calls.withColumn("_checked", struct(*parsed))
        .withColumns({"arguments": arguments, "error": error, "faults": faults})
        .drop("_checked")
    )


def run_tools(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Check and run calls (run_id, name, input), adding ``result``, ``error`` and ``faults``.

    ``result`` has a field for each tool, of that tool's own type, and null for calls of others.
    ``faults`` lists the JSON Pointers of the arguments that are missing, unknown or mistyped.
    """
    signatures = {
        tool.name: tool.signature for tool in tools if isinstance(tool, TableTool)
    }
    rows = validate_calls(calls, signatures)
    results = []
    for number, tool in enumerate(tools):
        output = f"_result_{number}"
        if isinstance(tool, TableTool):
            arguments = col("arguments")[tool.name]
            rows = tool.run(rows, arguments, output)
            results.append(when(arguments.isNotNull(), col(output)).alias(tool.name))
        else:
            rows = _run_function_tool(rows, tool, output)
            results.append(col(output)["result"].alias(tool.name))
    return rows.select(
        *calls.columns, struct(*results).alias("result"), "error", "faults"
    )


def result_schema(spark: SparkSession, tools: Sequence[Tool]) -> StructType:
    """Return the type of the ``result`` that ``run_tools`` adds."""

    def type_of(tool: TableTool) -> DataType:
        calls = empty_dataframe(
            spark, StructType().add("given", object_type(tool.signature).spark_type)
        )
        return tool.run(calls, col("given"), "result").schema["result"].dataType

    return StructType(
        [StructField(own.name, own.result_type or type_of(own)) for own in tools]
    )


def get_result_value(result: Column, names: Sequence[str]) -> Column:
    """Return the value in the ``result`` of a call of any of these tools, which agree in type."""
    return coalesce(*(result[name] for name in names))


def _run_function_tool(calls: DataFrame, tool: FunctionTool, output: str) -> DataFrame:
    own = col("name") == tool.name
    faults = col(output)["faults"]
    known = (
        col(name) if name in calls.columns else lit(None) for name in CallPlace._fields
    )
    place = struct(
        *(x.cast("long").alias(name) for x, name in zip(known, CallPlace._fields))
    )
    inputs = [when(own, coalesce("input", lit(""))), place]
    called = apply_step(
        calls.withColumnRenamed("error", "_error"), tool.step, inputs, output
    )
    error = when(array_size(faults) > 0, BAD_ARGUMENTS).otherwise(col("error"))
    error = when(own, error).otherwise(col("_error"))
    faults = coalesce(faults, "faults")
    return called.withColumns({"error": error, "faults": faults}).drop(
        "_error", "attempts"
    )
