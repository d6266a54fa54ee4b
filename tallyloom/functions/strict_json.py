"""Parse a column as strict JSON (RFC 8259) and validate it against a typed signature.

Spark's built-in parsers cannot do this: both ``from_json`` and ``try_parse_json`` ignore trailing
text, ``from_json`` coerces numbers to strings, and ``try_parse_json`` rejects duplicate keys. This
module uses Python's parser instead, one Arrow batch at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

LONG_MAX = 2**63 - 1
JSON_POINTERS_TYPE = ArrayType(StringType())

# If a document is nested too deeply for Python's parser, containers beyond this depth are only
# syntax-checked, then replaced by a sentinel that matches no type and so can't be mistaken for data.
MAX_PARSE_DEPTH = 64
MAX_DEPTH_SENTINEL = "\udc00 nested too deeply \ud800"
STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[\[\]{}])', re.DOTALL)


class _RawInteger(str):
    """A JSON integer of arbitrary size, kept as text until its target type is known."""


class Faults(TypeError):
    """Missing, unknown or mistyped values at the given JSON Pointers (by default, the root)."""

    def __init__(self, pointers: Iterable[str] = ("",)):
        self.pointers = sorted(pointers)


@dataclass(frozen=True)
class Kind:
    """An argument type. ``read`` converts a parsed value or raises ``Faults``."""

    spark_type: DataType
    json_schema: Mapping[str, Any]
    read: Callable[[Any], Any]


@dataclass(frozen=True)
class Argument:
    """An argument in a signature. ``default`` is used if it is missing, or null and nullable."""

    kind: Kind
    required: bool = True
    nullable: bool = False
    default: Any = None


Signature = Mapping[str, Argument]


def _require_type(value: Any, *types: type) -> Any:
    if type(value) not in types or value == MAX_DEPTH_SENTINEL:
        raise Faults
    return value


def _read_members(
    entries: Iterable[tuple[str | int, Callable[[Any], Any], Any]],
) -> list:
    """Convert a container's (name, reader, value) entries, collecting all errors before raising."""
    values, pointers = [], []
    for name, read, value in entries:
        try:
            values.append(read(value))
        except Faults as error:
            segment = _read_string(str(name)).replace("~", "~0").replace("/", "~1")
            pointers += [f"/{segment}{pointer}" for pointer in error.pointers]
    if pointers:
        raise Faults(pointers)
    return values


def _read_string(value: Any) -> str:
    if _require_type(value, str).isascii():
        return value
    # An escape can produce a lone surrogate, which UTF-8 cannot encode; replace it with U+FFFD.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_any_integer(value: Any) -> int | None:
    in_range = (
        len(_require_type(value, _RawInteger)) <= 20
        and -LONG_MAX - 1 <= int(value) <= LONG_MAX
    )
    return int(value) if in_range else None


def _read_integer(value: Any) -> int:
    return _require_type(_read_any_integer(value), int)


def _read_limit(value: Any) -> int:
    parsed = _read_any_integer(value)
    return max(-LONG_MAX, min(float(value) if parsed is None else parsed, LONG_MAX))


def _read_number(value: Any) -> float:
    return float(_require_type(value, float, _RawInteger))


def _read_free_form(value: Any) -> Any:
    if type(value) is list:
        return _read_members((i, _read_free_form, item) for i, item in enumerate(value))
    if type(value) is dict:
        return _read_map(value, _read_free_form)
    if type(value) is _RawInteger:
        try:
            return int(value)
        except ValueError:
            raise Faults from None
    return _read_string(value) if type(value) is str else value


def _read_map(value: Any, read: Callable[[Any], Any]) -> dict:
    members = _read_members(
        (name, read, member) for name, member in _require_type(value, dict).items()
    )
    return dict(zip(map(_read_string, value), members))


def _read_message(value: Any) -> tuple[str | None, str | None]:
    return _string_or_null(_require_type(value, dict).get("role")), _string_or_null(
        value.get("content")
    )


def _string_or_null(value: Any) -> str | None:
    return _read_string(value) if type(value) is str else None


STRING = Kind(StringType(), {"type": "string"}, _read_string)
INTEGER = Kind(LongType(), {"type": "integer"}, _read_integer)
BOOLEAN = Kind(
    BooleanType(), {"type": "boolean"}, lambda value: _require_type(value, bool)
)
NUMBER = Kind(DoubleType(), {"type": "number"}, _read_number)
ANY_JSON = Kind(StringType(), {}, _read_free_form)
MESSAGE = Kind(
    StructType().add("role", StringType()).add("content", StringType()),
    {"type": "object"},
    _read_message,
)

# ``INTEGER`` rejects 64-bit overflow as a type error. ``ANY_INTEGER`` returns null instead, and
# ``LIMIT``, a number of items to keep or drop, clamps the value, which gives the same result.
ANY_INTEGER = Kind(LongType(), {"type": "integer"}, _read_any_integer)
LIMIT = Kind(LongType(), {"type": "integer"}, _read_limit)


def list_type(item_type: Kind) -> Kind:
    """Return the JSON type for an array of ``item_type`` elements."""

    def read(value: Any) -> list:
        return _read_members(
            (i, item_type.read, item)
            for i, item in enumerate(_require_type(value, list))
        )

    return Kind(
        ArrayType(item_type.spark_type),
        {"type": "array", "items": item_type.json_schema},
        read,
    )


def tuple_type(item_types: Sequence[Kind]) -> Kind:
    """Return the JSON type for a fixed-length array matching ``item_types`` by position."""

    def read(value: Any) -> tuple:
        if len(_require_type(value, list)) != len(item_types):
            raise Faults
        return tuple(
            _read_members((i, item_types[i].read, item) for i, item in enumerate(value))
        )

    fields = [
        StructField(f"_{i}", item_type.spark_type)
        for i, item_type in enumerate(item_types, 1)
    ]
    schema = {
        "type": "array",
        "prefixItems": [item_type.json_schema for item_type in item_types],
    }
    return Kind(
        StructType(fields), schema | {"minItems": len(item_types), "items": False}, read
    )


def map_type(value_type: Kind) -> Kind:
    """Return the JSON type for an object with arbitrary keys and ``value_type`` values."""
    return Kind(
        MapType(StringType(), value_type.spark_type),
        {"type": "object", "additionalProperties": value_type.json_schema},
        lambda value: _read_map(value, value_type.read),
    )


def object_type(signature: Signature, factory: Callable[..., Any] = dict) -> Kind:
    """Return the JSON type for an object that allows only the fields in ``signature``.

    The fields provided in the input are passed to ``factory`` as keyword arguments.
    """
    required = {name for name, argument in signature.items() if argument.required}
    nullable = {name for name, argument in signature.items() if argument.nullable}
    readers = {name: argument.kind.read for name, argument in signature.items()}

    def read(value: Any) -> Any:
        members = _require_type(value, dict).items()
        provided = {
            name: member
            for name, member in members
            if member is not None or name not in nullable
        }
        # With no allowed types, _require_type always fails, flagging unknown and missing fields.
        entries = [
            (name, readers.get(name, _require_type), member)
            for name, member in provided.items()
        ]
        missing = [(name, _require_type, None) for name in required - value.keys()]
        return factory(**dict(zip(provided, _read_members(entries + missing))))

    fields = [
        StructField(name, argument.kind.spark_type)
        for name, argument in signature.items()
    ]
    return Kind(StructType(fields), json_schema(signature), read)


def read_text(text: str, json_type: Kind) -> Any:
    """Parse one string as ``json_type`` within a task. Malformed JSON is reported at the root."""
    try:
        return json_type.read(_make_strict_parser()(text))
    except RecursionError:
        raise Faults from None


def json_schema(signature: Signature) -> dict[str, Any]:
    """Convert a signature to JSON Schema, the format used in tool definitions for models."""
    return {
        "type": "object",
        "properties": {
            name: argument.kind.json_schema for name, argument in signature.items()
        },
        "required": [name for name, argument in signature.items() if argument.required],
    }


def parse_arguments(text: Column, signature: Signature) -> Column:
    """Validate a JSON object against a signature, returning ``struct<verdict, arguments, faults>``.

    ``verdict`` is the first match among 'malformed', 'unknown_argument', 'missing_argument',
    'wrong_type' and 'ok'. ``arguments`` contains the typed values, and is null unless ``verdict``
    is 'ok'; ``faults`` lists the JSON Pointers of all validation errors. Values are never coerced,
    and for duplicate keys the last value is used.
    """
    json_type = object_type(signature)
    required = {name for name, argument in signature.items() if argument.required}
    defaults = {name: argument.default for name, argument in signature.items()}

    def classify_error(members: dict) -> str:
        if not members.keys() <= signature.keys():
            return "unknown_argument"
        return "wrong_type" if required <= members.keys() else "missing_argument"

    def validate(members: Any) -> tuple[str, tuple | None, list[str]]:
        if type(members) is not dict:
            return "malformed", None, [""]
        try:
            return "ok", tuple((defaults | json_type.read(members)).values()), []
        except Faults as error:
            return classify_error(members), None, error.pointers

    result_type = (
        StructType().add("verdict", StringType()).add("arguments", json_type.spark_type)
    )
    return _map_json(text, validate, result_type.add("faults", JSON_POINTERS_TYPE))


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array, replacing non-string elements with null. Return null for non-arrays."""

    def to_strings(value: Any) -> list | None:
        return (
            [_string_or_null(item) for item in value] if type(value) is list else None
        )

    return _map_json(text, to_strings, ArrayType(StringType()))


def _map_json(
    text: Column, convert: Callable[[Any], Any], result_type: DataType
) -> Column:
    """Parse each string as strict JSON and apply ``convert``, passing ``None`` if parsing fails."""
    arrow_type = to_arrow_type(result_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        parse = _make_strict_parser()
        documents = texts.to_numpy(zero_copy_only=False)
        return pa.array(
            [convert(parse(document)) for document in documents], arrow_type
        )

    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter on its result.
    return arrow_udf(parse_batch, result_type).asNondeterministic()(text)


def _make_strict_parser() -> Callable[[str | None], Any]:
    """Build a parser that returns ``None`` for input that is not strict JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decode = json.JSONDecoder(
        parse_int=_RawInteger, parse_constant=reject_constant
    ).decode

    def parse(document: str | None) -> Any:
        try:
            return None if document is None else _decode_at_any_depth(document, decode)
        except ValueError:
            return None

    return parse


def _decode_at_any_depth(document: str, decode: Callable[[str], Any]) -> Any:
    """Decode JSON. On ``RecursionError``, syntax-check and prune the deeply nested containers."""
    try:
        return decode(document)
    except RecursionError:
        stack = [[]]
    for token in STRING_OR_BRACKET.split(document):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > MAX_PARSE_DEPTH:
                decode(container)
                container = json.dumps(MAX_DEPTH_SENTINEL)
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return decode("".join(stack[0]))
