"""Infer schemas for a function's JSON arguments and return value from its type hints.

Supports ``str``, ``int``, ``float``, ``bool``, ``Literal`` and enums; lists, sets, tuples and
``dict[str, ...]``; records (dataclasses, ``TypedDict`` and ``NamedTuple``); ``NewType`` and type
aliases; unions, with or without ``None``; and ``Any`` or a bare container for free-form values.
Records and aliases may be recursive. ``Annotated[..., "text"]`` adds a description of the value
for the model.
"""

import dataclasses
import inspect
import json
from collections.abc import Callable, Collection, Mapping, Sequence, Set
from contextlib import suppress
from enum import Enum
from functools import partial
from numbers import Integral, Real
from types import NoneType, UnionType
from typing import (
    Annotated,
    Any,
    Literal,
    NamedTuple,
    NewType,
    NotRequired,
    Required,
    Union,
    get_args,
    get_origin,
    get_type_hints,
    is_typeddict,
)

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyloom.functions.strict_json import (
    BOOLEAN,
    ANY_JSON,
    INTEGER,
    LONG_MAX,
    NUMBER,
    STRING,
    Argument,
    Faults,
    Kind,
    list_type,
    map_type,
    object_type,
    tuple_type,
)

SCALAR_TYPES = {str: STRING, int: INTEGER, float: NUMBER, bool: BOOLEAN}
ARRAY_TYPES = {
    list: list,
    Sequence: list,
    tuple: tuple,
    set: set,
    Set: set,
    frozenset: frozenset,
}
MAP_TYPES = (dict, Mapping)
UNION_TYPES = (Union, UnionType)


class Shape(NamedTuple):
    """The Spark type for a type hint. ``write`` converts a value to it or raises ``TypeError``."""

    spark_type: DataType
    write: Callable[[Any], Any]


def infer_arguments_type(function: Callable, excluded: Collection[str] = ()) -> Kind:
    """Infer the JSON object type for a function's arguments, omitting those in ``excluded``."""
    converter = _TypeHintConverter()
    json_type = object_type(converter.signature(function, excluded))
    if not converter.definitions:
        return json_type
    return dataclasses.replace(
        json_type, json_schema={**json_type.json_schema, "$defs": converter.definitions}
    )


def unwrap_callable(function: Callable) -> Callable:
    """Unwrap a partial, decorator or callable object to the function that has its type hints."""
    if isinstance(function, partial):
        return unwrap_callable(function.func)
    function = inspect.unwrap(function)
    is_routine_or_class = inspect.isroutine(function) or isinstance(function, type)
    return function if is_routine_or_class else function.__call__


def infer_serializer(hint: Any, ancestors: tuple[type, ...] = ()) -> Shape:
    """Infer the serializer for a type hint. Types with no fixed schema are stored as JSON text."""
    spark_type, write = _infer_non_null_serializer(hint, ancestors)
    return Shape(spark_type, lambda value: None if value is None else write(value))


class _TypeHintConverter:
    """Converts type hints to JSON types. Recursive types are defined once, in ``definitions``."""

    def __init__(self) -> None:
        self.named: dict[Any, Kind | None] = {}
        self.references: dict[Any, str] = {}
        self.definitions: dict[str, Any] = {}

    def signature(
        self, target: Callable, excluded: Collection[str] = ()
    ) -> dict[str, Argument]:
        """Return a record's fields or a function's unbound parameters."""
        hints = _resolve_type_hints(unwrap_callable(target), include_extras=True)
        if is_typeddict(target):
            required = {
                key: _is_required(hints[key], key in target.__required_keys__)
                for key in hints
            }
        else:
            excluded = {
                *excluded,
                *(target.keywords if isinstance(target, partial) else ()),
            }
            required = {
                param.name: param.default is param.empty
                for param in inspect.signature(target).parameters.values()
                if param.name not in excluded
                and param.kind not in (param.VAR_POSITIONAL, param.VAR_KEYWORD)
            }
        if untyped := [name for name in required if name not in hints]:
            raise TypeError(f"annotate {untyped[0]} with its type")
        return {
            name: Argument(self.kind(hints[name]), is_required)
            for name, is_required in required.items()
        }

    def kind(self, hint: Any) -> Kind:
        origin = get_origin(hint) or hint
        args = get_args(hint)
        if origin in (Annotated, Required, NotRequired):
            json_type = self.kind(args[0])
            metadata = {"description": arg for arg in args[1:] if isinstance(arg, str)}
            return dataclasses.replace(
                json_type, json_schema={**json_type.json_schema, **metadata}
            )
        if origin in (Any, object):
            return ANY_JSON
        if origin in SCALAR_TYPES:
            return SCALAR_TYPES[origin]
        if (resolved := _resolve_alias(hint)) is not None:
            return self._named(hint, lambda: self.kind(resolved))
        if _is_fixed_tuple(hint):
            return tuple_type(list(map(self.kind, args)))
        if origin in ARRAY_TYPES:
            array_type = list_type(self.kind(args[0] if args else Any))
            factory = ARRAY_TYPES[origin]
            return dataclasses.replace(
                array_type, read=lambda value: factory(array_type.read(value))
            )
        if origin in MAP_TYPES and args[:1] in ((), (str,)):
            return map_type(self.kind(args[1] if args else Any))
        if origin in UNION_TYPES:
            return _union_type(
                [self.kind(x) for x in args if x is not NoneType], NoneType in args
            )
        if origin is Literal:
            return _enum_type([(arg, arg) for arg in args])
        if isinstance(origin, type) and issubclass(origin, Enum):
            return _enum_type([(member.value, member) for member in origin])
        if _is_record(origin):
            return self._named(
                origin, lambda: object_type(self.signature(origin), origin)
            )
        raise TypeError(f"{hint} has no form in JSON")

    def _named(self, hint: Any, build_type: Callable[[], Kind]) -> Kind:
        cache, name = self.named, hint.__name__
        if hint not in cache:
            cache[hint] = None
            cache[hint] = build_type()
            if hint in self.references:
                self.definitions[self.references[hint]] = cache[hint].json_schema
        if cache[hint]:
            return cache[hint]
        ref_name = (
            f"{name}.{len(self.references)}"
            if name in self.references.values()
            else name
        )
        schema = {"$ref": f"#/$defs/{self.references.setdefault(hint, ref_name)}"}
        return Kind(StringType(), schema, lambda value: cache[hint].read(value))


def _union_type(variants: list[Kind], nullable: bool) -> Kind:
    def read(value: Any) -> Any:
        if nullable and value is None:
            return None
        if len(variants) == 1:
            return variants[0].read(value)
        for variant in variants:
            with suppress(Faults):
                return variant.read(value)
        raise Faults

    schemas = [variant.json_schema for variant in variants] + [
        {"type": "null"}
    ] * nullable
    return Kind(StringType(), {"anyOf": schemas}, read)


def _enum_type(choices: list[tuple[Any, Any]]) -> Kind:
    def read(value: Any) -> Any:
        parsed = ANY_JSON.read(value)
        for json_value, python_value in choices:
            if parsed == json_value and type(parsed) is type(json_value):
                return python_value
        raise Faults

    return Kind(StringType(), {"enum": [json_value for json_value, _ in choices]}, read)


def _infer_non_null_serializer(hint: Any, ancestors: tuple[type, ...]) -> Shape:
    origin = get_origin(hint) or hint
    args = get_args(hint)
    if origin is Annotated:
        return infer_serializer(args[0], ancestors)
    if origin in UNION_TYPES and len(variants := set(args) - {NoneType}) == 1:
        return infer_serializer(*variants, ancestors)
    if origin is Literal and len(variants := set(map(type, args))) == 1:
        return infer_serializer(*variants, ancestors)
    if origin in SCALAR_TYPES:
        return Shape(
            SCALAR_TYPES[origin].spark_type, lambda value: _coerce_scalar(value, origin)
        )
    if (resolved := _resolve_alias(hint)) is not None and hint not in ancestors:
        return infer_serializer(resolved, (*ancestors, hint))
    if origin in ARRAY_TYPES and args and not _is_fixed_tuple(hint):
        spark_type, write = infer_serializer(args[0], ancestors)
        return Shape(
            ArrayType(spark_type), lambda value: list(map(write, _elements(value)))
        )
    if origin in MAP_TYPES and args[:1] == (str,) and args[1] is not Any:
        spark_type, write = infer_serializer(args[1], ancestors)
        return Shape(
            MapType(StringType(), spark_type),
            lambda value: {
                _require_instance(key, str): write(x)
                for key, x in _require_instance(value, Mapping).items()
            },
        )
    if (
        _is_record(origin)
        and origin not in ancestors
        and (hints := _resolve_type_hints(origin))
    ):
        serializers = {
            name: infer_serializer(field_hint, (*ancestors, origin))
            for name, field_hint in hints.items()
        }

        def write_record(value: Any) -> dict:
            members = _require_instance(_members(value), Mapping)
            return {
                name: serializer.write(members.get(name))
                for name, serializer in serializers.items()
            }

        fields = [
            StructField(name, serializer.spark_type)
            for name, serializer in serializers.items()
        ]
        return Shape(StructType(fields), write_record)
    return Shape(
        StringType(), lambda x: json.dumps(x, ensure_ascii=False, default=_plain)
    )


def _resolve_type_hints(
    target: Callable, include_extras: bool = False
) -> dict[str, Any]:
    local_namespace = {target.__name__: target} if _is_record(target) else None
    return get_type_hints(
        target, localns=local_namespace, include_extras=include_extras
    )


def _is_required(hint: Any, default: bool) -> bool:
    """Return whether a ``TypedDict`` field is marked as required, or ``default`` if unmarked.

    The class itself misses ``Required`` and ``NotRequired`` when annotations are postponed.
    """
    if get_origin(hint) is Annotated:
        return _is_required(get_args(hint)[0], default)
    return {Required: True, NotRequired: False}.get(get_origin(hint), default)


def _resolve_alias(hint: Any) -> Any:
    """Return the underlying type of a ``NewType`` or unparameterized ``type`` alias, if any."""
    if isinstance(hint, NewType):
        return hint.__supertype__
    return None if get_args(hint) else getattr(hint, "__value__", None)


def _is_fixed_tuple(hint: Any) -> bool:
    return get_origin(hint) is tuple and get_args(hint)[-1:] not in ((), (...,))


def _elements(value: Any) -> Sequence:
    """Return a list or tuple as is, or sort a set for a deterministic order across processes."""
    return (
        sorted(value, key=repr)
        if isinstance(value, Set)
        else _require_instance(value, list, tuple)
    )


def _coerce_scalar(value: Any, target_type: type) -> Any:
    _require_instance(value, {int: Integral, float: Real}.get(target_type, target_type))
    if target_type is int and not -LONG_MAX - 1 <= value <= LONG_MAX:
        raise TypeError
    return target_type(value)


def _require_instance(value: Any, *types: type) -> Any:
    if not isinstance(value, types):
        raise TypeError
    return value


def _is_record(hint: Any) -> bool:
    return (
        is_typeddict(hint) or dataclasses.is_dataclass(hint) or hasattr(hint, "_asdict")
    )


def _members(value: Any) -> Any:
    if dataclasses.is_dataclass(value):
        return {name: getattr(value, name) for name in value.__dataclass_fields__}
    return value._asdict() if hasattr(value, "_asdict") else value


def _plain(value: Any) -> Any:
    if dataclasses.is_dataclass(value):
        return _members(value)
    if isinstance(value, Set):
        return _elements(value)
    return value.value if isinstance(value, Enum) else str(value)
