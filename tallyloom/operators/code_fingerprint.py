"""Compute a hash of a function's behavior that is stable across processes.

The hash covers the function's bytecode and its transitive dependencies: defaults, closure
variables, bound arguments, and referenced globals, helpers and classes. It ignores the function's
own name, comments, docstrings and source locations. Installed libraries are identified by name and
version. Data read from files or services is not included.

A user module, however it is referenced, contributes the members whose names appear in any of the
hashed code, or all of its members if that code can look up attributes dynamically. Only modules
that are themselves imported by a computed name are not detected.
"""

import ast
import copyreg
import dis
import inspect
import sys
import sysconfig
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial
from hashlib import sha256
from importlib import metadata
from importlib.util import find_spec, resolve_name
from types import (
    CellType,
    CodeType,
    FunctionType,
    MappingProxyType,
    MethodType,
    ModuleType,
)
from typing import Any

from pyspark import Accumulator, Broadcast

LIBRARY_DIRS = tuple(
    sysconfig.get_path(name) for name in ("stdlib", "purelib", "platlib")
)

# Class metadata set by the interpreter that does not affect method behavior.
CLASS_METADATA_ATTRS = frozenset(
    """__annotations__ __dataclass_fields__ __dataclass_params__ __dict__ __doc__ __firstlineno__
    __module__ __orig_bases__ __parameters__ __slotnames__ __weakref__ _abc_impl""".split()
)

# The equivalent metadata for modules.
MODULE_METADATA_ATTRS = frozenset(
    """__annotations__ __builtins__ __cached__ __doc__ __file__ __loader__ __path__ __spec__
    __warningregistry__""".split()
)

# Names that allow dynamic access to a function's globals or to any module's members.
SCOPE_LOOKUPS = frozenset({"eval", "exec", "globals"})
MEMBER_LOOKUPS = SCOPE_LOOKUPS | frozenset(
    {"__dict__", "attrgetter", "getattr", "getmembers", "methodcaller", "vars"}
)

# Opcodes that may appear between an import or a call and its arguments.
IGNORED_OPCODES = frozenset({"EXTENDED_ARG", "PRECALL", "PUSH_NULL"})


def code_fingerprint(function: Callable, *settings: Any) -> str:
    """Hash a callable together with any ``settings`` that affect its results.

    Raises ``TypeError`` if it references a value that cannot be pickled and so cannot be sent to a
    task. Unpicklable globals of an importable module, such as locks or clients, are recreated on
    every worker, so the entire module is hashed in their place.
    """
    return (
        _ObjectGraphWalker()
        .with_members((sys.implementation.cache_tag, function, settings))
        .hex()
    )


class _ObjectGraphWalker:
    """Hashes every object reachable from a value in a single traversal."""

    def __init__(self) -> None:
        # Hold a reference to each value alongside its digest so that its id cannot be reused.
        self._seen: dict[int, tuple[Any, bytes]] = {}
        self._depth = 0
        self._own_modules: dict[str, ModuleType] = {}
        self._names = {"__getattr__"}
        self._all_members = False

    def with_members(self, value: Any) -> bytes:
        """Hash a value and the user module members it may access, directly or transitively."""
        root_digest = self.digest(value)
        member_digests = {}
        while pending := sorted(self._members() - member_digests.keys()):
            for module_name, name in pending:
                member_digests[module_name, name] = self._global(
                    vars(self._own_modules[module_name]), name
                )
        return self.digest((root_digest, member_digests))

    def digest(self, value: Any) -> bytes:
        value_type = type(value)
        if value is None or value_type in (bool, float, complex, str):
            return sha256(ascii(value).encode()).digest()
        if value_type is bytes:
            return sha256(b"bytes " + value).digest()
        if value_type is int:
            return sha256(hex(value).encode()).digest()
        if id(value) not in self._seen:
            # A circular reference hashes to the depth at which the value was first visited.
            self._depth += 1
            self._seen[id(value)] = value, sha256(b"cycle %d" % self._depth).digest()
            try:
                digest = sha256(b"".join(map(self.digest, self._parts(value)))).digest()
            finally:
                self._depth -= 1
                del self._seen[id(value)]
            self._seen[id(value)] = value, digest
        return self._seen[id(value)][1]

    def _members(self) -> set[tuple[str, str]]:
        return {
            (module_name, name)
            for module_name, module in self._own_modules.items()
            for name in vars(module).keys() - MODULE_METADATA_ATTRS
            if self._all_members or name in self._names
        }

    def _global(self, scope: dict, name: str) -> bytes:
        try:
            return self.digest(scope[name])
        except TypeError:
            if (module := _importable_module(scope)) is None:
                raise
            self._all_members = True
            return self.digest((module, ast.dump(ast.parse(inspect.getsource(module)))))

    def _parts(self, value: Any) -> tuple:
        """Return a type tag followed by the components that identify the value."""
        value_type = type(value)
        if value_type in (tuple, list):
            return value_type.__name__, *value
        if value_type in (set, frozenset):
            return value_type.__name__, *sorted(map(self.digest, value))
        if value_type in (dict, MappingProxyType):
            return "dict", *value.items()
        match value:
            case FunctionType(__code__=code) if code.co_qualname.startswith(
                "singledispatch."
            ):
                nonlocals = inspect.getclosurevars(value).nonlocals
                return (
                    "single dispatch",
                    code,
                    nonlocals.get("dispatch"),
                    nonlocals.get("registry"),
                )
            case FunctionType():
                return "function", *self._function_parts(value)
            case CodeType():
                return "code", *_code_parts(value)
            case MethodType() if _is_library_function(value):
                return "method", value.__func__
            case MethodType():
                return "method", value.__func__, value.__self__
            case partial():
                return "partial", value.func, value.args, value.keywords
            case property():
                return "property", value.fget, value.fset
            case cached_property():
                return "property", value.func
            case staticmethod() | classmethod():
                return value_type.__name__, value.__func__
            case type() if _is_installed(value.__module__) and _is_library_class(value):
                return (
                    "class",
                    _module_version_key(value.__module__),
                    value.__qualname__,
                )
            case type():
                attributes = sorted(
                    item
                    for item in vars(value).items()
                    if item[0] not in CLASS_METADATA_ATTRS
                )
                return "class", value.__name__, value_type, value.__bases__, attributes
            case ModuleType() if _is_installed(value.__name__):
                return "module", _module_version_key(value.__name__)
            case ModuleType():
                self._own_modules[value.__name__] = value
                return "module", value.__name__
            case Broadcast():
                return "broadcast", value.value
            case Accumulator():
                return ("accumulator",)
        return "object", *_pickled_parts(value)

    def _function_parts(self, function: FunctionType) -> tuple:
        closure_values = [_cell_contents(cell) for cell in function.__closure__ or ()]
        defaults = (function.__defaults__, function.__kwdefaults__)
        scope = function.__globals__
        # Exclude the runtime type cache held by singledispatch functions and their wrappers.
        attributes = {
            name: value
            for name, value in vars(function).items()
            if name != "_clear_cache"
        }
        parts = function.__code__, defaults, closure_values, attributes
        if _is_installed(module_name := scope.get("__name__", "")):
            return *parts, _module_version_key(module_name)

        instructions = [
            instr
            for instr in _iter_instructions(function.__code__)
            if instr.opname not in IGNORED_OPCODES
        ]
        names = {instr.argval for instr in instructions if instr.opcode in dis.hasname}
        self._names |= names
        self._all_members |= bool(names & MEMBER_LOOKUPS)
        global_names = {
            instr.argval
            for instr in instructions
            if instr.opname in ("LOAD_GLOBAL", "LOAD_NAME")
        }
        global_digests = {
            name: self._global(scope, name)
            for name in sorted(global_names & scope.keys())
        }
        imports = [
            _resolve_import(*args, scope.get("__package__"))
            for args in _iter_imports(instructions)
        ]
        return (
            *parts,
            global_digests,
            imports,
            _importable_module(scope) if global_names & SCOPE_LOOKUPS else None,
        )


def _code_parts(code: CodeType) -> tuple:
    instructions = [
        (instr.opname, instr.argval, _instruction_arg(instr))
        for instr in dis.get_instructions(code)
    ]
    arg_counts = code.co_argcount, code.co_posonlyargcount, code.co_kwonlyargcount
    flags = code.co_flags & (
        inspect.CO_VARARGS | inspect.CO_VARKEYWORDS | inspect.CO_COROUTINE
    )
    return instructions, arg_counts, flags, code.co_varnames, code.co_exceptiontable


def _instruction_arg(step: dis.Instruction) -> int | None:
    """Return an instruction's raw argument, or ``None`` if it is a constant table index."""
    return None if step.opcode in dis.hasconst else step.arg


def _pickled_parts(value: Any) -> tuple:
    reducer = copyreg.dispatch_table.get(type(value))
    try:
        reduced = reducer(value) if reducer else value.__reduce_ex__(4)
    except Exception as error:
        raise TypeError(
            f"cannot describe a value of type {type(value).__name__}"
        ) from error
    if isinstance(reduced, str):
        module_name = getattr(value, "__module__", None) or type(value).__module__
        return (
            _module_version_key(module_name),
            reduced,
            getattr(value, "__wrapped__", None),
        )
    return tuple(list(part) if isinstance(part, Iterator) else part for part in reduced)


def _iter_instructions(code: CodeType) -> Iterator[dis.Instruction]:
    for instr in dis.get_instructions(code):
        yield from (
            _iter_instructions(instr.argval)
            if isinstance(instr.argval, CodeType)
            else [instr]
        )


def _cell_contents(cell: CellType) -> list:
    try:
        return [cell.cell_contents]
    except ValueError:
        return []


def _iter_imports(
    steps: list[dis.Instruction],
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield (module name, imported names) per import. Relative imports keep their leading dots."""
    for first, second, instr in zip(steps, steps[1:], steps[2:]):
        if instr.opname == "IMPORT_NAME":
            yield "." * first.argval + instr.argval, second.argval or ()
        elif (
            first.argval in ("__import__", "import_module")
            and second.opname == "LOAD_CONST"
        ):
            yield str(second.argval), ()


def _resolve_import(name: str, fromlist: tuple[str, ...], package: str | None) -> Any:
    """Load a user module as a function-level import would. Installed libraries are not loaded."""
    try:
        name = resolve_name(name, package)
        if _is_installed(name):
            return _module_version_key(name)
        return __import__(name, fromlist=fromlist), sys.modules[name]
    except ImportError:
        return name


def _importable_module(scope: dict) -> ModuleType | None:
    """Return the module that owns these globals, or ``None`` if a worker cannot import it."""
    module = sys.modules.get(scope.get("__name__"))
    is_file_backed = getattr(module, "__dict__", None) is scope and "__file__" in scope
    return module if is_file_backed and module.__name__ != "__main__" else None


def _is_library_function(method: MethodType) -> bool:
    """Return whether a library exposes this bound method as a function, like ``random.choice``."""
    module_name = type(method.__self__).__module__
    exported = getattr(
        sys.modules.get(module_name), getattr(method, "__name__", ""), None
    )
    return exported is method and _is_installed(module_name)


def _is_library_class(kind: type) -> bool:
    """Return whether a class is defined by its library rather than generated for the caller."""
    module = sys.modules.get(kind.__module__)
    return kind.__module__ == "builtins" or hasattr(
        module, kind.__qualname__.partition(".")[0]
    )


def _is_installed(module_name: str) -> bool:
    package = module_name.partition(".")[0]
    if package in sys.stdlib_module_names:
        return True
    loaded = sys.modules.get(package)
    spec = (
        getattr(loaded, "__spec__", None)
        if loaded or not package
        else find_spec(package)
    )
    paths = (
        [spec.origin or "", *(spec.submodule_search_locations or ())] if spec else []
    )
    return package != "__main__" and any(
        path.startswith(LIBRARY_DIRS) for path in paths
    )


def _module_version_key(module_name: str) -> tuple[str, ...]:
    """Return a module's name and any distribution versions, whether or not it is loaded."""
    package = module_name.partition(".")[0]
    if package in sys.stdlib_module_names or not _is_installed(package):
        return (module_name,)
    return module_name, *_versions(package)


@cache
def _versions(package: str) -> list[str]:
    try:
        return [metadata.version(package)]
    except metadata.PackageNotFoundError:
        return sorted(
            map(metadata.version, metadata.packages_distributions().get(package, ()))
        )
