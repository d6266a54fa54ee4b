import importlib
import os
import subprocess
import sys
import threading
from textwrap import dedent

import pytest

from tallyloom.operators import code_fingerprint as fingerprints
from tallyloom.operators.code_fingerprint import code_fingerprint

PRELUDE = "import dataclasses, enum, functools, operator, re, numpy\n"

# Each case is a source template that defines ``f``, plus two values that give it different behavior.
CODE_EDIT_CASES = {
    "constant": ("def f(x): return x + {}", "1", "2"),
    "type of a constant": ("def f(x): return x + {}", "1", "1.0"),
    "operator": ("f = lambda x: x {} 1", "<", "<="),
    "method": ("f = lambda x: x.{}()", "upper", "lower"),
    "default": ("def f(x, n={}): return x * n", "1", "2"),
    "keyword default": ("def f(x, *, n={}): return x * n", "1", "2"),
    "captured value": ("f = (lambda end: lambda x: x + end)({})", "'!'", "'?'"),
    "inner function": ("f = lambda x: [(lambda y: y * {})(y) for y in x]", "1", "2"),
    "global": ("STOP = {{'a', 'b', {}}}\nf = lambda x: x in STOP", "'c'", "'d'"),
    "helper's helper": (
        "h = lambda x: x + {}\ng = lambda x: h(x)\nf = lambda x: g(x)",
        "1",
        "2",
    ),
    "recursion": ("g = lambda x: f(x - {})\nf = lambda x: x and g(x)", "1", "2"),
    "bound argument": ("f = functools.partial(operator.add, {})", "1", "2"),
    "bound keyword": ("f = functools.partial(int, base={})", "2", "8"),
    "built-in": ("f = {}", "len", "abs"),
    "built-in method": ("f = str.{}", "upper", "lower"),
    "bound built-in": ("f = {}.join", "'-'", "'+'"),
    "getter": ("f = operator.itemgetter({})", "0", "1"),
    "pattern": ("f = re.compile({}).findall", "'a+'", "'a*'"),
    "array": ("W = numpy.arange({})\nf = lambda x: W[x]", "5", "6"),
    "decorated": ("@functools.cache\ndef f(x): return x + {}", "1", "2"),
    "class": ("class C:\n  def __call__(self, x): return x + {}\nf = C()", "1", "2"),
    "enumeration": (
        "E = enum.Enum('E', dict(A={}))\nf = lambda x: E.A.value",
        "1",
        "2",
    ),
    "metaclass": (
        "class M(type):\n  def __call__(c): return {}\nf = M('C', (), {{}})",
        "1",
        "2",
    ),
    "library's generator": (
        "from random import choice\nchoice('ab')\nf = lambda x: choice({})",
        "'a'",
        "'b'",
    ),
    "dispatch by type": (
        "f = functools.singledispatch(repr)\nf.register(int, lambda x: {})\nf(True)",
        "1",
        "2",
    ),
    "wrapped dispatch": (
        "g = functools.singledispatch(repr)\ng(1)\nf = functools.wraps(g)(lambda x: g(x) * {})",
        "1",
        "2",
    ),
    "instance": (
        "@dataclasses.dataclass\nclass C:\n  n: int\n  def m(self, x): return self.n\nf = C({}).m",
        "1",
        "2",
    ),
}

# Ways that ``f``, defined in own.jobs.job, can reference ``own.helpers.used``.
HELPERS = "from own import helpers\n"
STATIC_REFERENCE_CASES = {
    "parent package": "def f(x):\n  from ..helpers import used\n  return used(x)",
    "unloaded submodule": "def f(x):\n  from own import helpers\n  return helpers.used(x)",
    "dotted import": "def f(x):\n  import own.helpers\n  return own.helpers.used(x)",
    "import call": "import importlib as i\nf = lambda x: i.import_module('own.helpers').used(x)",
    "default": HELPERS + "f = lambda x, m=helpers: m.used(x)",
    "bound": HELPERS
    + "import functools as t\nf = t.partial(lambda m, x: m.used(x), helpers)",
    "passed on": HELPERS + "g = lambda m, x: m.used(x)\nf = lambda x: g(helpers, x)",
    "in a list": HELPERS + "ALL = [helpers]\nf = lambda x: ALL[0].used(x)",
    "attribute": HELPERS
    + "class C:\n  m = helpers\n  def f(c, x): return c.m.used(x)\nf = C().f",
}
DYNAMIC_REFERENCE_CASES = {
    "getattr": HELPERS + "f = lambda x: getattr(helpers, x)(x)",
    "vars": HELPERS + "f = lambda x: vars(helpers)[x](x)",
    "globals": "from own.helpers import used\nf = lambda x: globals()[x](x)",
}


@pytest.fixture
def in_package(tmp_path_factory, monkeypatch):
    """Return a function that writes a fresh ``own`` package and fingerprints its job function."""

    def fingerprint_job(source, used=1, unused=1):
        root_dir = tmp_path_factory.mktemp("package")
        (root_dir / "own/jobs").mkdir(parents=True)
        helpers = f"used = lambda x: {used}\nunused = {unused}"
        modules = {
            "__init__": "",
            "helpers": helpers,
            "jobs/__init__": "",
            "jobs/job": source,
        }
        for name, text in modules.items():
            (root_dir / f"own/{name}.py").write_text(text)
        monkeypatch.syspath_prepend(root_dir)
        try:
            return code_fingerprint(importlib.import_module("own.jobs.job").f)
        finally:
            for name in [
                name for name in sys.modules if name.partition(".")[0] == "own"
            ]:
                del sys.modules[name]

    return fingerprint_job


def fingerprint_source(source):
    namespace = {"__name__": "__main__"}
    exec(PRELUDE + dedent(source), namespace)
    return code_fingerprint(namespace["f"])


def first_editions():
    return [
        fingerprint_source(source.format(value))
        for source, value, _ in CODE_EDIT_CASES.values()
    ]


@pytest.mark.parametrize("edit", CODE_EDIT_CASES)
def test_fingerprint_changes_only_when_code_changes(edit):
    source, before, after = CODE_EDIT_CASES[edit]
    original, repeated, edited = (
        fingerprint_source(source.format(x)) for x in (before, before, after)
    )
    assert original == repeated != edited


def test_fingerprint_ignores_function_name_comments_and_formatting():
    documented_source = '''

        def shout(text):
            """Say it loudly."""
            # With emphasis.
            return text.upper(
            ) + "!"

        f = shout
    '''
    assert fingerprint_source(documented_source) == fingerprint_source(
        "f = lambda text: text.upper() + '!'"
    )


def test_fingerprint_is_stable_across_processes():
    script = f"from {__name__} import first_editions; print(*first_editions())"
    environment = {
        **os.environ,
        "PYTHONHASHSEED": "7",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=environment, text=True
    )
    assert stdout.split() == first_editions()


@pytest.mark.parametrize(
    "source",
    [
        "import own_helpers\nf = lambda x: own_helpers.used(x)",
        "def f(x):\n  from own_helpers import used\n  return used(x)",
    ],
)
def test_fingerprint_tracks_only_used_members_of_first_party_module(
    tmp_path, monkeypatch, source
):
    def fingerprint_with(used, unused):
        module_dir = tmp_path / f"{used}{unused}"
        module_dir.mkdir()
        (module_dir / "own_helpers.py").write_text(
            f"used = lambda x: {used}\nunused = {unused}"
        )
        monkeypatch.syspath_prepend(module_dir)
        importlib.invalidate_caches()
        try:
            return fingerprint_source(source)
        finally:
            del sys.modules["own_helpers"]

    assert fingerprint_with(1, 1) == fingerprint_with(1, 2) != fingerprint_with(2, 1)


@pytest.mark.parametrize("way", STATIC_REFERENCE_CASES)
def test_fingerprint_tracks_statically_referenced_members(in_package, way):
    source = STATIC_REFERENCE_CASES[way]
    assert (
        in_package(source) == in_package(source, unused=2) != in_package(source, used=2)
    )


@pytest.mark.parametrize("way", DYNAMIC_REFERENCE_CASES)
def test_fingerprint_tracks_dynamically_referenced_members(in_package, way):
    source = DYNAMIC_REFERENCE_CASES[way]
    assert in_package(source) == in_package(source) != in_package(source, used=2)


def test_unpicklable_global_is_fingerprinted_by_defining_module(in_package):
    source = dedent("""
        import threading, types
        from own import helpers
        CLIENT = types.SimpleNamespace(lock=threading.Lock(), limit=helpers.used(0) + {})
        f = lambda x: CLIENT.limit
    """)
    original = in_package(source.format(1))
    assert original == in_package(source.format(1) + "# A comment.")
    assert original not in (
        in_package(source.format(2)),
        in_package(source.format(1), used=2),
    )


@pytest.mark.parametrize(
    "source", ["f = lambda x: numpy.sqrt(x)", "def f(x):\n  import pandas"]
)
def test_fingerprint_changes_with_library_version(monkeypatch, source):
    original = fingerprint_source(source)
    monkeypatch.setattr(fingerprints, "_versions", lambda package: ["0.0"])
    assert fingerprint_source(source) != original


def test_unpicklable_closure_value_raises_type_error():
    lock = threading.Lock()
    with pytest.raises(TypeError):
        code_fingerprint(lambda x: lock)
