import json
from collections import defaultdict

EXPECTED = {}
NOT_JSON = object()


def job(function):
    """Register a function that yields the expected rows for the job of the same name."""
    EXPECTED[function.__name__] = function
    return function


def deduplicate(rows, key_length=1):
    """Deduplicate and sort rows by their first ``key_length`` columns, keeping the last per key."""
    by_key = {row[:key_length]: row for row in rows}
    return [by_key[key] for key in sorted(by_key)]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def default(value, fallback):
    return fallback if value is None else value


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def is_number(value):
    return type(value) in (int, float)


def as_double(number):
    return float(str(number))


def is_list_of(value, predicate):
    return type(value) is list and all(map(predicate, value))


def is_string(value):
    return type(value) is str
