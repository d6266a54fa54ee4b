"""Column expressions for text counts, line extraction and template rendering."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
)

# A word is a run of characters other than Unicode White_Space and the separators U+001C to U+001F,
# matching Python's str.split.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"

# Matches the text before the first line break recognized by Python's str.splitlines.
FIRST_LINE_PATTERN = r"^[^\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]*"

# Template for a one-line summary.
SUMMARY_TEMPLATE = "{chunks} chunks, {lines} lines, {words} words"


def word_count(text: Column | str) -> Column:
    """Count the words in a string. Case does not affect the count."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def line_count(text: Column | str) -> Column:
    """Count lines as the number of line feeds plus one, so an empty string has one line."""
    without_newlines = replace(text, lit("\n"), lit(""))
    return (octet_length(text) - octet_length(without_newlines)).cast("long") + 1


def byte_count(text: Column | str) -> Column:
    """Return the length of a string in UTF-8 bytes."""
    return octet_length(text).cast("long")


def first_line(text: Column | str) -> Column:
    """Return the text before the first line break of any kind."""
    return regexp_extract(text, FIRST_LINE_PATTERN, 0)


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    Values are not escaped, and a null value makes the result null instead of rendering as "null".
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)
