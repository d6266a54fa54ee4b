"""Operators that turn a raw corpus into training data: filter, deduplicate, scrub, count and pack.

Nothing else in the library depends on this package. All operators follow these conventions, and
their docstrings describe any operator-specific behavior:

- Null text is treated as empty, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual schema.
- Operators read only the columns they name. Those that add columns overwrite input columns with
  the same names and leave all others unchanged.
"""
