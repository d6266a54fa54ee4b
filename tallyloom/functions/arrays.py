"""Column expressions for ordered arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    collect_set,
    greatest,
    isnotnull,
    least,
    lit,
    named_struct,
    sort_array,
    try_element_at,
    when,
)


def clamp_slice_length(size: Column, n: Column) -> Column:
    """Return the length of ``[:n]`` over ``size`` elements; negative ``n`` drops from the end."""
    return when(n >= 0, least(size, n)).otherwise(greatest(size + n, lit(0)))


def take_first(items: Column, n: Column) -> Column:
    """Return the first ``n`` elements; a negative ``n`` drops that many from the end."""
    return F.slice(items, 1, clamp_slice_length(array_size(items), n).cast("int"))


def last(items: Column | str) -> Column:
    """Return the last element, or null if there is none."""
    return try_element_at(items, lit(-1))


def length(items: Column | str) -> Column:
    """Return the number of elements, or null for a null array."""
    return array_size(items).cast("long")


def total(numbers: Column) -> Column:
    """Sum an array of integers, treating null elements as 0."""
    zero = lit(0).cast("long")
    return aggregate(numbers, zero, lambda acc, x: acc + coalesce(x, zero))


def coalesce_to_empty_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def collect_ordered_list(position: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by position.

    Null values are kept, (position, value) pairs are deduplicated, and rows with a null position
    are skipped. The array is built in a single task, so the group size must be bounded; see
    ``operators.ordering.collect_ordered_values`` for unbounded groups.
    """
    item = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_set(when(isnotnull(position), item)))["value"]
