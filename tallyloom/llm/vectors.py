"""Vectors in columns and in tasks, and lists of hits whose scores are exact at any size.

A *hit* is (loss, excess, vec_id), so that ascending order puts the best first. ``loss`` is the
negated score. One that reaches the ends of 64 bits stops there, and ``excess`` holds all of it,
in bytes that sort as the numbers do.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

from tallyloom.functions.scores import is_finite
from tallyloom.llm.buffers import sizes_to_offsets

LONG_MAX = 2**63 - 1

# Room for any sum of products of two doubles, counted from the most negative.
BIASED_SCORE_BYTES = 264
SCORE_BIAS = 1 << 8 * BIASED_SCORE_BYTES - 1


def hit_type(number: str = "bigint") -> str:
    """Return the DDL of a hit whose score is of this type."""
    return f"struct<loss:{number}, excess:binary, vec_id:bigint>"


def get_hit_score(hit: Column) -> Column:
    """Return a hit's score, or null if 64 bits cannot hold it."""
    return when(hit["excess"].isNull(), 0 - hit["loss"])


def decode_exact_score(hit: dict) -> int:
    """Return the whole score of a hit that has reached a task."""
    return (
        -hit["loss"]
        if hit["excess"] is None
        else SCORE_BIAS - int.from_bytes(hit["excess"])
    )


def build_hit_lists(
    scores: np.ndarray, ids: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Cut scores and ids into lists of hits of these lengths."""
    losses, excess = -scores, [None] * len(scores)
    if scores.dtype == object:
        for at in np.flatnonzero(abs(losses) >= LONG_MAX):
            excess[at] = (losses[at] + SCORE_BIAS).to_bytes(BIASED_SCORE_BYTES)
        losses = losses.clip(-LONG_MAX, LONG_MAX).astype(np.int64)
    fields = {"loss": losses, "excess": pa.array(excess, pa.binary()), "vec_id": ids}
    hits = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(lengths), pa.int32()), hits
    )


def is_finite_vector(vector: Column | str) -> Column:
    """Tell whether all components of a vector are finite; null for a null vector."""
    return forall(vector, lambda x: x.isNotNull() & is_finite(x.cast("double")))


def quantize(vector: Column | str, steps: int) -> Column:
    """Turn each component x into floor(steps * x), kept as a double so that none is cut off."""

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * steps
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(vector, whole)


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, filling up the shorter ones with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    stacked = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    stacked[np.arange(stacked.shape[1]) < lengths[:, None]] = values
    return stacked


def product_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Bound every partial sum in the inner products of two matrices of whole numbers."""
    largest = (
        int(np.abs(side, dtype=np.float64).max(initial=1)) for side in (left, right)
    )
    return next(largest) * next(largest) * min(left.shape[1], right.shape[1])


def to_exact_operands(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Give two matrices of whole numbers one width, and the fastest type that multiplies exactly.

    That is a floating-point one for as long as its mantissa holds every partial sum.
    """
    width = min(left.shape[1], right.shape[1])
    bound = product_bound(left, right)
    for number in (np.float32, np.float64):
        if bound <= 2 << np.finfo(number).nmant:
            return [side[:, :width].astype(number) for side in (left, right)]
    return to_integer_operands(left, right)


def to_integer_operands(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Give two matrices of whole numbers one width, and a type in which no product overflows."""
    width = min(left.shape[1], right.shape[1])
    if product_bound(left, right) < 2**62:
        return [side[:, :width].astype(np.int64) for side in (left, right)]
    return [np.frompyfunc(int, 1, 1)(side[:, :width]) for side in (left, right)]
