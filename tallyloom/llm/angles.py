"""Bound inner products using precomputed angles to a small set of reference directions.

By the triangle inequality, if two vectors have angles a and b to a reference direction, the angle
between them is at least |a - b| and at most min(a + b, 2 * pi - a - b). The tightest bounds across
all references give a cosine interval, which is multiplied by both norms to bound the score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tallyloom.llm.vectors import stack_vectors

NUM_REFERENCES = 16
SAMPLE_ROWS = 2048
CLUSTERING_STEPS = 5

# Angles in [0, pi] are quantized to 16-bit integers.
MAX_QUANTIZED_ANGLE = 2**15 - 1
RADIANS_PER_STEP = np.float32(np.pi / MAX_QUANTIZED_ANGLE)

# The angle tolerance is twice the combined quantization error of two stored angles. The cosine
# tolerance is well above the rounding error from multiplying a cosine by two norms.
ANGLE_TOLERANCE = 2 * RADIANS_PER_STEP
COSINE_TOLERANCE = 1e-6


def fit_reference_directions(
    vectors: DataFrame, num_references: int, sample_rows: int
) -> np.ndarray:
    """Fit ``num_references`` unit-length centroids on up to ``sample_rows`` hash-sampled rows.

    The bounds are valid for any directions, but tighter when they are close to many vectors.
    """
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    norms, unit_vectors = _normalize_vectors(stack_vectors(sample["embedding"]))
    unit_vectors = unit_vectors[norms > 0]
    if not len(unit_vectors):
        return np.ones((num_references, 1))

    directions = unit_vectors[:1]
    while len(directions) < num_references:
        farthest_idx = (unit_vectors @ directions.T).max(axis=1).argmin()
        directions = np.vstack([directions, unit_vectors[farthest_idx]])
    for _ in range(CLUSTERING_STEPS):
        cluster_ids = (unit_vectors @ directions.T).argmax(axis=1)
        lengths, centroids = _normalize_vectors(
            (cluster_ids == np.arange(num_references)[:, None]) @ unit_vectors
        )
        directions = np.where(lengths[:, None] > 0, centroids, directions)
    return directions


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add each ``embedding``'s ``norm`` and quantized ``angles`` to the reference directions."""

    def compute_norms_and_angles(embeddings: pa.Array) -> pa.Array:
        norms, unit_vectors = _normalize_vectors(stack_vectors(embeddings))
        dim = min(unit_vectors.shape[1], directions.shape[1])
        angles = np.arccos((unit_vectors[:, :dim] @ directions[:, :dim].T).clip(-1, 1))
        offsets = np.arange(len(angles) + 1, dtype=np.int32) * len(directions)
        quantized_angles = np.rint(angles / np.pi * MAX_QUANTIZED_ANGLE).astype(
            np.int16
        )
        angle_lists = pa.ListArray.from_arrays(offsets, quantized_angles.ravel())
        return pa.StructArray.from_arrays([norms, angle_lists], ["norm", "angles"])

    polar = arrow_udf(
        compute_norms_and_angles, "struct<norm:double, angles:array<smallint>>"
    )("embedding")
    return vectors.withColumn("polar", polar).select(*vectors.columns, "polar.*")


def compute_score_bounds(
    norm: float, angles: np.ndarray, other_norms: np.ndarray, other_angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper bounds on a vector's inner products with others.

    ``other_angles`` has one row per reference direction. Bounds that overflow a double are infinite
    or NaN.
    """

    def max_angle_diff(query_angles: np.ndarray) -> np.ndarray:
        diffs = other_angles - query_angles[:, None]
        return np.abs(diffs, out=diffs).max(axis=0) * RADIANS_PER_STEP

    min_angle = max_angle_diff(angles)
    max_angle = np.pi - max_angle_diff(MAX_QUANTIZED_ANGLE - angles)
    min_cosine = (
        np.cos(np.minimum(max_angle + ANGLE_TOLERANCE, np.pi)) - COSINE_TOLERANCE
    )
    max_cosine = np.cos(np.maximum(min_angle - ANGLE_TOLERANCE, 0)) + COSINE_TOLERANCE
    with np.errstate(over="ignore", invalid="ignore"):
        norm_products = norm * other_norms
        return np.floor(norm_products * min_cosine), np.ceil(norm_products * max_cosine)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit vector of each row. Zero vectors are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    with np.errstate(over="ignore"):
        return (max_abs * scaled_norms).ravel(), scaled / np.maximum(scaled_norms, 1)
