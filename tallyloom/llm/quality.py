"""A calibrated quality classifier using Gaussian-kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) linearize the kernel, so training only needs the
normal equations, which are aggregated per partition. Isotonic regression then maps scores to
probabilities. It is fitted on leave-one-out scores, which have a closed form for ridge regression,
so both steps use every labelled row without calibrating on in-sample predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    spark_partition_id,
    stddev_pop,
    zeroifnull,
    zip_with,
)

from tallyloom.llm.staging import tree_merge
from tallyloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tallyloom.session import materialize

NUM_FREQUENCIES = 128
RIDGE_PENALTY = 0.1
THRESHOLD = 0.3

# Floor the scale so that features nearly constant in training do not inflate other rows' distances.
MIN_FEATURE_SCALE = 0.05

# Calibration groups scores, clipped to [-1, 2], into bins of this width.
SCORE_BIN_WIDTH = 0.001
ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    center: np.ndarray
    frequencies: np.ndarray

    def batches(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) for a statistics column, in batches of bounded size."""
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        for start in range(0, len(matrix), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            angles = (matrix[rows] - self.center) @ self.frequencies
            yield rows, np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive-class prior as its intercept, and its calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        """Return the calibrated probability of label 1 for a column of ``text_statistics``."""

        def predict(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            for rows, features in self.features.batches(column):
                scores[rows] = self.prior + features @ self.weights
            # Round off floating-point noise, which depends on the row's position in its batch.
            return pa.array(np.interp(scores, self.scores, self.probabilities).round(9))

        return arrow_udf(predict, "double")(statistics)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_frequencies: int = NUM_FREQUENCIES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels`` (doc_id, quality) from all labelled ``documents``.

    Labels other than 0 and 1, and rows with a null id, are ignored. Multiple labels for a document
    are averaged. With no labels, the model predicts 0.5 for every text.
    """
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_stats = documents.select("doc_id", text_statistics("text").alias("statistics"))
    examples = doc_stats.join(
        labels_by_doc.agg(avg("quality").alias("label")), "doc_id"
    )
    examples = materialize(examples.select("statistics", "label"))

    columns = [get("statistics", i) for i in range(len(STATISTIC_NAMES))]
    prior, num_partitions, center, scale = (
        examples.withColumn("part", spark_partition_id())
        .agg(
            coalesce(avg("label"), lit(0.5)),
            zeroifnull(F.max("part")) + 1,
            array(*(zeroifnull(avg(column)) for column in columns)),
            array(
                *(
                    greatest(stddev_pop(column), lit(MIN_FEATURE_SCALE))
                    for column in columns
                )
            ),
        )
        .first()
    )
    # The kernel bandwidth is the typical distance of a standardized row from the center.
    bandwidths = np.array(scale)[:, None] * np.sqrt(len(STATISTIC_NAMES))
    normal_samples = np.random.default_rng(seed).standard_normal(
        (len(STATISTIC_NAMES), num_frequencies)
    )
    features = FourierFeatures(np.array(center), normal_samples / bandwidths)

    equations = _compute_normal_equations(examples, num_partitions, features, prior)
    # Invert by eigendecomposition, since OpenBLAS's threaded LU can hang after a fork.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    curve = _fit_calibration(
        examples, _leave_one_out_score(features, prior, weights, inverse)
    )
    return QualityModel(features, prior, weights, *(curve or ([0.0], [prior])))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full ``text``, so duplicates score the same. Null text is scored
    as an empty string, and no rows are dropped.
    """
    scored = documents.withColumn("score", model.probability(text_statistics("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def pool_adjacent_violators(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, ...]:
    """Return the points of an isotonic fit to sorted bins (row count, score sum, label sum)."""
    pools = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    examples: DataFrame, num_partitions: int, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y], summed per partition and then tree-aggregated."""
    num_features = 2 * features.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            targets = batch["label"].to_numpy() - prior
            for rows, z in features.batches(batch["statistics"]):
                sums += z.T @ np.column_stack([z, targets[rows]])
        partition_ids = np.full(num_features, TaskContext.get().partitionId())
        yield pa.record_batch(
            {"line": np.arange(num_features), "part": partition_ids, "sums": list(sums)}
        )

    def sum_vectors(vectors: Column) -> Column:
        zeros = array_repeat(lit(0.0), num_features + 1)
        return aggregate(
            vectors,
            zeros,
            lambda acc, vector: zip_with(acc, vector, lambda x, y: x + y),
        )

    partial_sums = examples.mapInArrow(
        sum_partition, "line bigint, part bigint, sums array<double>"
    )
    equations = np.zeros((num_features, num_features + 1))
    for row_idx, sums in tree_merge(
        partial_sums, "line", "sums", num_partitions, sum_vectors
    ).collect():
        equations[row_idx] = sums
    return equations


def _leave_one_out_score(
    features: FourierFeatures, prior: float, weights: np.ndarray, inverse: np.ndarray
) -> Column:
    """Return the score each example would get from a model fitted on all other examples."""

    def compute_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        scores = np.zeros(len(labels))
        targets = labels.to_numpy() - prior
        for rows, z in features.batches(statistics):
            leverage = (z @ inverse * z).sum(axis=1)
            scores[rows] = prior + (z @ weights - leverage * targets[rows]) / (
                1 - leverage
            )
        return pa.array(scores.clip(-1, 2))

    return arrow_udf(compute_loo_scores, "double")("statistics", "label")


def _fit_calibration(examples: DataFrame, score: Column) -> tuple[np.ndarray, ...]:
    bins = (
        examples.select("label", score.alias("score"))
        .groupBy(floor(col("score") / SCORE_BIN_WIDTH))
        .agg(count("*"), F.sum("score"), F.sum("label"))
        .collect()
    )
    return pool_adjacent_violators([row[1:] for row in sorted(bins)]) if bins else ()
