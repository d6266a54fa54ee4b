"""Mine hard negatives: differently labelled rows that score nearly as high as an anchor's positives.

The positive and negative searches each keep the top-k rows within a *score window*, whose lower
bound rises once it holds k rows. A row is scored only if the bounds from its stored angles overlap
one of the anchor's windows. Pruned rows cannot qualify, so the result is exact.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from math import ceil, floor, inf
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.llm.angles import (
    NUM_REFERENCES,
    SAMPLE_ROWS,
    fit_reference_directions,
    compute_score_bounds,
    with_angles,
)
from tallyloom.llm.query_blocks import BLOCK_BYTES, TILE_ROWS, search_in_blocks
from tallyloom.llm.vectors import (
    to_exact_operands,
    decode_exact_score,
    build_hit_lists,
    hit_type,
    is_finite_vector,
    stack_vectors,
    quantize,
    get_hit_score,
)
from tallyloom.operators.joins import force_shuffle_join
from tallyloom.session import materialize

# Windows are keyed by anchor and, in the negative search, also by positive.
WINDOW_KEY_TYPE = f"struct<anchor_id:bigint, positive:{hit_type()}>"


@dataclass(frozen=True)
class MiningConfig:
    """Limits on positives per anchor, negatives per positive, and negative scores.

    A negative must score between ``lowest`` and ``highest`` times its positive's score. Rows below
    that range are too easy, and rows above it are likely mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    lowest: Fraction = Fraction(30, 100)
    highest: Fraction = Fraction(90, 100)

    def __post_init__(self) -> None:
        if self.positives < 1 or self.negatives < 1:
            raise ValueError("positives and negatives must be at least 1")


def build_angle_index(
    vectors: DataFrame,
    steps: int = 256,
    num_references: int = NUM_REFERENCES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Materialize (vec_id, label, embedding) rows with their ``norm`` and ``angles``.

    Each component x is quantized to floor(steps * x). The ``num_references`` directions are fitted
    on at most ``sample_rows`` rows; every row is indexed, and results do not depend on the sample.

    Rows are dropped if the id, label or vector is null, or if any component is null or non-finite
    after scaling. Rows are deduplicated by id, keeping the greatest (label, embedding). Shorter
    vectors are treated as zero-padded.
    """
    valid_vectors = materialize(
        vectors.select(
            "vec_id", "label", quantize("embedding", steps).alias("embedding")
        )
        .where(
            col("vec_id").isNotNull()
            & col("label").isNotNull()
            & is_finite_vector("embedding")
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    return materialize(
        with_angles(
            valid_vectors,
            fit_reference_directions(valid_vectors, num_references, sample_rows),
        )
    )


def mine_hard_negatives(
    index: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``index`` comes from ``build_angle_index``, and ``is_anchor`` selects the anchor rows. Rows are
    scored by inner product with the anchor and ranked by descending score, then ascending id. An
    anchor's positives are the top rows with the same label, excluding itself. Each positive is
    paired with the top rows from other labels within the score range set by ``config``.

    Anchors without positives produce no rows. Neither do positives without negatives, including
    any with a score below zero. Ranking is exact at any magnitude, but scores that overflow 64 bits
    are returned as null.
    """
    key_type = to_arrow_type(DataType.fromDDL(WINDOW_KEY_TYPE))

    def search(
        anchors: DataFrame, windows_of: Callable, same_label: bool, top_k: int
    ) -> DataFrame:
        search_block = partial(_fill_windows, windows_of, same_label, key_type)
        result_schema = f"query {WINDOW_KEY_TYPE}, best array<{hit_type()}>"
        return search_in_blocks(
            anchors, index, search_block, result_schema, top_k, block_bytes, tile_rows
        )

    def build_positive_windows(anchor: dict) -> list[_ScoreWindow]:
        return [_ScoreWindow((anchor["vec_id"], None), -inf, inf, config.positives)]

    def build_negative_windows(anchor: dict) -> list[_ScoreWindow]:
        def build_window(positive: dict) -> _ScoreWindow:
            score = decode_exact_score(positive)
            bounds = ceil(config.lowest * score), floor(config.highest * score)
            return _ScoreWindow((anchor["vec_id"], positive), *bounds, config.negatives)

        return [
            window
            for window in map(build_window, anchor["best"])
            if window.low <= window.high
        ]

    anchors = index.where(is_anchor)
    positives = search(anchors, build_positive_windows, True, config.positives)
    positives = positives.select(col("query.anchor_id").alias("vec_id"), "best")
    anchors = materialize(anchors.join(force_shuffle_join(positives), "vec_id"))
    positive = col("query.positive")
    negative = col("col")
    return (
        search(anchors, build_negative_windows, False, config.negatives)
        .select("query", posexplode("best"))
        .select(
            "query.anchor_id",
            positive["vec_id"].alias("positive_id"),
            (col("pos") + 1).alias("rank"),
            negative["vec_id"].alias("negative_id"),
            get_hit_score(positive).alias("positive_score"),
            get_hit_score(negative).alias("negative_score"),
        )
    )


class _ScoreWindow:
    """Tracks the ``top_k`` highest-scoring rows with scores from ``low`` to ``high`` inclusive."""

    def __init__(self, key: tuple, low: float, high: float, top_k: int):
        self.key = key
        self.low = low
        self.high = high
        self.depth = top_k
        self.scores = self.ids = np.empty(0, np.int64)

    def rules_out(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the score intervals that do not overlap the window.

        A window endpoint too large for a double is treated as unbounded.
        """
        low = float(self.low) if abs(self.low) < 1e300 else -inf
        high = float(self.high) if abs(self.high) < 1e300 else inf
        return (upper_bounds < low) | (lower_bounds > high)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows whose scores fall within the window into the current top-k."""
        in_range = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(in_range):
            scores = np.append(self.scores, scores[in_range])
            ids = np.append(self.ids, ids[in_range])
            id_order = np.argsort(ids)
            top_indices = id_order[
                np.argsort(-scores[id_order], kind="stable")[: self.depth]
            ]
            self.scores, self.ids = scores[top_indices], ids[top_indices]
            if len(top_indices) == self.depth:
                self.low = int(self.scores[-1])


def _update_windows(
    windows: list[_ScoreWindow], scores: np.ndarray, ids: np.ndarray
) -> None:
    """Update an anchor's windows, first filtering out the many rows that score below all of them."""
    if scores.dtype != object:
        scores = scores.astype(np.int64)
    candidates = np.flatnonzero(scores >= min(window.low for window in windows))
    for window in windows if len(candidates) else ():
        window.offer(scores[candidates], ids[candidates])


def _to_transposed_matrix(list_array: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(stack_vectors(list_array).T)


def _fill_windows(
    windows_of: Callable[[dict], list[_ScoreWindow]],
    same_label: bool,
    key_type: pa.DataType,
    anchors: pa.Table,
    tiles: Iterator[pa.RecordBatch],
) -> pa.RecordBatch:
    """Scan the tiles for a block of anchors and return the top hits of each non-empty window."""
    anchor_rows = anchors.drop_columns(["embedding", "angles"]).to_pylist()
    windows = [windows_of(anchor) for anchor in anchor_rows]
    vectors = stack_vectors(anchors["embedding"])
    angles = stack_vectors(anchors["angles"])
    anchor_labels = anchors["label"].unique()
    anchors_by_label = defaultdict(list)
    for anchor_idx, label in enumerate(
        pc.index_in(anchors["label"], anchor_labels).to_pylist()
    ):
        if windows[anchor_idx]:
            anchors_by_label[label].append(anchor_idx)

    for tile in tiles:
        tile_labels = pc.index_in(tile["label"], anchor_labels).fill_null(-1).to_numpy()
        columns = (
            tile["vec_id"].to_numpy(),
            tile["norm"].to_numpy(),
            _to_transposed_matrix(tile["angles"]),
        )
        anchor_vectors, tile_vectors = to_exact_operands(
            vectors, stack_vectors(tile["embedding"])
        )
        for label, anchor_indices in anchors_by_label.items():
            eligible = np.flatnonzero((tile_labels == label) == same_label)
            if not len(eligible):
                continue
            ids, norms, tile_angles = (
                column.take(eligible, axis=-1) for column in columns
            )
            for anchor_idx in anchor_indices:
                bounds = compute_score_bounds(
                    anchor_rows[anchor_idx]["norm"],
                    angles[anchor_idx],
                    norms,
                    tile_angles,
                )
                is_pruned = reduce(
                    and_, (window.rules_out(*bounds) for window in windows[anchor_idx])
                )
                candidates = np.flatnonzero(
                    ~is_pruned & (ids != anchor_rows[anchor_idx]["vec_id"])
                )
                scores = (
                    tile_vectors.take(eligible[candidates], axis=0)
                    @ anchor_vectors[anchor_idx]
                )
                _update_windows(windows[anchor_idx], scores, ids[candidates])

    nonempty_windows = [
        window
        for anchor_windows in windows
        for window in anchor_windows
        if len(window.ids)
    ]
    empty = np.empty(0, np.int64)
    top_hits = build_hit_lists(
        np.concatenate([empty, *(window.scores for window in nonempty_windows)]),
        np.concatenate([empty, *(window.ids for window in nonempty_windows)]),
        np.array([len(window.ids) for window in nonempty_windows], np.int64),
    )
    keys = pa.array([window.key for window in nonempty_windows], key_type)
    return pa.record_batch({"query": keys, "best": top_hits})
