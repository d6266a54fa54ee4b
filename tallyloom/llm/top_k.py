"""Exact maximum inner product search using tiled matrix multiplication.

Each task multiplies a block of queries by successive tiles of its local candidates, keeping only
the top hits per query. The per-task results are combined by tree reduction. Block and tile sizes
are bounded, so both inputs can be arbitrarily large.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import IntegralType

from tallyloom.llm.query_blocks import BLOCK_BYTES, TILE_ROWS, search_in_blocks
from tallyloom.llm.vectors import (
    to_integer_operands,
    build_hit_lists,
    hit_type,
    is_finite_vector,
    stack_vectors,
    product_bound,
    quantize,
    get_hit_score,
)
from tallyloom.session import materialize

SCORES_PER_BATCH = 1 << 20


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as (query_id, rank, vec_id, score).

    Both inputs have columns (vec_id, embedding). Self-matches (same id) are excluded, and ties go
    to the smaller id. If ``scale`` is set, each component x is first quantized to floor(scale * x).
    Integer vectors are ranked by exact score, though scores that overflow 64 bits are returned as
    null. Other vectors are scored in double precision. Shorter vectors are treated as zero-padded.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite after
    scaling. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    is_integral = bool(scale) or all(
        isinstance(dtype, IntegralType) for dtype in element_types
    )
    score_type = "bigint" if is_integral else "double"
    vector = (
        quantize("embedding", scale)
        if scale
        else col("embedding").cast(f"array<{score_type}>")
    )
    inputs = _prepare_vectors(queries, vector), _prepare_vectors(candidates, vector)
    hits_schema = f"query bigint, best array<{hit_type(score_type)}>"
    return (
        search_in_blocks(
            *inputs,
            partial(_search_block, k, is_integral),
            hits_schema,
            k,
            block_bytes,
            tile_rows,
        )
        .select("query", posexplode("best"))
        .select(
            col("query").alias("query_id"),
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            get_hit_score(col("col")).alias("score"),
        )
    )


def _prepare_vectors(vectors: DataFrame, vector: Column) -> DataFrame:
    return materialize(
        vectors.select(col("vec_id").cast("long"), vector.alias("embedding"))
        .where(col("vec_id").isNotNull() & is_finite_vector("embedding"))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _search_block(
    k: int, whole: bool, block: pa.Table, tiles: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Return each query's top hits across ``tiles``. ``whole`` selects exact integer scoring."""
    queries = stack_vectors(block["embedding"])
    query_ids = block["vec_id"].to_numpy()
    ids = np.empty((len(block), 0), np.int64)
    scores = ids if whole else ids.astype(np.float64)
    for tile in tiles:
        tile = tile.sort_by("vec_id")
        # Fetch k + 1 hits, since one of them may be a self-match.
        indices, tile_scores = _search_tile(
            queries, stack_vectors(tile["embedding"]), k + 1, whole
        )
        ids = np.hstack([ids, tile["vec_id"].to_numpy()[indices]])
        scores = np.hstack([scores, tile_scores])
        id_order = np.argsort(ids, axis=1)
        score_order = np.argsort(
            -np.take_along_axis(scores, id_order, 1), axis=1, kind="stable"
        )
        top_hits = np.take_along_axis(id_order, score_order[:, : k + 1], 1)
        ids = np.take_along_axis(ids, top_hits, 1)
        scores = np.take_along_axis(scores, top_hits, 1)

    non_self_mask = ids != query_ids[:, None]
    top_hits = build_hit_lists(
        scores[non_self_mask], ids[non_self_mask], non_self_mask.sum(axis=1)
    )
    return pa.record_batch({"query": query_ids, "best": top_hits})


def _search_tile(
    queries: np.ndarray, candidates: np.ndarray, k: int, whole: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` candidates."""
    dim = min(queries.shape[1], candidates.shape[1])
    score_dtype = np.int64 if whole else np.float64
    # Prefer float64, which multiplies fastest and is exact for integers below 2**53.
    if whole and product_bound(queries, candidates) >= 2**53:
        queries, candidates = to_integer_operands(queries, candidates)
        score_dtype = queries.dtype
    else:
        queries, candidates = (
            matrix[:, :dim].astype(np.float64) for matrix in (queries, candidates)
        )

    shape = len(queries), min(k, len(candidates))
    indices = np.zeros(shape, np.int64)
    scores = np.zeros(shape, score_dtype)
    batch_size = max(SCORES_PER_BATCH // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        row_slice = slice(start, start + batch_size)
        products = queries[row_slice] @ candidates.T
        if not whole:
            products[np.isnan(products)] = -np.inf
        indices[row_slice] = _top_k_indices(products, shape[1])
        scores[row_slice] = np.take_along_axis(products, indices[row_slice], axis=1)
    return indices, scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k]
    row_idx, col_idx = np.nonzero(scores >= threshold[:, None])
    order = np.argsort(
        2 * row_idx + (scores[row_idx, col_idx] == threshold[row_idx]), kind="stable"
    )
    return col_idx[
        order[np.searchsorted(row_idx, np.arange(len(scores)))[:, None] + np.arange(k)]
    ]
