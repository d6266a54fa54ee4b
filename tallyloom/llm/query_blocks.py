"""Top-k search over arbitrarily large query and candidate tables, without shuffling candidates.

Queries are split into blocks by byte size. Blocks are broadcast one at a time, each task searches
its own partition, and the partial results are combined with a tree merge. Only hits are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, flatten, size, sort_array, spark_partition_id

from tallyloom.llm.staging import tree_merge
from tallyloom.operators.ordering import (
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.session import materialize

# Target block size. Each query counts as its embedding plus QUERY_BYTES for its result lists.
BLOCK_BYTES = 32 * 2**20
QUERY_BYTES = 512

TILE_ROWS = 4096

# Takes a query block and one task's candidate tiles; returns each query's hits as (query, best).
SearchFunction = Callable[[pa.Table, Iterator[pa.RecordBatch]], pa.RecordBatch]


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: SearchFunction,
    schema: str,
    top_k: int,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``top_k`` hits from ``search_fn`` for each query, as ``schema`` (query, best).

    Both inputs must be materialized, and ``queries`` must have an ``embedding`` and a unique
    ``vec_id``. A block exceeds ``block_bytes`` by at most one query.
    """
    num_partitions = candidates.rdd.getNumPartitions()

    def merge_top_k(hit_lists: Column) -> Column:
        return F.slice(sort_array(flatten(hit_lists)), 1, top_k)

    def search_block(block: DataFrame) -> DataFrame:
        broadcast_block = queries.sparkSession.sparkContext.broadcast(block.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile_starts = (
                (batch, offset)
                for batch in batches
                for offset in range(0, len(batch), tile_rows)
            )
            yield search_fn(
                broadcast_block.value,
                (batch.slice(offset, tile_rows) for batch, offset in tile_starts),
            )

        partial_hits = candidates.mapInArrow(search_partition, schema)
        partial_hits = partial_hits.withColumn("part", spark_partition_id())
        merged = materialize(
            tree_merge(partial_hits, "query", "best", num_partitions, merge_top_k)
        )
        broadcast_block.destroy()
        return merged

    return reduce(
        DataFrame.union, map(search_block, _split_into_blocks(queries, block_bytes))
    )


def _split_into_blocks(queries: DataFrame, block_bytes: int) -> list[DataFrame]:
    query_size = 8 * size("embedding").cast("long") + QUERY_BYTES
    num_blocks = -(-(queries.agg(F.sum(query_size)).first()[0] or 0) // block_bytes)
    if num_blocks <= 1:
        return [queries]
    with_offsets = add_exclusive_prefix_sums(
        assign_blocks_by_range(queries, [], ["vec_id"]),
        [],
        ["vec_id"],
        {"before": query_size},
    )
    with_offsets, block_id = materialize(with_offsets), expr(
        f"before div {block_bytes}"
    )
    return [with_offsets.where(block_id == i).drop("before") for i in range(num_blocks)]
