"""Micro-batch processing with exactly-once output.

A handler receives each micro-batch with its batch number. It must tag its writes with that number
and read its own tables as they were ``before`` that batch. When Spark replays a micro-batch after a
restart, the handler then skips committed writes and recomputes the rest with the same results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, to_date

from tallyloom.operators.joins import get_broadcastable_keys
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.session import materialize
from tallyloom.sources.store import Buckets, StoredTable, Workspace

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

BatchHandler = Callable[[DataFrame, int], None]


def process_available(
    stream: DataFrame, output: Workspace, handle: BatchHandler, mode: str = "append"
) -> None:
    """Process all available data in ``stream`` with ``handle``, checkpointing under ``output``."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{output.path}/checkpoint"
    ).start().awaitTermination()


def append_new_rows(
    table: StoredTable, df: DataFrame, batch_number: int, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``df`` against earlier micro-batches, then append and return the new rows.

    ``df`` must already be distinct, and ``table`` must be partitioned by day. Checking against the
    table itself avoids unbounded streaming state. A duplicate has the same event time as its
    original, however late it arrives, so only the days present in the micro-batch are read. If the
    batch's keys are small enough to broadcast, no shuffle is needed.
    """
    if batch_number > 0:
        df = materialize(df)
        days = df.agg(collect_set(to_date(table.by_day_of))).first()[0]
        existing_keys = table.read_days(days, before=batch_number).select(*keys)
        broadcast_keys = get_broadcastable_keys(df, keys)
        if broadcast_keys is not None:
            # Safe to broadcast: table keys are unique, so at most one row matches each batch key.
            existing_keys = broadcast(
                existing_keys.join(broadcast_keys, list(keys), "left_semi")
            )
        df = df.join(existing_keys, list(keys), "left_anti")
    return table.append(df, batch_number)


def merge_into(
    table: StoredTable,
    updates: DataFrame,
    batch_number: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    affected_keys: DataFrame | None = None,
) -> None:
    """Merge a micro-batch's ``updates`` into a keyed table, upserting only the affected keys.

    ``merge_fn`` reduces rows with the table's schema to one per key. If ``updates`` is expensive to
    compute, pass already persisted rows with the same keys as ``affected_keys``.
    """
    affected_keys = updates if affected_keys is None else affected_keys
    buckets = Buckets.for_rows(affected_keys, table.keys[0])
    existing_rows = read_matching_rows(
        table, affected_keys, table.keys, before=batch_number
    )
    table.upsert(merge_fn(updates.unionByName(existing_rows)), batch_number, buckets)
