"""Compute the result for each distinct input once and cache it in a stored table."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.operators.joins import get_broadcastable_keys
from tallyloom.operators.ordering import add_row_numbers
from tallyloom.session import materialize
from tallyloom.sources.store import Buckets, StoredTable

DEFAULT_RETRIES = 2
HASH_LANES = 4

# Hash timestamps at microsecond precision; the default JSON format truncates to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Takes the number of missing rows and returns one predicate per separately committed partition.
Partitioner = Callable[[int], Sequence[Column]]

log = logging.getLogger(__name__)


def fingerprint(*parts: Column | str) -> Column:
    """Hash a row's inputs, distinguishing nulls, empty strings and field boundaries."""
    return sha2(to_json(struct(*parts), LOSSLESS_JSON_OPTIONS), 256)


def fingerprint_lists(
    blocked_df: DataFrame, group_cols: Sequence[str], position_col: str, digest_col: str
) -> DataFrame:
    """Return the ``size`` and ``fingerprint`` of each group's ordered list of digests.

    Only the order of the positions matters, not their values. Each element is hashed with its rank
    and the hashes are combined with XOR, which is order-independent, so the list is never
    materialized. This protects against accidental collisions, but not adversarial ones.
    """
    ranked_df = add_row_numbers(blocked_df, group_cols, [position_col], "_rank")
    lanes = [
        bit_xor(xxhash64(lit(lane), "_rank", digest_col)) for lane in range(HASH_LANES)
    ]
    return ranked_df.groupBy(*group_cols).agg(
        count("*").alias("size"),
        sha2(concat_ws(",", count("*"), *lanes), 256).alias("fingerprint"),
    )


def read_matching_rows(
    table: StoredTable,
    input_df: DataFrame,
    keys: Sequence[str],
    before: int | None = None,
) -> DataFrame:
    """Read the rows of a stored table whose ``keys`` occur in ``input_df``.

    A run usually needs only a small fraction of a table that has grown over many runs. If the key
    set is small enough to broadcast, the table is not shuffled and only matching buckets are read.
    """
    if not table.commits:
        return table.read()
    keys_df = materialize(input_df.select(*keys).distinct())
    broadcast_keys = get_broadcastable_keys(keys_df, keys)
    return table.read(
        before, only=keys_df if broadcast_keys is None else broadcast_keys
    )


def make_partitioner(partition_col: str, rows: int, most: int) -> Partitioner:
    """Build a hash partitioner targeting ``rows`` rows per partition, up to ``most`` partitions."""

    def build_predicates(missing_count: int) -> list[Column]:
        num_partitions = min(-(-missing_count // rows), most)
        partition_id = (
            pmod(xxhash64(partition_col), lit(num_partitions))
            if num_partitions > 1
            else lit(0)
        )
        return [partition_id == i for i in range(num_partitions)]

    return build_predicates


def compute_missing_results(
    input_df: DataFrame,
    table: StoredTable,
    compute: Callable[[DataFrame], DataFrame],
    key: str = "fingerprint",
    retries: int = DEFAULT_RETRIES,
    parts: Partitioner | None = None,
) -> DataFrame:
    """Compute and append the results missing from ``table`` for ``input_df`` (one row per ``key``).

    ``compute`` maps the uncached rows of ``input_df`` to result rows. It omits failed inputs so
    that they are retried on the next run. Results are bucketed by ``key``.

    With ``parts``, partitions are committed sequentially, so a crash loses only the one in
    progress; results must retain the partitioning column. A partition that fails as a whole is
    retried up to ``retries`` times, and a failed attempt commits nothing.

    Returns the results for ``input_df``, with ``fresh`` marking those added by this call.
    """
    cached_df = read_matching_rows(table, input_df, [key]).withColumn(
        "fresh", lit(False)
    )
    if table.commits:
        input_df = input_df.join(cached_df.select(key).distinct(), key, "left_anti")
    input_df = materialize(input_df)
    missing_count = input_df.count()
    predicates = (parts or make_partitioner(key, rows=1, most=1))(missing_count)

    def commit_partition(predicate: Column) -> DataFrame:
        buckets = Buckets.for_keys(key, missing_count // len(predicates))
        # Reapply the predicate to the result to push it down to the tables that ``compute`` joins.
        return table.append(
            compute(input_df.where(predicate)).where(predicate), buckets=buckets
        )

    result_dfs = [cached_df]
    for predicate in predicates:
        appended_df = _with_retries(partial(commit_partition, predicate), retries)
        result_dfs.append(appended_df.withColumn("fresh", lit(True)))
    return reduce(DataFrame.unionByName, result_dfs)


def _with_retries(operation: Callable[[], DataFrame], retries: int) -> DataFrame:
    for attempt in range(1, retries + 1):
        try:
            return operation()
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError) as error:
            log.warning("attempt %d failed and will be repeated: %s", attempt, error)
    return operation()
