"""Apply user-defined functions with result caching, retries and a timeout.

Each step shuffles its inputs once, by cache bucket. This co-locates duplicate inputs with their
cached result, so new results are computed and written without another shuffle. In a chain, row keys
are carried with their inputs to avoid joining the results back.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from math import ceil
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyloom.operators.code_fingerprint import code_fingerprint
from tallyloom.operators.durable import DurableSteps
from tallyloom.operators.joins import (
    ENTRY_BYTES,
    MAX_BROADCAST_KEY_BYTES,
    ROWS_PER_SALT,
    lookup,
    salted_lookup,
)
from tallyloom.operators.reuse import fingerprint, make_partitioner, read_matching_rows
from tallyloom.operators.row_step import NULL_INPUT, RowStep, apply_step
from tallyloom.session import materialize, task_count
from tallyloom.sources.store import (
    MAX_BUCKETS,
    MAX_PENDING_WRITES,
    Buckets,
    StoredTable,
    Workspace,
)

# Cap the number of parts, or a step would trigger compaction and rewrite its own output.
INPUT_PARTS = make_partitioner("_bucket", rows=1_000_000, most=MAX_PENDING_WRITES)
INPUTS_PER_TASK = 250_000

# Maximum number of input fingerprints that can be broadcast to filter the cached results.
FEW_INPUTS = MAX_BROADCAST_KEY_BYTES // (64 + ENTRY_BYTES)

# Number of hash slots in the row count histogram used to detect skewed inputs.
NUM_HASH_SLOTS = 1 << 14

# Tasks are sized by row count, which assumes inputs are no larger than about the per-row overhead.
SHORT_INPUT_BYTES = 256

# Results are read as whole files, never by Parquet page, and large pages compress much better.
RESULT_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "20000"}


class _InputStats(NamedTuple):
    """Row counts per hash slot and the approximate distinct count of non-null inputs."""

    sizes: dict[int, int]
    distinct: int

    @property
    def frequent(self) -> list[int]:
        """The skewed hash slots, which have too many rows for a single task."""
        threshold = ROWS_PER_SALT + 2 * sum(self.sizes.values()) / NUM_HASH_SLOTS
        return [slot for slot, size in self.sizes.items() if size > threshold]

    @property
    def rare_rows(self) -> int:
        """The number of rows in non-skewed slots."""
        return sum(self.sizes.values()) - sum(
            self.sizes[slot] for slot in self.frequent
        )


def apply_cached(
    rows: DataFrame,
    step: RowStep,
    input_cols: Sequence[str],
    store: Workspace,
    spread_by: Column | str,
    version: Column | None = None,
) -> DataFrame:
    """Apply ``step`` to ``input_cols``, adding ``result``, ``error``, ``outcome`` and ``attempts``.

    Each distinct input is computed once. Results are cached in ``results/HASH``, keyed by the
    function's ``code_fingerprint`` and result type, so editing the function starts a new cache and
    reverting the edit reuses the old one. Use ``version`` to track dependencies outside the code,
    such as a file it reads.

    Failures are never cached. The outcome is 'skipped' for a null input, 'failed', 'hit' if the
    result was already cached, or 'miss'. ``attempts`` counts only attempts made by this call.
    ``spread_by`` salts the join and must vary among rows that share an input.
    """
    keyed = _keyed(rows, input_cols, version)
    stats = _compute_input_stats(keyed, input_cols)
    requests, copies = _partially_deduplicate_inputs(keyed, input_cols, stats)
    is_low_frequency = _is_low_frequency(stats, input_cols)
    # Only skewed inputs need a salted join. Each has one row here; flag it to identify its outcome.
    requests = requests.withColumn("_row", when(~is_low_frequency, True))
    outcomes, _ = _lookup_or_compute(
        requests, stats.distinct, step, input_cols, store, copies=copies
    )
    skewed_or_null = _join_outcomes(
        keyed.where(~is_low_frequency), outcomes.where(F.size("_rows") > 0), spread_by
    )
    return _join_outcomes(keyed.where(is_low_frequency), outcomes).union(skewed_or_null)


def run_chain(
    rows: DataFrame,
    key: Sequence[str],
    source_col: str,
    chain: Mapping[str, RowStep],
    store: Workspace,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply named steps to ``source_col`` in sequence, caching each by its code fingerprint.

    Editing a step recomputes it; downstream steps recompute only the inputs that changed. Failed
    rows are excluded from later steps. Each call is a new execution and writes (key, result, error,
    outcome, attempts) to ``steps/NAME`` for every step.

    Returns the execution's step log. Its ``counts`` hold the number of distinct inputs ``reused``
    and ``computed``, and ``total``, the sum of the step's ``totals`` expression over ``result``.
    """
    steps = DurableSteps(store, write_options=RESULT_WRITE_OPTIONS)
    rows = rows.select(*key, col(source_col).alias("result"))
    for name, step in chain.items():
        keyed = _keyed(
            rows.select(*key, col("result").alias("_value")), ["_value"], None
        )
        stats = _compute_input_stats(keyed, ["_value"])
        is_low_frequency = _is_low_frequency(stats, ["_value"])
        low_frequency_rows = (
            keyed.where(is_low_frequency).withColumn("_row", struct(*key)).drop(*key)
        )
        skewed_or_null = materialize(keyed.where(~is_low_frequency))
        requests = low_frequency_rows.unionByName(
            _distinct_inputs(skewed_or_null, ["_value"])
        )
        with ExitStack() as scope:
            persist = partial(_persist_in_scope, scope)
            outcomes, cache_counts = _lookup_or_compute(
                requests, stats.distinct, step, ["_value"], store, persist
            )
            counts = {
                "reused": lit(cache_counts["hit"]),
                "computed": lit(cache_counts["miss"]),
            }
            if name in (totals or {}):
                counts["total"] = F.sum(totals[name])
            build_output = partial(
                _attach_outcomes, skewed_or_null.drop("_value"), outcomes, key
            )
            step_output = steps.run(
                name, build_output, failures=count("error"), **counts
            )
        rows = step_output.where("error IS NULL")
    return steps.log()


def _keyed(
    rows: DataFrame, input_cols: Sequence[str], version: Column | None
) -> DataFrame:
    """Add ``_version`` as a string and the input fingerprint ``_input``, used as the cache key."""
    versioned = rows.withColumn("_version", lit(version).cast("string"))
    return versioned.withColumn("_input", _fingerprint_inputs(rows, input_cols))


def _fingerprint_inputs(rows: DataFrame, input_cols: Sequence[str]) -> Column:
    """Fingerprint the version and each input's position, value and type, ignoring column names."""
    types = lit([rows.schema[name].dataType.simpleString() for name in input_cols])
    parts = [col("_version"), types, *map(col, input_cols)]
    return fingerprint(*(part.alias(str(i)) for i, part in enumerate(parts)))


def _partition_hash(*names: str) -> Column:
    """Cheaply hash columns of any type. Collisions are safe: it only sizes and partitions work."""
    return xxhash64(*(col(name).cast("string") for name in names))


def _has_no_nulls(input_cols: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, input_cols))


def _compute_input_stats(keyed: DataFrame, input_cols: Sequence[str]) -> _InputStats:
    """Count non-null inputs per hash slot and estimate their cardinality in a single pass."""
    hashes = keyed.where(_has_no_nulls(input_cols)).select(
        _partition_hash("_version", *input_cols).alias("_hash")
    )
    observation = Observation()
    hashes = hashes.observe(
        observation, approx_count_distinct("_hash").alias("distinct")
    )
    sizes = dict(hashes.groupBy(pmod("_hash", lit(NUM_HASH_SLOTS))).count().collect())
    # Spark prunes an empty stage from the plan, along with its observation.
    return _InputStats(sizes, observation.get["distinct"] if sizes else 0)


def _is_low_frequency(stats: _InputStats, input_cols: Sequence[str]) -> Column:
    """Return a predicate for non-null inputs with few enough rows for a single task."""
    slot = pmod(_partition_hash("_version", *input_cols), lit(NUM_HASH_SLOTS))
    return _has_no_nulls(input_cols) & ~slot.isin(stats.frequent)


def _distinct_inputs(keyed: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return the deduplicated non-null inputs, with ``_row`` set to null."""
    non_null = keyed.where(_has_no_nulls(input_cols))
    distinct = non_null.select(
        "_input", "_version", *dict.fromkeys(input_cols)
    ).dropDuplicates(["_input"])
    return distinct.withColumn("_row", lit(None))


def _partially_deduplicate_inputs(
    keyed: DataFrame, input_cols: Sequence[str], stats: _InputStats
) -> tuple[DataFrame, float]:
    """Return the non-null inputs to look up and the estimated rows remaining per distinct input.

    The lookup deduplicates anyway, so only skewed or large inputs get an extra shuffle to
    deduplicate them first. All inputs get it if most rows are duplicates, or if the lookup has
    reached its maximum task count.
    """
    if stats.rare_rows >= min(2 * stats.distinct, MAX_BUCKETS * INPUTS_PER_TASK):
        return _distinct_inputs(keyed, input_cols), 1
    input_bytes = sum(octet_length(col(name).cast("string")) for name in input_cols)
    skip_dedup = _is_low_frequency(stats, input_cols) & (
        input_bytes <= SHORT_INPUT_BYTES
    )
    deduplicated = _distinct_inputs(keyed.where(~skip_dedup), input_cols)
    passthrough = (
        keyed.where(skip_dedup)
        .withColumn("_row", lit(None))
        .select(deduplicated.columns)
    )
    return passthrough.union(deduplicated), max(stats.rare_rows / stats.distinct, 1)


def _persist_in_scope(scope: ExitStack, rows: DataFrame) -> DataFrame:
    scope.callback(rows.unpersist)
    return rows.persist()


def _persist_with_binary_fingerprints(
    persist: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> DataFrame:
    """Persist rows with binary fingerprints, which are half the size of hex strings."""
    persisted = persist(rows.withColumn("_input", unhex("_input")))
    return persisted.withColumn("_input", lower(F.hex("_input")))


def _lookup_or_compute(
    requests: DataFrame,
    num_distinct: int,
    step: RowStep,
    input_cols: Sequence[str],
    store: Workspace,
    persist: Callable[[DataFrame], DataFrame] = materialize,
    copies: float = 1,
) -> tuple[DataFrame, Counter]:
    """Look up or compute each distinct input, collecting its ``_row`` values into ``_rows``.

    Also returns the cache 'hit' and 'miss' counts. Tasks are sized for about ``num_distinct``
    inputs with ``copies`` rows each in ``requests``. ``persist`` is applied to the lookup results,
    which are read several times and are safe to recompute.
    """
    code_hash = code_fingerprint(step.function, step.value_type.json())
    schema = StructType().add("_input", "string").add("result", step.value_type)
    path = f"{store.path}/results/{code_hash}"
    schema = schema.add("attempts", "long")
    table = StoredTable(store.spark, path, schema, write_options=RESULT_WRITE_OPTIONS)

    arg_cols = [f"_{i}" for i in range(len(input_cols))]
    renamed = (
        col(input_col).alias(arg_col)
        for input_col, arg_col in zip(input_cols, arg_cols)
    )
    requests = requests.select("_input", "_version", "_row", *renamed)
    buckets = Buckets.for_keys("_input", num_distinct)
    cached = (
        read_matching_rows(table, requests, ["_input"])
        if num_distinct <= FEW_INPUTS
        else table.read()
    )
    num_tasks = ceil(
        copies * max(task_count(store.spark), num_distinct // INPUTS_PER_TASK)
    )
    num_tasks = min(num_tasks, buckets.folders)
    buckets = _align_buckets(buckets, num_tasks)
    lookups = _persist_with_binary_fingerprints(
        persist, _lookup_cached_results(requests, arg_cols, cached, buckets, num_tasks)
    )
    num_hits, num_misses = lookups.agg(count_if("_hit"), count_if(~col("_hit"))).first()

    hit_defaults = {"error": lit(None).cast("string"), "attempts": lit(0).cast("long")}
    hits = lookups.where("_hit") if num_hits else lookups.limit(0)
    outcomes = hits.select("_input", "_rows", "result").withColumns(hit_defaults)
    outcomes = outcomes.withColumn("outcome", lit("hit"))
    misses = lookups.where("NOT _hit")
    cache_counts = Counter(hit=num_hits)
    succeeded = col("error").isNull()
    # Use fewer buckets when there are few new results, to avoid writing one small file per result.
    part_filters = INPUT_PARTS(num_misses)
    mostly_misses = 2 * num_misses > num_distinct
    for part_filter in part_filters:
        computed = apply_step(misses.where(part_filter), step, arg_cols, "result")
        observation = Observation()
        computed = computed.select("_input", "_rows", "result", "error", "attempts")
        computed = _persist_with_binary_fingerprints(
            materialize,
            computed.observe(observation, count_if(succeeded).alias("miss")),
        )
        cache_counts.update(observation.get)
        write_buckets = (
            buckets
            if mostly_misses
            else Buckets.for_keys("_input", num_misses // len(part_filters))
        )
        write_buckets, is_prepartitioned = (
            _align_buckets(write_buckets, num_tasks),
            write_buckets.folders >= num_tasks,
        )
        table.append(
            computed.where(succeeded).select(schema.names),
            buckets=write_buckets,
            dealt=is_prepartitioned,
        )
        outcome = when(succeeded, "miss").otherwise("failed")
        outcomes = outcomes.unionByName(computed.withColumn("outcome", outcome))
    return (
        outcomes.select("_input", "_rows", "result", "attempts", "outcome", "error"),
        cache_counts,
    )


def _align_buckets(buckets: Buckets, num_tasks: int) -> Buckets:
    """Round the bucket count down to a multiple of ``num_tasks``, unless it is below that.

    A key maps to the same task for every such multiple, so rebucketing needs no shuffle.
    """
    return Buckets(
        buckets.key, buckets.folders // num_tasks * num_tasks or buckets.folders
    )


def _lookup_cached_results(
    requests: DataFrame,
    input_cols: Sequence[str],
    cached: DataFrame,
    buckets: Buckets,
    num_tasks: int,
) -> DataFrame:
    """Return one row per requested input, partitioned by bucket, with ``result`` on a cache hit."""
    task_id = (buckets.number % num_tasks).cast("int").alias("_task")
    is_requested = isnotnull(input_cols[0])
    # Fingerprints do not compress, so shuffle them as binary or recompute them from the input.
    cache_entries = cached.select(task_id, unhex("_input").alias("_stored"), "result")
    cache_key = coalesce(
        lower(F.hex("_stored")), _fingerprint_inputs(requests, input_cols)
    ).alias("_input")
    return (
        requests.select(task_id, "_version", "_row", *input_cols)
        .unionByName(cache_entries, allowMissingColumns=True)
        .repartitionById(num_tasks, "_task")
        .groupBy(cache_key, "_task")
        .agg(
            (count("_stored") > 0).alias("_hit"),
            collect_list("_row").alias("_rows"),
            *(any_value(name, True).alias(name) for name in ("result", *input_cols)),
        )
        .where(is_requested)
        .withColumns({name: when(~col("_hit"), col(name)) for name in input_cols})
        .withColumn("_bucket", buckets.number)
        .drop("_task")
    )


def _attach_outcomes(
    others: DataFrame, outcomes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return per-row outcomes by exploding the keys in ``_rows`` and joining ``others``."""
    joined = _join_outcomes(others, outcomes.where(F.size("_rows") == 0), F.hash(*key))
    return joined.union(outcomes.select("*", inline("_rows")).select(joined.columns))


def _join_outcomes(
    keyed: DataFrame, outcomes: DataFrame, spread_by: Column | str | None = None
) -> DataFrame:
    """Join rows to their outcomes. Pass ``spread_by`` to salt the join if inputs may be skewed."""
    # Fingerprints do not compress, so join on the binary form, which is half the size.
    binary_key = unhex("_input")
    outcomes = outcomes.drop("_rows").withColumn("_input", binary_key)
    rows = keyed.withColumn("_input", binary_key)
    join = lookup
    if spread_by is not None:
        rows = rows.withColumn("_spread", F.hash(spread_by))
        join = partial(salted_lookup, spread_by="_spread")
    rows = rows.drop("_version", *outcomes.drop("_input").columns)
    error = when(col("outcome").isNull(), NULL_INPUT).otherwise(col("error"))
    return (
        join(rows, outcomes, ["_input"])
        .withColumn("error", error)
        .fillna({"outcome": "skipped", "attempts": 0})
        .drop("_input", "_spread")
    )
