"""Jobs that populate a result cache and report cache hits and misses."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    length,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tallyloom.functions.text import word_count
from tallyloom.operators.cached_step import apply_cached, run_chain
from tallyloom.operators.chunks import LINE_KEY, chunk_pages, build_uppercase_pages
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.reuse import compute_missing_results
from tallyloom.operators.row_step import RowStep
from tallyloom.operators.text_store import (
    TextStore,
    fingerprint_batches,
    fingerprint_chunks,
)
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table, filter_by_submission_date

WORD_COUNTS_SCHEMA = "fingerprint string, computed_by bigint, words bigint"
ORIGINS_SCHEMA = """fingerprint string, input_fingerprint string, submitted_at timestamp_ntz,
    chunk_id bigint, new_input boolean"""


def chunk_result_cache(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the words in each chunk, caching results by line content and code version.

    A chunk's outcome is 'computed' if this run counted it, 'reused' on a cache hit, and
    'failed' if it has no lines. Writes ``word_counts``; failures are never cached.
    """
    lines = read_table(spark, data_dir, "chunk_lines")
    chunks = fingerprint_chunks(read_table(spark, data_dir, "chunks"), lines)
    chunks = chunks.withColumn("fingerprint", when(col("size") > 0, col("fingerprint")))

    def count_words(misses: DataFrame) -> DataFrame:
        return (
            chunk_pages(misses, lines)
            .groupBy("fingerprint", col("chunk_id").alias("computed_by"))
            .agg(F.sum(word_count(array_join("lines", "\n"))).alias("words"))
        )

    deduped = (
        chunks.groupBy("fingerprint").agg(F.min("chunk_id").alias("chunk_id")).dropna()
    )
    cache_table = Workspace(spark, store_dir).table("word_counts", WORD_COUNTS_SCHEMA)
    word_counts = compute_missing_results(deduped, cache_table, count_words)
    outcome = (
        when(col("fingerprint").isNull(), "failed")
        .when(col("fresh") & (col("computed_by") == col("chunk_id")), "computed")
        .otherwise("reused")
    )
    return salted_lookup(chunks, word_counts, ["fingerprint"], "chunk_id").select(
        "chunk_id", outcome.alias("outcome"), "computed_by", "words", "fingerprint"
    )


def batch_summary_cache(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge, summarize and archive only the batches whose input fingerprint is not yet cached.

    Writes ``archives`` and ``summaries``, with one entry per distinct input, and
    ``batch_archives``, which maps each batch to the archive containing its text.
    """
    store = Workspace(spark, store_dir)
    lines = read_table(spark, data_dir, "chunk_lines")
    chunks = fingerprint_chunks(read_table(spark, data_dir, "chunks"), lines)
    summaries = TextStore(store).summarize_batches(
        fingerprint_batches(chunks),
        chunks.select("batch_id", "chunk_id"),
        lambda misses: build_uppercase_pages(misses, lines),
    )
    columns = ["batch_id", "computed_by", "reused", "chunks", "lines", "words"]
    batch_archives = store.table("batch_archives", keys=["batch_id"])
    return batch_archives.upsert(summaries.select(*columns, "archive")).select(*columns)


def daily_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Merge new chunk results for a date range into the cache, and count daily hits and misses.

    A miss is attributed to new code if the same lines were cached under another code version, and
    otherwise to new input. Writes ``chunk_pages``, shared with the hardened text job, and
    ``chunk_origins``, which records each result's source chunk. Counts derive from the origins,
    so daily incremental runs, a single backfill and reruns all produce the same counts.
    """
    store = Workspace(spark, store_dir)
    lines = read_table(spark, data_dir, "chunk_lines")
    in_range = filter_by_submission_date(
        read_table(spark, data_dir, "chunks"), first_day, last_day
    )
    if first_day or last_day:
        lines = materialize(
            salted_lookup(lines, in_range, ["chunk_id"], "line_no", "left_semi")
        )
    chunks = fingerprint_chunks(in_range, lines)

    sort_key = struct("submitted_at", "chunk_id")
    deduped = materialize(
        chunks.where(col("size") > 0)
        .groupBy("fingerprint", "input_fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .select("fingerprint", "input_fingerprint", "first.*")
    )
    TextStore(store).process_chunks(
        deduped.select("fingerprint", "chunk_id"),
        lambda misses: build_uppercase_pages(misses, lines),
    )
    origins = store.table("chunk_origins", ORIGINS_SCHEMA)
    compute_missing_results(
        deduped, origins, lambda misses: _mark_new_inputs(misses, origins.read())
    )
    return _count_by_day(chunks, origins.read())


def uppercase_line(line: str) -> str:
    """Uppercase a line, raising ``ValueError`` if it is empty."""
    if not line:
        raise ValueError("empty line")
    return line.upper()


UPPERCASE = RowStep(uppercase_line, "string", timeout=300)


def cached_function_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    step: RowStep = UPPERCASE,
    early_until: date | None = date(2025, 3, 16),
) -> DataFrame:
    """Warm the cache with chunks submitted up to ``early_until``, then run ``step`` on all lines.

    Returns the results of the second run, where a line is a 'hit' if the warm-up run cached a
    result for the same text and code version.
    """
    store = Workspace(spark, store_dir)
    chunks = read_table(spark, data_dir, "chunks")
    deduped_lines = (
        read_table(spark, data_dir, "chunk_lines").select(*LINE_KEY, "line").distinct()
    )
    lines = materialize(
        salted_lookup(deduped_lines, chunks, ["chunk_id"], "line_no", "inner")
    )

    def run_step(df: DataFrame) -> DataFrame:
        return apply_cached(
            df, step, ["line"], store, F.hash(*LINE_KEY), col("code_version")
        )

    run_step(filter_by_submission_date(lines, None, early_until))
    return run_step(lines).select(*LINE_KEY, "outcome", "result", "error", "attempts")


def edited_code_rerun_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a two-step chain on all lines four times, editing it between runs, and log each step.

    The second run changes the code of 'prepare', the third also changes the separator in the
    closure of 'measure', and the fourth reverts both. No explicit version is passed: cache
    invalidation is based on the functions themselves. Null lines fail in 'prepare'. Writes the
    same tables as ``run_chain``.
    """
    store = Workspace(spark, store_dir)
    raw_lines = read_table(spark, data_dir, "chunk_lines").select(*LINE_KEY, "line")
    lines = materialize(raw_lines.distinct())
    total_exprs = {"prepare": length("result"), "measure": col("result")}

    def run_variant(trim: bool, separator: str) -> DataFrame:
        chain = {
            "prepare": RowStep(_make_prepare_fn(trim), "string"),
            "measure": RowStep(_make_measure_fn(separator), "bigint"),
        }
        return run_chain(lines, LINE_KEY, "line", chain, store, total_exprs)

    logs = (
        run_variant(False, " "),
        run_variant(True, " "),
        run_variant(True, "\t"),
        run_variant(False, " "),
    )
    counts = (
        col("counts")[name].alias(name) for name in ("reused", "computed", "total")
    )
    run_no = (col("execution") + 1).alias("execution")
    return reduce(DataFrame.union, logs).select(
        run_no, "step_name", "items", "failures", *counts
    )


def _make_prepare_fn(trim: bool) -> Callable[[str], str]:
    """Return one of two implementations that share the function name ``prepare``."""
    if trim:

        def prepare(line: str) -> str:
            return line.upper().strip(" ")

    else:

        def prepare(line: str) -> str:
            return line.upper()

    return prepare


def _make_measure_fn(separator: str) -> Callable[[str], int]:
    def measure(line: str) -> int:
        return 1 + line.count(separator)

    return measure


def _mark_new_inputs(misses: DataFrame, origins: DataFrame) -> DataFrame:
    """Set ``new_input`` on the first cache miss for each input that has no cached result."""
    known_inputs = origins.select(
        "input_fingerprint", lit(True).alias("known")
    ).distinct()
    # An input has at most one cache miss per code version.
    input_window = Window.partitionBy("input_fingerprint").orderBy(
        "submitted_at", "chunk_id"
    )
    is_new = col("known").isNull() & (row_number().over(input_window) == 1)
    flagged = misses.join(known_inputs, "input_fingerprint", "left").withColumn(
        "new_input", is_new
    )
    return flagged.drop("known")


def _count_by_day(chunks: DataFrame, origins: DataFrame) -> DataFrame:
    run_date = to_date("submitted_at").alias("run_date")
    flagged = chunks.join(origins, ["fingerprint", "submitted_at", "chunk_id"], "left")
    daily_counts = flagged.groupBy(run_date).agg(
        (count_if(col("size") > 0) - count("new_input")).alias("hits"),
        count_if(~col("new_input")).alias("code_misses"),
        count_if("new_input").alias("input_misses"),
        count_if(col("size") == 0).alias("failed"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = zeroifnull(F.sum("count").over(Window.orderBy("run_date")))
    return (
        daily_counts.join(origins.groupBy(run_date).count(), "run_date", "full")
        .select(*daily_counts.columns, running_total.alias("stored_results"))
        .where(col("hits").isNotNull())
    )
