"""End-to-end text jobs: uppercase chunks, count their words, merge, summarize and archive.

Each job has a core and a hardened variant, and runs on either stored or generated chunks.

Core jobs write ``archive`` and ``chunk_words``, flagging chunks with no lines with the error
'empty chunk'. Hardened jobs instead cache processed chunks, archives and summaries in the store
for reuse by later runs, retry failed steps, and write ``chunk_words`` and ``reports``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lit,
    when,
)

from tallyloom.functions.html import ARCHIVE_REPORT_TEMPLATE
from tallyloom.functions.text import SUMMARY_TEMPLATE, render_template
from tallyloom.operators.chunks import (
    flag_empty_chunks,
    aggregate_batch_counts,
    build_uppercase_pages,
)
from tallyloom.operators.generated import (
    CHUNK_KEY,
    DEFAULT_CHUNKS,
    DEFAULT_HEAVY_LINES,
    runs_to_batches,
    generate_lines,
    generate_pages,
    plan_chunks,
)
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.reuse import fingerprint
from tallyloom.operators.summaries import summarize
from tallyloom.operators.text_store import (
    PageSource,
    TextStore,
    fingerprint_batches,
    fingerprint_chunks,
)
from tallyloom.session import materialize
from tallyloom.sources.archive import checksum_texts, describe_chunks, write_archive
from tallyloom.sources.reports import publish_reports
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


def text_archive_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the core text job on every batch of stored chunks."""
    chunks = read_table(spark, data_dir, "chunks").select(*CHUNK_KEY)
    pages = build_uppercase_pages(chunks, read_table(spark, data_dir, "chunk_lines"))
    return summarize(
        _archive_and_count(chunks, pages, Workspace(spark, output_dir)), ["batch_id"]
    )


def text_archive_hardened_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the hardened text job on every batch of stored chunks.

    A cached chunk is reused if the same lines were already processed with the same code version.
    """
    output = Workspace(spark, output_dir)
    store = TextStore(output.store(store_dir))
    lines = read_table(spark, data_dir, "chunk_lines")
    chunks = fingerprint_chunks(read_table(spark, data_dir, "chunks"), lines)
    counts = _process_new_chunks(
        chunks,
        "chunk_id",
        [],
        lambda misses: build_uppercase_pages(misses, lines),
        store,
        output,
    )
    summaries = _summarize_and_report(
        fingerprint_batches(chunks), chunks, store, output
    )
    outcomes = _count_outcomes(counts, col("reused") & col("error").isNull())
    return summaries.select("batch_id", "note").join(outcomes, "batch_id")


def archive_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``archive``, read it back, and return the size and CRC-32 of each batch's text."""
    chunks = read_table(spark, data_dir, "chunks").select(*CHUNK_KEY)
    pages = build_uppercase_pages(chunks, read_table(spark, data_dir, "chunk_lines"))
    archive = write_archive(Workspace(spark, output_dir).table("archive"), pages)
    batches = chunks.select("batch_id").distinct()
    return batches.join(checksum_texts(archive), "batch_id", "left").fillna(0)


def generated_chunk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the numbered, uppercased lines for every run, including its heavy chunk."""
    batches = runs_to_batches(read_table(spark, data_dir, "text_runs"))
    return generate_lines(plan_chunks(batches, col("heavy_lines"))).select(
        col("batch_id").alias("run_id"),
        col("chunk_id").alias("chunk_no"),
        "line_no",
        "line",
    )


def generated_text_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the core text job on the generated chunks of every run.

    Each run also includes one empty chunk to demonstrate that failures are recorded and skipped.
    """
    return _generate(
        read_table(spark, data_dir, "text_runs"), Workspace(spark, output_dir)
    )


def generated_text_hardened_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the hardened text job on every run's generated chunks, including one heavy chunk.

    A cached chunk is reused if its chunk number, size and code version all match.
    """
    runs = read_table(spark, data_dir, "text_runs")
    return _generate_hardened(runs, Workspace(spark, output_dir), store_dir)


def generate_text(
    spark: SparkSession, num_chunks: int = DEFAULT_CHUNKS, output_dir: str | None = None
) -> DataFrame:
    """Execute a single run of ``generated_text_job``."""
    return _generate(
        _single_run(spark, num_chunks, 0, ""), Workspace(spark, output_dir)
    )


def generate_text_hardened(
    spark: SparkSession,
    num_chunks: int = DEFAULT_CHUNKS,
    heavy_lines: int = DEFAULT_HEAVY_LINES,
    code_version: str = "1",
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Execute a single run of ``generated_text_hardened_job``."""
    run = _single_run(spark, num_chunks, heavy_lines, code_version)
    return _generate_hardened(run, Workspace(spark, output_dir), store_dir)


def _single_run(
    spark: SparkSession, num_chunks: int, heavy_lines: int, code_version: str
) -> DataFrame:
    return spark.createDataFrame(
        [(0, num_chunks, heavy_lines, code_version)],
        "run_id bigint, num_chunks int, heavy_lines int, code_version string",
    )


def _generate(runs: DataFrame, output: Workspace) -> DataFrame:
    chunks = plan_chunks(runs_to_batches(runs), last_chunk_lines=lit(0))
    counts = _archive_and_count(
        chunks.select(*CHUNK_KEY), generate_pages(chunks), output
    )
    return (
        summarize(counts, ["batch_id"])
        .join(aggregate_batch_counts(counts), "batch_id")
        .select(
            col("batch_id").alias("run_id"),
            (col("chunks") - col("failed_chunks")).alias("chunks"),
            "lines",
            "words",
            "word_counts",
            "first_line",
        )
    )


def _generate_hardened(
    runs: DataFrame, output: Workspace, store_dir: str | None
) -> DataFrame:
    store = TextStore(output.store(store_dir))
    batches = runs_to_batches(runs)
    chunk_hash = fingerprint("code_version", "chunk_id", "size").alias("fingerprint")
    batch_hash = fingerprint("code_version", "num_chunks", "heavy_lines").alias(
        "archive_id"
    )
    chunks = plan_chunks(batches, col("heavy_lines")).select(
        *CHUNK_KEY, "size", chunk_hash
    )
    chunks = materialize(chunks)
    counts = _process_new_chunks(
        chunks, "batch_id", ["chunk_id", "size"], generate_pages, store, output
    )
    return (
        _summarize_and_report(
            batches.select("batch_id", batch_hash), chunks, store, output
        )
        .join(_count_outcomes(counts, col("reused")), "batch_id")
        .select(
            col("batch_id").alias("run_id"),
            "chunks",
            "failed_chunks",
            "reused_chunks",
            "lines",
            "words",
            "note",
            "first_line",
        )
    )


def _archive_and_count(
    chunks: DataFrame, pages: DataFrame, output: Workspace
) -> DataFrame:
    """Write the archive, then publish per-chunk statistics computed from the archived data."""
    archive = write_archive(output.table("archive"), pages)
    return output.publish(
        "chunk_words", flag_empty_chunks(describe_chunks(chunks, archive))
    )


def _process_new_chunks(
    chunks: DataFrame,
    order_col: str,
    input_cols: Sequence[str],
    page_source: PageSource,
    store: TextStore,
    output: Workspace,
) -> DataFrame:
    """Process one chunk per new fingerprint; return every chunk's word count and ``reused`` flag.

    Chunks are deduplicated by fingerprint, keeping the lowest ``order_col``. ``input_cols`` are the
    additional columns that ``page_source`` needs; they must be constant within a fingerprint.
    """
    deduped = chunks.groupBy("fingerprint", *input_cols).agg(
        F.min(order_col).alias(order_col), bool_or(col("size") > 0).alias("has_lines")
    )
    pages = store.process_chunks(
        deduped.where("has_lines").drop("has_lines"), page_source
    )
    word_totals = pages.groupBy("fingerprint", "fresh").agg(
        F.sum("words").alias("words")
    )
    results = deduped.join(word_totals, "fingerprint", "left").select(
        "fingerprint",
        "words",
        when(coalesce("fresh", lit(True)), col(order_col)).alias("computed_by"),
    )
    counts = salted_lookup(chunks, results, ["fingerprint"], order_col).select(
        *CHUNK_KEY, "words", (~equal_null(order_col, "computed_by")).alias("reused")
    )
    return output.publish("chunk_words", flag_empty_chunks(counts))


def _summarize_and_report(
    batches: DataFrame, chunks: DataFrame, store: TextStore, output: Workspace
) -> DataFrame:
    summaries = store.summarize_batches(batches, chunks, store.stored_pages)
    html = render_template(
        ARCHIVE_REPORT_TEMPLATE, path=render_template("{archive}#{computed_by}")
    )
    reports = summaries.withColumn(
        "note", render_template(SUMMARY_TEMPLATE)
    ).withColumn("html", html)
    columns = ["batch_id", "chunks", "lines", "words", "note", "first_line", "html"]
    return publish_reports(reports.select(*columns), "batch_id", output)


def _count_outcomes(counts: DataFrame, is_reused: Column) -> DataFrame:
    return counts.groupBy("batch_id").agg(
        count("error").alias("failed_chunks"),
        count_if(is_reused).alias("reused_chunks"),
    )
