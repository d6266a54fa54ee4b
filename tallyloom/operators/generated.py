"""Generate chunks of numbered lines from run parameters instead of reading them from a table.

Each run is one batch. Its chunks are (batch_id, chunk_id, size) rows, where ``chunk_id`` is the
index within the run and ``size`` is the requested line count. A size below 1 gives an empty chunk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, transform

from tallyloom.functions.text import render_template
from tallyloom.operators.pages import explode_positions, explode_pages

# Template for generated lines, and default sizes for runs that do not specify them.
LINE_TEMPLATE = "chunk {chunk_id}, line {line_no}: hello from worker ✨"
DEFAULT_CHUNKS = 4
CHUNK_LINES = 10
DEFAULT_HEAVY_LINES = 1000

CHUNK_KEY = ["batch_id", "chunk_id"]


def runs_to_batches(runs: DataFrame) -> DataFrame:
    """Convert runs to batches, filling null sizes with defaults."""
    defaults = {"num_chunks": DEFAULT_CHUNKS, "heavy_lines": DEFAULT_HEAVY_LINES}
    batches = runs.select(col("run_id").alias("batch_id"), "code_version", *defaults)
    return batches.fillna(defaults)


def plan_chunks(batches: DataFrame, last_chunk_lines: Column) -> DataFrame:
    """Return ``num_chunks`` regular chunks per batch, plus a final chunk of the given size."""
    regular_chunks = explode_positions(
        batches, ["batch_id"], col("num_chunks"), "chunk_id"
    )
    last_chunks = batches.withColumns(
        {"chunk_id": col("num_chunks"), "size": last_chunk_lines}
    )
    return regular_chunks.withColumn("size", lit(CHUNK_LINES)).unionByName(last_chunks)


def generate_lines(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per line, with ``line_no`` and the uppercased ``line``."""
    line_positions = explode_positions(chunks, CHUNK_KEY, col("size"), "line_no")
    return line_positions.withColumn("line", _format_line(col("line_no")))


def generate_pages(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per page, with ``page_no`` and its uppercased ``lines``."""
    pages = explode_pages(chunks, CHUNK_KEY, col("size"))
    return pages.withColumn("lines", transform("positions", _format_line)).drop(
        "positions"
    )


def _format_line(line_no: Column) -> Column:
    # Only numbers are substituted, so uppercase the template once instead of every line.
    return render_template(
        LINE_TEMPLATE.upper(), CHUNK_ID=col("chunk_id"), LINE_NO=line_no
    )
