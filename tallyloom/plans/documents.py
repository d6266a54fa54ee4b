"""Text processing jobs for a document corpus, treating each document as one chunk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split, upper

from tallyloom.functions.text import (
    SUMMARY_TEMPLATE,
    byte_count,
    render_template,
    first_line,
    line_count,
    word_count,
)
from tallyloom.operators.summaries import summarize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_export import checksum_export, export_text


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document on line feeds into numbered, uppercased lines with word counts."""
    exploded_lines = posexplode(split("text", "\n", -1)).alias("line_no", "line")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", exploded_lines)
        .select(
            "doc_id",
            col("line_no").cast("long"),
            upper("line").alias("line"),
            word_count("line").alias("words"),
        )
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the corpus as one merged, uppercased text in a single scan."""
    chunks = read_table(spark, data_dir, "documents").select(
        col("doc_id").alias("chunk_id"),
        line_count("text").alias("text_lines"),
        word_count("text").alias("words"),
        byte_count("text").alias("byte_count"),
        first_line("text").alias("first_line"),
    )
    return summarize(chunks, []).select(
        "chunks",
        "lines",
        "words",
        render_template(SUMMARY_TEMPLATE).alias("note"),
        upper("first_line").alias("first_line"),
    )


def corpus_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the uppercased corpus as ordered plain text files and compute their checksum.

    Writes ``corpus_text``. Returns one summary row, computed by reading the files back.
    """
    documents = read_table(spark, data_dir, "documents").where(col("text").isNotNull())
    output = Workspace(spark, output_dir)
    return checksum_export(
        export_text(documents, "doc_id", upper("text"), output, "corpus_text")
    )
