"""Input tables and their schemas. Each is a Parquet file or directory named ``NAME.parquet``.

Timestamps are UTC ``timestamp_ntz`` values, so results do not depend on the session time zone. The
logs (chunk_lines, value_items, run_inputs, model_calls, agent_replies, search_requests,
chat_messages) have at-least-once delivery: rows with the same key are exact duplicates, and jobs
deduplicate them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

REPLY_BLOCKS_TYPE = (
    "array<struct<type:string, text:string, id:string, name:string, input:string>>"
)

SCHEMAS = {
    "name_requests": """run_id bigint, first_name string, last_name string, config string,
        submitted_at timestamp_ntz""",
    "text_runs": """run_id bigint, num_chunks int, heavy_lines int, code_version string,
        submitted_at timestamp_ntz""",
    "chunks": "chunk_id bigint, batch_id bigint, code_version string, submitted_at timestamp_ntz",
    "chunk_lines": "chunk_id bigint, line_no bigint, line string, written_at timestamp_ntz",
    "value_items": "run_id bigint, pos bigint, x double, submitted_at timestamp_ntz",
    "run_inputs": "submission_id bigint, entry string, inputs string, submitted_at timestamp_ntz",
    "agent_requests": """run_id bigint, entry string, topic string, question string, n int,
        max_steps int, submitted_at timestamp_ntz""",
    "model_calls": """call_id bigint, prompt_sha256 string, model_name string, reply string,
        failure string, input_tokens int, output_tokens int, latency_ms int,
        started_at timestamp_ntz""",
    "agent_replies": f"""run_id bigint, step bigint, stop_reason string, blocks {REPLY_BLOCKS_TYPE},
        replied_at timestamp_ntz""",
    "help_docs": "doc_id bigint, title string, body string",
    "search_requests": """search_id bigint, query_text string, max_results int,
        asked_at timestamp_ntz""",
    "chat_messages": "run_id bigint, conv_id bigint, message string, sent_at timestamp_ntz",
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default, a file stream skips new files more than a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )
    # A file stream rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.{{parquet}}"
    )


def filter_by_submission_date(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter ``submitted_at`` to an inclusive date range; ``None`` leaves that end unbounded."""
    submitted_at = col("submitted_at")
    if start_date:
        df = df.where(submitted_at >= lit(start_date).cast("timestamp_ntz"))
    if end_date:
        df = df.where(
            submitted_at < lit(end_date + timedelta(days=1)).cast("timestamp_ntz")
        )
    return df
