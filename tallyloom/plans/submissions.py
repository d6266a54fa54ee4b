"""Jobs that process raw JSON submissions. Any quarantined rows are written to ``quarantine``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    flatten,
    posexplode,
    struct,
    transform,
)

from tallyloom.functions.arrays import length
from tallyloom.functions.replies import message
from tallyloom.functions.scores import log_score
from tallyloom.functions.text import word_count
from tallyloom.operators.submissions import (
    SIGNATURES,
    accepted,
    validate_submissions,
    get_rejected_submissions,
)
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


def run_input_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each submission against its entry point's typed signature before execution.

    Writes valid submissions to ``accepted_ENTRY`` as typed rows with defaults applied.
    """
    output = Workspace(spark, output_dir)
    validated = _quarantine_rejected(
        validate_submissions(read_table(spark, data_dir, "run_inputs")), output
    )
    for entry in SIGNATURES:
        output.publish(f"accepted_{entry}", accepted(validated, entry))
    return validated.select("submission_id", "entry", "verdict")


def entry_point_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 'enrich' and 'tally' entry points on submitted lists, preserving element order.

    The 'tally' entry point skips empty chunks. Writes ``entry_outputs``.
    """
    non_empty_chunks = F.filter("tally.chunks", lambda lines: array_size(lines) > 0)
    word_counts = transform(
        non_empty_chunks, lambda lines: word_count(array_join(lines, "\n"))
    )
    outputs = _checked(spark, data_dir, "enrich", "tally").select(
        "submission_id",
        "entry",
        (col("verdict") == "ok").alias("accepted"),
        transform("enrich.values", log_score).alias("scores"),
        word_counts.alias("word_counts"),
    )
    return Workspace(spark, output_dir).publish("entry_outputs", outputs)


def nested_chunk_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten chunks submitted as nested JSON arrays into numbered lines.

    Writes ``lines`` and ``chunks``; the latter includes empty chunks.
    """
    output = Workspace(spark, output_dir)
    submissions = accepted(
        _quarantine_rejected(_checked(spark, data_dir, "tally"), output), "tally"
    )
    chunks = submissions.select(
        "submission_id", posexplode("chunks").alias("chunk_no", "lines")
    )
    output.publish(
        "chunks", _cast_to_long(chunks, "chunk_no").withColumn("lines", length("lines"))
    )

    def index_lines(lines: Column, chunk_no: Column) -> Column:
        return transform(
            lines,
            lambda line, line_no: struct(
                chunk_no.alias("chunk_no"), line_no.alias("line_no"), line.alias("line")
            ),
        )

    exploded_lines = posexplode(flatten(transform("chunks", index_lines))).alias(
        "merged_no", "at"
    )
    lines = submissions.select("submission_id", exploded_lines).select(
        "submission_id", "at.chunk_no", "at.line_no", "merged_no", "at.line"
    )
    return output.publish(
        "lines", _cast_to_long(lines, "chunk_no", "line_no", "merged_no")
    )


def chat_request_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten chat requests into numbered messages: the history followed by the new message.

    Writes ``messages``.
    """
    output = Workspace(spark, output_dir)
    requests = accepted(
        _quarantine_rejected(_checked(spark, data_dir, "chat"), output), "chat"
    )
    conversation = concat("memory", array(message("user", col("message"))))
    messages = requests.select(
        "submission_id",
        array_size("memory").alias("remembered"),
        posexplode(conversation).alias("message_no", "said"),
    ).select(
        "submission_id",
        "message_no",
        "said.*",
        (col("message_no") == col("remembered")).alias("is_new"),
    )
    return output.publish("messages", _cast_to_long(messages, "message_no"))


def _checked(spark: SparkSession, data_dir: str, *entry_points: str) -> DataFrame:
    submissions = read_table(spark, data_dir, "run_inputs")
    return validate_submissions(
        submissions.where(col("entry").isin(*entry_points)), entry_points
    )


def _quarantine_rejected(validated: DataFrame, output: Workspace) -> DataFrame:
    validated = materialize(validated)
    output.publish("quarantine", get_rejected_submissions(validated))
    return validated


def _cast_to_long(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: col(column).cast("long") for column in columns})
