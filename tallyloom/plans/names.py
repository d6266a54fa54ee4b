"""A minimal job that formats a message for each requested name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyloom.functions.text import render_template
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table

# Templates for the full name and the output message.
FULL_NAME_TEMPLATE = "{first_name} {last_name}"
NAME_MESSAGE_TEMPLATE = "'{full_name}' has {name_length} characters"


def name_message_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each request's full name and format a message with its length in code points.

    Names are not trimmed or normalized. Requests missing either name are kept with null outputs.
    Writes ``name_messages``.
    """
    messages = (
        read_table(spark, data_dir, "name_requests")
        .select("run_id", render_template(FULL_NAME_TEMPLATE).alias("full_name"))
        .withColumn("name_length", length("full_name").cast("long"))
        .withColumn("message", render_template(NAME_MESSAGE_TEMPLATE))
    )
    return Workspace(spark, output_dir).publish("name_messages", messages)
