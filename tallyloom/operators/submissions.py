"""Validate raw submissions (submission_id, entry, inputs) against their entry point's signature."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyloom.functions.strict_json import (
    ANY_INTEGER,
    MESSAGE,
    NUMBER,
    STRING,
    Argument,
    list_type,
    parse_arguments,
)
from tallyloom.operators.research import DEFAULT_TOPICS

# The arguments of each entry point, with defaults for the optional ones.
SIGNATURES = {
    "research": {
        "question": Argument(
            STRING, False, default="Should we expand into the EU market?"
        ),
        "n": Argument(ANY_INTEGER, False, default=DEFAULT_TOPICS),
    },
    "enrich": {
        "values": Argument(list_type(NUMBER), False, default=[1.0, 2.0, 3.0, 10.0])
    },
    "tally": {"chunks": Argument(list_type(list_type(STRING)))},
    "chat": {"message": Argument(STRING), "memory": Argument(list_type(MESSAGE))},
}


def validate_submissions(
    submissions: DataFrame, entries: Iterable[str] = SIGNATURES
) -> DataFrame:
    """Deduplicate submissions, and add ``verdict`` and a struct of typed arguments per entry point.

    The verdict is 'unknown_entry' if the entry point is not in ``entries``. Otherwise it comes from
    ``parse_arguments``.
    """
    parsed_by_entry = {
        entry: parse_arguments(
            when(col("entry") == entry, col("inputs")), SIGNATURES[entry]
        )
        for entry in entries
    }
    verdicts = (
        when(col("entry") == entry, col(entry)["verdict"]) for entry in parsed_by_entry
    )
    return (
        submissions.select("submission_id", "entry", "inputs")
        .distinct()
        .withColumns(parsed_by_entry)
        .withColumn("verdict", coalesce(*verdicts, lit("unknown_entry")))
        .withColumns({entry: col(entry)["arguments"] for entry in parsed_by_entry})
    )


def accepted(validated: DataFrame, entry: str) -> DataFrame:
    """Return an entry point's valid submissions, with typed argument columns and raw ``inputs``.

    An integer that overflows its column becomes null; its original value remains in ``inputs``.
    """
    return validated.where(col(entry).isNotNull()).select(
        "submission_id", f"{entry}.*", "inputs"
    )


def get_rejected_submissions(validated: DataFrame) -> DataFrame:
    """Return the submissions that failed validation, with their raw inputs and verdict."""
    rejected = validated.where(col("verdict") != "ok")
    return rejected.select("submission_id", "entry", "inputs", "verdict")
