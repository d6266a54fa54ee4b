"""Track the progress of agent runs whose turns may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.arrays import length
from tallyloom.functions.replies import is_final, extract_tool_calls, reply_text
from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.session import materialize
from tallyloom.sources.store import Buckets, Workspace
from tallyloom.sources.tables import stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    append_new_rows,
    process_available,
)

PROGRESS_SCHEMA = """run_id bigint, status string, turns bigint, unused_replies bigint, tool_calls bigint,
    answer string"""

# A turn is final if it has an answer.
TURNS_SCHEMA = "run_id bigint, step bigint, tool_calls bigint, answer string"


def stream_agent_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Update each run's ``progress``, applying a turn only after all earlier turns have arrived.

    ``turns`` records every turn seen, and ``held_turns`` buffers those that arrive out of order.
    There is no limit on the number of turns in a run.
    """
    workspace = Workspace(spark, output_dir)
    progress_table = workspace.table("progress", PROGRESS_SCHEMA, keys=["run_id"])
    turns_table = workspace.table(
        "turns", f"{TURNS_SCHEMA}, replied_at timestamp_ntz", by_day_of="replied_at"
    )
    buffer_table = workspace.table("held_turns", TURNS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = append_new_rows(
            turns_table, batch_df.distinct(), batch_id, ["run_id", "step"]
        )
        new_turns_df = appended_df.drop("replied_at")
        progress_df = materialize(
            read_matching_rows(
                progress_table, new_turns_df, ["run_id"], before=batch_id
            )
        )
        buffered_df = _filter_pending_turns(
            read_matching_rows(buffer_table, progress_df, ["run_id"], before=batch_id),
            progress_df,
        )
        buckets = Buckets.for_rows(new_turns_df, "run_id")
        updated_df = progress_table.upsert(
            advance_progress(progress_df, buffered_df, new_turns_df), batch_id, buckets
        )
        buffer_table.append(
            _filter_pending_turns(new_turns_df, updated_df), batch_id, buckets
        )

    is_final_turn = is_final("stop_reason")
    turns_df = stream_table(spark, data_dir, "agent_replies", batch_bytes).select(
        "run_id",
        "step",
        when(is_final_turn, 0)
        .otherwise(length(extract_tool_calls("blocks")))
        .alias("tool_calls"),
        when(is_final_turn, reply_text("blocks")).alias("answer"),
        "replied_at",
    )
    process_available(turns_df, workspace, process_batch)
    return progress_table.read()


def _filter_pending_turns(turns_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Return the turns of waiting runs that come after the run's last applied step."""
    waiting_runs_df = progress_df.where(col("status") == "waiting").select(
        "run_id", "turns"
    )
    joined_df = salted_lookup(turns_df, waiting_runs_df, ["run_id"], "step", "inner")
    return joined_df.where(col("step") > col("turns")).select(*turns_df.columns)


def advance_progress(
    progress_df: DataFrame, buffered_df: DataFrame, new_turns_df: DataFrame
) -> DataFrame:
    """Advance each run's progress through its consecutive buffered and new turns.

    A run's existing progress is represented as a single turn at its last applied step (0 for a new
    run). The run advances to the first turn that is final or has no successor. Successors are found
    with a self-join on run and step, which avoids moving all of a run's turns into one task.
    """
    step = col("step")
    new_runs_df = (
        new_turns_df.select("run_id")
        .distinct()
        .join(progress_df, "run_id", "left_anti")
    )
    initial_state_df = (
        progress_df.unionByName(new_runs_df, allowMissingColumns=True)
        .fillna(0)
        .withColumns(
            {"step": col("turns"), "replies": col("turns") + col("unused_replies")}
        )
        .select(*new_turns_df.columns, "replies")
    )
    candidates_df = buffered_df.withColumn("replies", lit(0)).union(
        new_turns_df.withColumn("replies", lit(1))
    )
    # A reply with a step below 1 counts as received, but is excluded from the sequence.
    turns_df = materialize(
        initial_state_df.unionByName(
            candidates_df.withColumn("step", when(step >= 1, step))
        )
    )

    valid_turns_df = turns_df.where(step.isNotNull())
    successors_df = valid_turns_df.select(
        "run_id", (step - 1).alias("step"), lit(True).alias("followed")
    )
    last_steps_df = (
        valid_turns_df.join(successors_df, ["run_id", "step"], "left")
        .where(col("answer").isNotNull() | col("followed").isNull())
        .groupBy("run_id")
        .agg(F.min(step).alias("turns"))
    )
    is_applied = step <= col("turns")
    answer = F.max(when(is_applied, col("answer")))
    return (
        salted_lookup(turns_df, last_steps_df, ["run_id"], "step")
        .groupBy("run_id")
        .agg(
            when(answer.isNull(), "waiting").otherwise("answered").alias("status"),
            F.max("turns").alias("turns"),
            (F.sum("replies") - F.max("turns")).alias("unused_replies"),
            F.sum(when(is_applied, col("tool_calls"))).alias("tool_calls"),
            answer.alias("answer"),
        )
    )
