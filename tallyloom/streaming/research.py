"""Streaming jobs that store model replies and answer research questions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.completion import (
    PROMPT_KEY,
    PromptModel,
    RecordedModel,
    first_replies,
)
from tallyloom.operators.research import research, select_research_runs, add_run_results
from tallyloom.plans.research import build_cached_model
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import stream_table
from tallyloom.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    merge_into,
    process_available,
)
from tallyloom.streaming.keyed_input import KeyedInput

FIRST_REPLIES_SCHEMA = (
    "prompt_sha256 string, call_id bigint, model_name string, reply string"
)
RESEARCH_RESULTS_SCHEMA = """run_id bigint, status string,
    findings array<struct<topic:string, finding:string>>, answer string"""


@dataclass(frozen=True)
class _KeyedRecordedModel:
    """A ``RecordedModel`` that reads only the logged calls for the requested prompts."""

    calls: KeyedInput
    name: str = RecordedModel.name

    def replies(self, prompts: DataFrame, kind: str) -> DataFrame:
        return RecordedModel(self.calls.rows_for(prompts)).replies(prompts, kind)


def stream_reply_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the call log into ``first_replies``, keeping the earliest reply per prompt.

    A late-arriving call with a lower ``call_id`` replaces the stored one. Duplicates do not affect
    the minimum, so this stream needs no deduplication state.
    """
    output = Workspace(spark, output_dir)
    replies_table = output.table(
        "first_replies", FIRST_REPLIES_SCHEMA, keys=[PROMPT_KEY]
    )
    calls = (
        stream_table(spark, data_dir, "model_calls", batch_bytes)
        .where(col("reply").isNotNull())
        .select(PROMPT_KEY, "call_id", "model_name", "reply")
    )
    process_available(
        calls,
        output,
        lambda batch_df, batch_number: merge_into(
            replies_table, batch_df, batch_number, first_replies
        ),
    )
    return replies_table.read()


def stream_research_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    model: PromptModel | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Answer incoming research questions, reusing replies cached for earlier questions.

    Appends to ``research_results`` and, like the batch jobs, caches ``replies`` in the store.
    """
    output = Workspace(spark, output_dir)
    results_table = output.table("research_results", RESEARCH_RESULTS_SCHEMA)
    model = model or _KeyedRecordedModel(
        KeyedInput(data_dir, "model_calls", PROMPT_KEY, output)
    )
    cached_model = build_cached_model(data_dir, model, output.store(store_dir))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        research_results = research(
            batch_df, cached_model, lambda name, build: materialize(build())
        )
        answers = add_run_results(batch_df, research_results)
        results_table.append(
            answers.select("run_id", "status", "findings", "answer"), batch_number
        )

    requests = stream_table(spark, data_dir, "agent_requests", batch_bytes)
    process_available(select_research_runs(requests), output, process_batch)
    return results_table.read()
