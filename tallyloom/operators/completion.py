"""Get model completions for a column of prompts.

The model is pluggable: ``RecordedModel`` replays a call log, ``live.LiveModel`` calls a service,
and ``CachedModel`` wraps either one so that no prompt is answered twice.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, row_number, struct, when

from tallyloom.functions.prompts import prompt_hash
from tallyloom.operators.joins import prefilter_by_keys, salted_lookup
from tallyloom.operators.reuse import fingerprint, compute_missing_results
from tallyloom.operators.row_step import TIMEOUT
from tallyloom.sources.store import Workspace

# Retry policy for model calls: two retries, with a five-minute timeout per attempt.
CALL_RETRIES = 2
CALL_TIMEOUT_MS = 300_000

PROMPT_KEY = "prompt_sha256"
USAGE_FIELDS = ["input_tokens", "output_tokens", "latency_ms"]
USAGE_TYPE = "struct<input_tokens:int, output_tokens:int, latency_ms:int>"
STORED_REPLIES_SCHEMA = f"""call_key string, model_name string, prompt_sha256 string, prompt string,
    reply string, usage {USAGE_TYPE}"""


class PromptModel(Protocol):
    """A model that replies to single prompts. Its replies are cached under its ``name``."""

    name: str

    def replies(self, prompts: DataFrame, kind: str) -> DataFrame:
        """Return (prompt_sha256, reply, usage) rows for distinct (prompt_sha256, prompt) rows.

        Each prompt has one output row, or none if it gets no reply. Rows for other prompts are
        ignored. ``kind`` is the name of the prompts' shared template.
        """


@dataclass(frozen=True)
class RecordedModel:
    """Answers each prompt with its first reply in a model call log.

    With ``narrow``, calls for other prompts are filtered out before the shuffle. This rereads the
    prompts, so it is best used with materialized prompts, such as those from a ``CachedModel``.
    """

    calls: DataFrame
    name: str = "recorded"
    narrow: bool = False

    def replies(self, prompts: DataFrame, kind: str) -> DataFrame:
        calls = (
            prefilter_by_keys(self.calls, prompts, [PROMPT_KEY])
            if self.narrow
            else self.calls
        )
        usage = struct(*USAGE_FIELDS).alias("usage")
        return first_replies(calls.select(PROMPT_KEY, "call_id", "reply", usage)).drop(
            "call_id"
        )


@dataclass(frozen=True)
class CachedModel:
    """Caches replies by model and prompt in ``replies/KIND``, calling the model only on a miss."""

    model: PromptModel
    store: Workspace

    @property
    def name(self) -> str:
        return self.model.name

    def replies(self, prompts: DataFrame, kind: str) -> DataFrame:
        def fetch_replies(cache_misses: DataFrame) -> DataFrame:
            return cache_misses.join(self.model.replies(cache_misses, kind), PROMPT_KEY)

        model_prompts = prompts.select(
            PROMPT_KEY, "prompt", lit(self.name).alias("model_name")
        )
        requests = model_prompts.withColumn(
            "call_key", fingerprint("model_name", PROMPT_KEY)
        )
        cache_table = self.store.table(f"replies/{kind}", STORED_REPLIES_SCHEMA)
        return compute_missing_results(
            requests, cache_table, fetch_replies, "call_key"
        ).select(PROMPT_KEY, "reply", "usage")


def ask(
    df: DataFrame,
    prompt: Column,
    model: PromptModel,
    kind: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add columns for each row's ``prompt``, reply (``KIND``) and usage (``KIND_usage``).

    Prompts are deduplicated, and null prompts are not sent. Rows without a reply get nulls. If many
    rows may share a prompt, set ``spread_by`` to a column that varies among them to salt the join.
    """
    distinct_prompts = df.select(prompt.alias("prompt")).dropna().distinct()
    replies = model.replies(
        distinct_prompts.withColumn(PROMPT_KEY, prompt_hash("prompt")), kind
    )
    renamed_replies = replies.withColumnsRenamed(
        {"reply": kind, "usage": f"{kind}_usage"}
    )
    # Avoid null-key skew by giving rows without a prompt hashed join keys that match nothing.
    join_key = coalesce(prompt_hash("prompt"), F.hash(*df.columns).cast("string"))
    with_prompts = df.withColumn("prompt", prompt).withColumn(PROMPT_KEY, join_key)
    if spread_by:
        return salted_lookup(
            with_prompts, renamed_replies, [PROMPT_KEY], spread_by
        ).drop(PROMPT_KEY)
    return with_prompts.join(renamed_replies, PROMPT_KEY, "left").drop(PROMPT_KEY)


def first_replies(calls: DataFrame) -> DataFrame:
    """Return the call with the lowest ``call_id`` per prompt, ignoring calls without a reply."""
    call_struct = struct(*(column for column in calls.columns if column != PROMPT_KEY))
    return (
        calls.where(col("reply").isNotNull())
        .groupBy(PROMPT_KEY)
        .agg(min_by(call_struct, "call_id").alias("call"))
        .select(PROMPT_KEY, "call.*")
    )


def timed_out(timeout_ms: int = CALL_TIMEOUT_MS) -> Column:
    """Return whether a logged call exceeded the timeout, or false if its latency is null."""
    return coalesce(col("latency_ms") > timeout_ms, lit(False))


def replay_attempts(
    calls: DataFrame, max_retries: int = CALL_RETRIES, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Apply the retry policy to a call log, treating each prompt's calls as successive attempts.

    A prompt's status is 'ok' at its first success, 'failed' once its retries are exhausted, and
    'pending' if the log ends before either.
    """
    is_timeout = timed_out(timeout_ms)
    outcomes = calls.select(
        PROMPT_KEY,
        "call_id",
        when(~is_timeout, col("reply")).alias("reply"),
        when(is_timeout, TIMEOUT)
        .when(col("reply").isNull(), col("failure"))
        .alias("error"),
    ).distinct()
    attempt_window = Window.partitionBy(PROMPT_KEY).orderBy("call_id")
    attempt = struct("attempts", "call_id", "reply", "error")
    first_success = F.min(when(col("reply").isNotNull(), attempt))
    status = (
        when(col("last.reply").isNotNull(), "ok")
        .when(col("last.attempts") > max_retries, "failed")
        .otherwise("pending")
    )
    return (
        outcomes.withColumn("attempts", row_number().over(attempt_window))
        .where(col("attempts") <= max_retries + 1)
        .groupBy(PROMPT_KEY)
        .agg(coalesce(first_success, F.max(attempt)).alias("last"))
        .select(PROMPT_KEY, status.alias("status"), "last.*")
        .withColumn("attempts", col("attempts").cast("long"))
    )
