"""Batch completion that persists each finished call for crash recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyloom.operators.agent import REPLY_MISSING
from tallyloom.operators.completion import PROMPT_KEY
from tallyloom.operators.live import LiveModel
from tallyloom.operators.rehearsal import (
    RehearsedCrash,
    crashes,
    logged_reply,
    replaying_calls,
)
from tallyloom.operators.row_step import PerTaskFunction
from tallyloom.operators.service import Client, Service
from tallyloom.plans.research import get_initial_prompts
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


def complete_prompts(prompts: DataFrame, service: Service, store_dir: str) -> DataFrame:
    """Complete distinct prompts (prompt_sha256, prompt), storing each call as it finishes.

    The model is called only for prompts with no reply in ``calls`` under its name. Each prompt gets
    its stored ``reply`` or an ``error``, and ``restored`` flags replies stored before this run.
    """
    model = LiveModel(
        service, Workspace(prompts.sparkSession, store_dir).table("calls")
    )
    return prompts.join(model.complete(prompts), PROMPT_KEY, "left").select(
        PROMPT_KEY,
        lit(model.name).alias("model_name"),
        "reply",
        when(col("reply").isNull(), REPLY_MISSING).alias("error"),
        coalesce(~col("fresh"), lit(False)).alias("restored"),
    )


def durable_completion_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_model: str = "lm-small",
    second_model: str = "lm-medium",
) -> DataFrame:
    """Simulate a crash while completing all initial prompts, then a restart and a model switch.

    Each model replays its own logged calls. The first model's tasks crash about halfway through
    their replies. The restart recovers its progress from the store alone.
    """
    store_dir = Workspace(spark, store_dir).path
    requests = read_table(spark, data_dir, "agent_requests")
    prompts = materialize(get_initial_prompts(requests).select(PROMPT_KEY, "prompt"))
    calls = read_table(spark, data_dir, "model_calls")
    first_service, second_service = (
        replaying_calls(calls.where(col("model_name") == name), name)
        for name in (first_model, second_model)
    )

    # Cap workers at half the reply count so at least one task crashes after making partial progress.
    half_reply_count = (
        first_service.metadata.join(prompts, PROMPT_KEY, "left_semi").count() // 2
    )
    workers = max(min(spark.sparkContext.defaultParallelism, half_reply_count), 1)
    crashing_service = replace(
        first_service,
        client=PerTaskFunction(
            partial(_open_crashing_client, half_reply_count // workers)
        ),
    )
    crashes(
        partial(
            complete_prompts,
            prompts,
            replace(crashing_service, workers=workers),
            store_dir,
        )
    )

    restart_results = complete_prompts(prompts, first_service, store_dir)
    return restart_results.union(complete_prompts(prompts, second_service, store_dir))


@contextmanager
def _open_crashing_client(replies: int) -> Iterator[Client]:
    # A retried task crashes immediately, or it would finish the job and leave nothing to restart.
    reply_counter = count(replies if TaskContext.get().attemptNumber() else 0)

    async def client(request: dict) -> dict:
        response = await logged_reply(request)
        if next(reply_counter) >= replies:
            raise RehearsedCrash
        return response

    yield client
