"""Model jobs that call a live service. See ``operators.service`` for the required client.

Each job also logs every call's outcome and attempt count to ``calls`` as the call finishes.
Calls already logged as successful are never repeated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.operators.completion import CachedModel, ask
from tallyloom.operators.live import LiveModel
from tallyloom.operators.live_agent import LiveRunModel
from tallyloom.operators.search import DOCUMENT_FIELDS
from tallyloom.operators.service import Service
from tallyloom.plans.calculator import calculator_agent_job
from tallyloom.plans.chat import docs_chat_job
from tallyloom.plans.research import get_initial_prompts, research_job
from tallyloom.sources.store import Workspace
from tallyloom.sources.tables import read_table


def live_batch_completion(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Send each distinct initial prompt that has no cached reply to the service.

    Prompts that fail on every attempt get the status 'failed' and are retried on the next run.
    """
    output = Workspace(spark, output_dir)
    model = CachedModel(
        LiveModel(service, output.table("calls")), output.store(store_dir)
    )
    prompts = get_initial_prompts(read_table(spark, data_dir, "agent_requests"))

    def complete_stage(stage: str) -> DataFrame:
        replies = ask(prompts.where(col("stage") == stage), col("prompt"), model, stage)
        status = when(col(stage).isNull(), "failed").otherwise("ok").alias("status")
        return replies.select(
            "stage", "prompt", "requests", status, col(stage).alias("reply")
        )

    return complete_stage("brief").unionByName(complete_stage("plan"))


def live_research_job(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run ``research_job``, using the service to plan topics and generate text."""
    output = Workspace(spark, output_dir)
    model = LiveModel(service, output.table("calls"))
    return research_job(
        spark, data_dir, output.path, store_dir, model, escape_html=True
    )


def live_calculator_agent(
    spark: SparkSession, data_dir: str, service: Service, output_dir: str | None = None
) -> DataFrame:
    """Run ``calculator_agent_job``, using the service to choose the tool calls at each step."""
    output = Workspace(spark, output_dir)
    model = LiveRunModel(service, output.table("calls"))
    return calculator_agent_job(spark, data_dir, output.path, model)


def live_docs_chat(
    spark: SparkSession, data_dir: str, service: Service, output_dir: str | None = None
) -> DataFrame:
    """Run ``docs_chat_job``, using the service to choose search queries and read their results."""
    output = Workspace(spark, output_dir)
    model = LiveRunModel(service, output.table("calls"))
    return docs_chat_job(spark, data_dir, output.path, model, DOCUMENT_FIELDS)
