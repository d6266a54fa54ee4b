"""Jobs that use a model to generate briefs and answer research questions.

The model is pluggable and defaults to replaying the ``model_calls`` log. Jobs with a ``store_dir``
cache each prompt and its reply in that directory's ``replies`` table and never request a cached
reply again. Replies are cached per model name, so changing the name triggers new calls.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import length
from tallyloom.functions.html import render_research_report
from tallyloom.functions.prompts import (
    BRIEF_PROMPT,
    FINDING_PROMPT,
    PLAN_PROMPT,
    format_findings,
    prompt_hash,
)
from tallyloom.functions.replies import message
from tallyloom.functions.text import render_template
from tallyloom.operators.completion import (
    PROMPT_KEY,
    PromptModel,
    RecordedModel,
    CachedModel,
)
from tallyloom.operators.durable import DurableSteps
from tallyloom.operators.live import LiveModel
from tallyloom.operators.rehearsal import replaying_calls
from tallyloom.operators.research import (
    brief,
    plan_and_research,
    join_studies_to_runs,
    research_topics,
    plan,
    research,
    run_durable_research,
    select_research_runs,
    add_run_results,
    group_runs_into_studies,
    synthesis_prompt,
)
from tallyloom.operators.research_trace import trace_research
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.operators.service import Service
from tallyloom.session import materialize
from tallyloom.sources.reports import publish_reports
from tallyloom.sources.store import Workspace, empty_dataframe
from tallyloom.sources.tables import read_table, filter_by_submission_date

CURRENT_ANSWERS_SCHEMA = """question string, submitted_at timestamp_ntz, run_id bigint,
    topics array<string>, answer string, answered_runs bigint"""


def build_recorded_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    """Build a model that replays replies from the call log."""
    return RecordedModel(read_table(spark, data_dir, "model_calls"))


def build_cached_model(
    data_dir: str, model: PromptModel | None, store: Workspace
) -> CachedModel:
    """Wrap ``model`` in a reply cache, defaulting to a model that replays the call log."""
    model = model or RecordedModel(
        read_table(store.spark, data_dir, "model_calls"), narrow=True
    )
    return CachedModel(model, store)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the research runs from ``agent_requests``."""
    return select_research_runs(read_table(spark, data_dir, "agent_requests"))


def answered(results: DataFrame) -> DataFrame:
    """Filter to the studies or runs that produced a recommendation."""
    return results.where(col("status") == "ok")


def get_initial_prompts(requests: DataFrame) -> DataFrame:
    """Return the distinct initial prompts for briefs and research runs, with request counts."""
    briefs = requests.where(col("entry") == "brief")
    initial_prompts = briefs.select(
        "run_id", lit("brief"), render_template(BRIEF_PROMPT)
    ).union(
        select_research_runs(requests).select(
            "run_id", lit("plan"), render_template(PLAN_PROMPT)
        )
    )
    return (
        initial_prompts.toDF("run_id", "stage", "prompt")
        .where(col("prompt").isNotNull())
        .groupBy("stage", "prompt")
        .agg(count("*").alias("requests"), F.min("run_id").alias("first_run_id"))
        .select(prompt_hash("prompt").alias(PROMPT_KEY), "*")
    )


def prompt_batch_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated initial prompts to ``prompt_batch`` as JSON Lines."""
    prompts = get_initial_prompts(read_table(spark, data_dir, "agent_requests"))
    return _export_prompts(prompts, Workspace(spark, output_dir))


def topic_brief_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: PromptModel | None = None,
) -> DataFrame:
    """Generate the requested briefs with one model call per distinct topic."""
    cached_model = build_cached_model(data_dir, model, Workspace(spark, store_dir))
    return brief(read_table(spark, data_dir, "agent_requests"), cached_model)


def research_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    model: PromptModel | None = None,
    resume: bool = False,
    escape_html: bool = False,
) -> DataFrame:
    """Plan and research each question's subtopics, then publish a report with a recommendation.

    Writes ``reports`` and the ``steps`` checkpoints of ``run_durable_research``. The final step
    contains each run's question, topics and answer. With ``resume``, steps completed by the latest
    execution are restored instead of recomputed.
    """
    output = Workspace(spark, output_dir)
    cached_model = build_cached_model(data_dir, model, output.store(store_dir))
    results = run_durable_research(
        read_runs(spark, data_dir), cached_model, DurableSteps(output, resume)
    )
    publish_reports(
        answered(results).select("run_id", *_report_columns(escape_html)),
        "run_id",
        output,
    )
    return results.select(
        "run_id", "question", "status", col("findings.topic").alias("topics"), "answer"
    )


def research_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: PromptModel | None = None,
) -> DataFrame:
    """Simulate a crash after the findings step, resume the job and log each step's counts.

    The restart recovers its state from the output directory alone. Writes the same ``steps`` as
    ``research_job``, plus ``step_log``, where ``restored`` marks steps loaded from a checkpoint.
    """
    output = Workspace(spark, output_dir)
    model = model or build_recorded_model(spark, data_dir)
    runs = read_runs(spark, data_dir).dropna(subset="question")
    run_durable_research(runs, model, DurableSteps(output), stop_after_findings=True)

    resumed_steps = DurableSteps(output, resume=True)
    run_durable_research(empty_dataframe(spark, runs.schema), model, resumed_steps)
    return output.publish("step_log", _read_step_log(resumed_steps))


def research_trace_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Research each question with reusable model clients and record each run's span tree.

    By default, the clients replay the call log. Writes ``calls`` and the outputs of
    ``trace_research``. Use ``fetch_trace`` for a run's spans and ``step_log`` for per-step counts.
    """
    output = Workspace(spark, output_dir)
    service = service or replaying_calls(read_table(spark, data_dir, "model_calls"))
    model = LiveModel(service, output.table("calls"))
    return trace_research(read_runs(spark, data_dir), model, output).drop(
        "arguments", "result"
    )


def plan_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's topics from the model's free-form plan, reporting failures in ``error``."""
    runs = read_runs(spark, data_dir)
    plans = plan(group_runs_into_studies(runs), build_recorded_model(spark, data_dir))
    return join_studies_to_runs(
        runs, plans, "topics", "listed", col("plan_error").alias("error")
    )


def topic_findings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: PromptModel | None = None,
) -> DataFrame:
    """Fan out each run into one model call per topic, reporting missing findings in ``error``."""
    cached_model = build_cached_model(data_dir, model, Workspace(spark, store_dir))
    runs = read_runs(spark, data_dir)
    topics = research_topics(
        materialize(plan(group_runs_into_studies(runs), cached_model)), cached_model
    ).dropna(subset="pos")
    error = when(col("finding").isNull(), "no reply").alias("error")
    pos = col("pos").cast("long").alias("pos")
    return join_studies_to_runs(runs, topics, pos, "topic", "prompt", "finding", error)


def synthesis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's notes and synthesis prompt from its findings up to the first missing one."""
    runs = read_runs(spark, data_dir)
    studies = plan_and_research(
        group_runs_into_studies(runs), build_recorded_model(spark, data_dir)
    )
    null_mask = array_append(transform("findings.finding", isnull), True)
    leading_findings = F.slice(
        "findings", 1, array_position(null_mask, True).cast("int") - 1
    )
    return join_studies_to_runs(
        runs,
        studies.where(col("plan_error").isNull()).withColumn(
            "paired", leading_findings
        ),
        length("paired").alias("pairs"),
        (length("paired") == length("findings")).alias("complete"),
        format_findings("paired").alias("notes"),
        synthesis_prompt("paired").alias("prompt"),
    )


def research_html_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    escape_html: bool = False,
) -> DataFrame:
    """Write each answered run's HTML report to ``reports``, overwriting its previous report."""
    runs = read_runs(spark, data_dir)
    studies = answered(research(runs, build_recorded_model(spark, data_dir)))
    reports = join_studies_to_runs(runs, studies, *_report_columns(escape_html))
    return publish_reports(reports, "run_id", Workspace(spark, output_dir))


def research_pending_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the pending prompts of unfinished runs as the next ``prompt_batch``."""
    results = research(
        read_runs(spark, data_dir), build_recorded_model(spark, data_dir)
    )
    pending_topics = F.filter("findings", lambda pair: pair["finding"].isNull())[
        "topic"
    ]
    finding_prompts = transform(
        pending_topics, lambda topic: render_template(FINDING_PROMPT, topic=topic)
    )

    def when_status(status: str, stage: str, prompts: Column) -> Column:
        stage_prompts = struct(lit(stage).alias("stage"), prompts.alias("prompts"))
        return when(col("status") == status, stage_prompts)

    pending_stage = coalesce(
        when_status("no_plan", "plan", array(render_template(PLAN_PROMPT))),
        when_status("no_finding", "finding", array_distinct(finding_prompts)),
        when_status("no_answer", "synthesis", array("prompt")),
    )
    pending_prompts = (
        results.select("runs", pending_stage.alias("need"))
        .select("runs", "need.stage", explode("need.prompts").alias("prompt"))
        .groupBy("stage", "prompt")
        .agg(F.sum("runs").alias("waiting_runs"))
        .withColumn(PROMPT_KEY, prompt_hash("prompt"))
    )
    failure_counts = (
        read_table(spark, data_dir, "model_calls")
        .where(col("reply").isNull())
        .groupBy(PROMPT_KEY)
        .agg(count_distinct("call_id").alias("failed_calls"))
    )
    batch = pending_prompts.join(failure_counts, PROMPT_KEY, "left").fillna(
        0, ["failed_calls"]
    )
    return _export_prompts(batch, Workspace(spark, output_dir))


def research_answer_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert the latest answer per question from the answered runs in a date range.

    The upsert is idempotent, and dates can be processed in any order or grouping. Writes and
    returns ``current_answers``. Also writes ``merged_runs`` to avoid double-counting runs.
    """
    runs = filter_by_submission_date(read_runs(spark, data_dir), first_day, last_day)
    results = answered(
        add_run_results(runs, research(runs, build_recorded_model(spark, data_dir)))
    )
    results = results.withColumn("topics", col("findings.topic"))
    return upsert_answers(results, Workspace(spark, store_dir)).drop("submitted_at")


def upsert_answers(runs: DataFrame, store: Workspace) -> DataFrame:
    """Upsert answered runs into ``current_answers`` by question and return the updated table."""
    merged_runs_table = store.table("merged_runs", "run_id bigint, question string")
    answers_table = store.table(
        "current_answers", CURRENT_ANSWERS_SCHEMA, keys=["question"]
    )
    answer_columns = ["submitted_at", "run_id", "topics", "answer"]

    runs = materialize(runs.select("question", *answer_columns))
    merged_runs = read_matching_rows(merged_runs_table, runs, ["question"])
    new_runs = merged_runs_table.append(
        runs.select("run_id", "question").join(merged_runs, "run_id", "left_anti")
    )
    run_counts = (
        merged_runs.unionByName(new_runs)
        .groupBy("question")
        .agg(count("*").alias("answered_runs"))
    )
    existing_answers = read_matching_rows(answers_table, runs, ["question"])
    latest_answers = (
        runs.unionByName(existing_answers.drop("answered_runs"))
        .groupBy("question")
        .agg(F.max(struct(*answer_columns)).alias("latest"))
    )
    answers_table.upsert(
        latest_answers.join(run_counts, "question").select(
            "question", "latest.*", "answered_runs"
        )
    )
    return answers_table.read()


def _report_columns(escape_html: bool) -> list[Column]:
    html = render_research_report(
        col("question"), col("findings"), col("answer"), escape_html
    )
    return [length("findings").alias("sections"), html.alias("html")]


def _export_prompts(prompts: DataFrame, output: Workspace) -> DataFrame:
    prompts = materialize(prompts)
    messages = array(message("user", col("prompt"))).alias("messages")
    output.publish("prompt_batch", prompts.select(PROMPT_KEY, messages), "json")
    return prompts


def _read_step_log(steps: DurableSteps) -> DataFrame:
    run_count, status = col("runs"), col("status")
    missing_count = length(F.filter("findings.finding", isnull))
    step_metrics = {
        "plan": (
            F.sum(run_count),
            F.sum(when(col("plan_error").isNotNull(), run_count)),
        ),
        "findings": (
            F.sum(run_count * length("findings")),
            F.sum(run_count * missing_count),
        ),
        "synthesis": (
            count_if(status.isin("ok", "no_answer")),
            count_if(status == "no_answer"),
        ),
    }
    log_entries = (
        steps.results[name].agg(
            lit(name).alias("step_name"),
            zeroifnull(item_count).alias("items"),
            zeroifnull(failure_count).alias("failures"),
            lit(name in steps.restored).alias("restored"),
        )
        for name, (item_count, failure_count) in step_metrics.items()
    )
    return reduce(DataFrame.unionByName, log_entries)
