"""Research a table of questions: plan subtopics, research each, and synthesize a recommendation.

Runs with the same question and topic count are deduplicated into one *study*, so a repeated
question is processed once. A study that fails at any step keeps its row, records the reason, and
makes no further model calls.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    forall,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tallyloom.functions.arrays import take_first, length, collect_ordered_list
from tallyloom.functions.prompts import (
    BRIEF_PROMPT,
    FINDING_PROMPT,
    PLAN_PROMPT,
    SYNTHESIS_PROMPT,
    extract_json_array,
    format_findings,
)
from tallyloom.functions.strict_json import parse_string_array
from tallyloom.functions.text import render_template
from tallyloom.operators.completion import PromptModel, ask
from tallyloom.operators.durable import DurableSteps
from tallyloom.operators.joins import salted_lookup

DEFAULT_TOPICS = 3
STUDY_KEY = ["question", "n"]

# Runs a step given its name and build function, optionally persisting or restoring the result.
StepRunner = Callable[[str, Callable[[], DataFrame]], DataFrame]


def brief(requests_df: DataFrame, model: PromptModel) -> DataFrame:
    """Answer each brief request with one model call, returning (run_id, topic, status, answer)."""
    briefs_df = requests_df.where(col("entry") == "brief").select("run_id", "topic")
    replies_df = ask(
        briefs_df, render_template(BRIEF_PROMPT), model, "brief", spread_by="run_id"
    )
    status = (
        when(col("topic").isNull(), "bad_input")
        .when(col("brief").isNull(), "no_reply")
        .otherwise("ok")
    )
    return replies_df.select(
        "run_id", "topic", status.alias("status"), col("brief").alias("answer")
    )


def select_research_runs(requests_df: DataFrame) -> DataFrame:
    """Select the research requests as (run_id, question, n, submitted_at)."""
    runs = requests_df.where(col("entry") == "research")
    return runs.select("run_id", *STUDY_KEY, "submitted_at").fillna(
        {"n": DEFAULT_TOPICS}
    )


def group_runs_into_studies(runs: DataFrame) -> DataFrame:
    """Group runs with a non-null question into studies, with the run count in ``runs``."""
    valid_df = runs.where(col("question").isNotNull())
    return valid_df.groupBy(*STUDY_KEY).agg(count("*").alias("runs"))


def join_studies_to_runs(
    runs: DataFrame, studies_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each study row to all of the study's runs, returning ``run_id`` and ``columns``."""
    lookup_df = studies_df.select(*STUDY_KEY, *columns)
    run_keys_df = runs.select("run_id", *STUDY_KEY)
    return salted_lookup(run_keys_df, lookup_df, STUDY_KEY, "run_id", "inner").drop(
        *STUDY_KEY
    )


def add_run_results(runs: DataFrame, synthesized_df: DataFrame) -> DataFrame:
    """Add ``status``, ``findings`` as (topic, finding) structs, and ``answer`` to every run."""
    findings = transform(
        "findings", lambda finding: finding.dropFields("finding_usage")
    )
    results_df = synthesized_df.select(
        *STUDY_KEY, "status", findings.alias("findings"), "answer"
    )
    return salted_lookup(runs, results_df, STUDY_KEY, "run_id").fillna(
        {"status": "bad_input"}
    )


def plan(studies_df: DataFrame, model: PromptModel) -> DataFrame:
    """Add each study's first ``n`` planned ``topics``, or a ``plan_error`` on failure.

    Models often wrap the plan in prose, so it is parsed from the reply's first ``[`` to its last
    ``]``. ``listed`` is the array length before truncation.
    """
    replies_df = ask(studies_df, render_template(PLAN_PROMPT), model, "plan")
    parsed_df = replies_df.withColumn(
        "_elements", parse_string_array(extract_json_array("plan"))
    )
    topics = take_first(col("_elements"), col("n").cast("long"))
    error = (
        when(col("plan").isNull(), "no_reply")
        .when(col("_elements").isNotNull(), when(exists(topics, isnull), "not_strings"))
        .when(extract_json_array("plan") == "", "no_brackets")
        .otherwise("bad_json")
    )
    return (
        parsed_df.withColumns({"plan_error": error, "listed": length("_elements")})
        .withColumn("topics", when(col("plan_error").isNull(), topics))
        .drop("_elements")
    )


def research_topics(plans_df: DataFrame, model: PromptModel) -> DataFrame:
    """Explode plans into one row per topic, with its ``pos``, ``prompt`` and ``finding``.

    A study without topics keeps one row with a null ``pos``.
    """
    study_cols = [*STUDY_KEY, "runs", "plan_error", "plan_usage"]
    topics_df = plans_df.select(
        *study_cols, posexplode_outer("topics").alias("pos", "topic")
    )
    return ask(
        topics_df,
        render_template(FINDING_PROMPT),
        model,
        "finding",
        spread_by="question",
    )


def collect_findings(topics_df: DataFrame) -> DataFrame:
    """Aggregate to one row per study, with ``findings`` in topic order (null if planning failed).

    The array size is bounded because all of a study's topics come from a single reply.
    """
    finding_cols = ["topic", "finding", "finding_usage"]
    study_cols = topics_df.drop("pos", "prompt", *finding_cols).columns
    findings_df = topics_df.groupBy(*study_cols).agg(
        collect_ordered_list("pos", struct(*finding_cols)).alias("findings")
    )
    return findings_df.withColumn(
        "findings", when(col("plan_error").isNull(), col("findings"))
    )


def plan_and_research(
    studies_df: DataFrame, model: PromptModel, step: StepRunner | None = None
) -> DataFrame:
    """Run the 'plan' and 'findings' steps. Evaluation is lazy if no ``step`` runner is given."""
    step = step or (lambda name, build: build())
    plans_df = step("plan", lambda: plan(studies_df, model))
    return step("findings", lambda: collect_findings(research_topics(plans_df, model)))


def synthesis_prompt(findings: Column | str) -> Column:
    """Build the prompt that asks for a recommendation on the study's question."""
    return render_template(SYNTHESIS_PROMPT, notes=format_findings(findings))


def synthesize(findings_df: DataFrame, model: PromptModel) -> DataFrame:
    """Add an ``answer`` for each study with complete findings, and a ``status`` for every study."""
    is_complete = forall(col("findings.finding"), isnotnull)
    answers_df = ask(
        findings_df, when(is_complete, synthesis_prompt("findings")), model, "answer"
    )
    status = (
        when(col("plan_error") == "no_reply", "no_plan")
        .when(col("plan_error").isNotNull(), "bad_plan")
        .when(~is_complete, "no_finding")
        .when(col("answer").isNull(), "no_answer")
        .otherwise("ok")
    )
    return answers_df.withColumn("status", status)


def research(
    runs: DataFrame, model: PromptModel, step: StepRunner | None = None
) -> DataFrame:
    """Group runs into studies, then plan, research and synthesize each study."""
    return synthesize(
        plan_and_research(group_runs_into_studies(runs), model, step), model
    )


def make_logging_runner(steps: DurableSteps) -> StepRunner:
    """Return a runner that persists each research step and logs its failed row count."""
    failure_conditions = {
        "runs": col("question").isNull(),
        "plan": col("plan_error").isNotNull(),
        "findings": exists(col("findings.finding"), isnull),
        "synthesis": col("status") == "no_answer",
    }
    return lambda name, build: steps.run(
        name, build, failures=count_if(failure_conditions[name])
    )


def run_durable_research(
    runs: DataFrame,
    model: PromptModel,
    steps: DurableSteps,
    stop_after_findings: bool = False,
) -> DataFrame:
    """Run the durable steps 'runs', 'plan', 'findings' and 'synthesis'; return the last output.

    The first step snapshots the input runs, so a resumed execution needs no input. The final step
    stores the output of ``add_run_results``.
    """
    step = make_logging_runner(steps)
    snapshot_df = step("runs", lambda: runs)
    findings_df = plan_and_research(group_runs_into_studies(snapshot_df), model, step)
    if stop_after_findings:
        return findings_df
    return step(
        "synthesis",
        lambda: add_run_results(snapshot_df, synthesize(findings_df, model)),
    )
