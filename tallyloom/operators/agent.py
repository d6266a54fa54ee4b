"""Agent tool-calling loop over a DataFrame of runs.

A run alternates between model turns and their tool calls until a turn is final, a reply is missing,
or it reaches ``max_turns``. When the model supplies turns as a table, the loop executes in
*passes*, each one Spark job over all open runs. A log already contains the later turns, so one pass
can cover many steps. A live model runs the loop inside Spark tasks; see ``live_agent``.

The model needs a run's full history, so each run's state is a single row, bounded by its turn
limit. The row contains the run's input columns, plus:

- ``status``: 'open', 'answered', 'no_reply', 'exhausted' or 'tool_error';
- ``turns``: the turns taken, as (step, final, text, calls, blocks);
- ``results``: the executed tool calls, as (step, block_no, id, name, input, result, error, faults).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    flatten,
    forall,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    signum,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import (
    last,
    coalesce_to_empty_array,
    collect_ordered_list,
)
from tallyloom.functions.replies import (
    is_final,
    message,
    extract_tool_calls,
    reply_text,
)
from tallyloom.operators.joins import force_shuffle_join, salted_lookup
from tallyloom.operators.reuse import read_matching_rows
from tallyloom.operators.tools import Tool, run_tools, get_result_value
from tallyloom.session import materialize
from tallyloom.sources.store import StoredTable

OPEN = "open"
ANSWERED = "answered"
NO_REPLY = "no_reply"
EXHAUSTED = "exhausted"
TOOL_ERROR = "tool_error"

# Failure messages for runs that end without a final turn.
MAX_STEPS_REACHED = "max steps reached"
REPLY_MISSING = "no reply"

# Maximum output tokens requested per model turn.
MAX_REPLY_TOKENS = 1024

RESULT_FIELDS = ["step", "block_no", "id", "name", "input", "result", "error", "faults"]
ALL_STEPS = range(1, 2**31 - 1)


@dataclass(frozen=True)
class Agent:
    """Agent instructions, tools and default turn limit, overridden by a run's ``max_turns``.

    A failed tool call is reported back to the model, or ends the run if ``stop_on_error`` is set.
    """

    instructions: str
    tools: Sequence[Tool]
    max_turns: int
    stop_on_error: bool = False


class TurnModel(Protocol):
    """A model that supplies turns for up to ``steps_per_pass`` steps at a time."""

    steps_per_pass: int

    def replies(self, agent: Agent, runs: DataFrame, steps: range) -> DataFrame:
        """Return replies (run_id, step, stop_reason, blocks) for the open runs at ``steps``.

        The caller deduplicates the rows and ignores those for other runs or steps.
        """


@runtime_checkable
class RunModel(Protocol):
    """A model that executes runs to completion, using conversation history as memory."""

    def finish(
        self, agent: Agent, runs: DataFrame, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Return each run's final state. ``earlier`` holds previously answered exchanges."""


@dataclass(frozen=True)
class RecordedTurnModel:
    """Replays turns from a log. ``steps_per_pass`` limits the turns collected per run in a pass."""

    log: DataFrame
    steps_per_pass: int = 1024

    def replies(self, agent: Agent, runs: DataFrame, steps: range) -> DataFrame:
        return self.log


def assign_turns(
    runs: DataFrame, replies: DataFrame, steps: range, first_step: Column
) -> DataFrame:
    """Set ``turns`` and ``status`` on runs (run_id, max_turns) from the replies within ``steps``.

    Each run resumes at its own ``first_step``, and stays open if that is beyond ``steps``.
    """
    is_final_turn = is_final("stop_reason")
    turn = struct(
        "step",
        is_final_turn.alias("final"),
        reply_text("blocks").alias("text"),
        extract_tool_calls(when(~is_final_turn, col("blocks"))).alias("calls"),
        "blocks",
    )
    turns_by_run = (
        replies.where(col("step").between(steps[0], steps[-1]))
        .groupBy("run_id")
        .agg(collect_ordered_list("step", turn).alias("turns"))
    )

    def is_reachable(candidate: Column, index: Column) -> Column:
        return (candidate["step"] == first_step + index) & (
            candidate["step"] <= col("max_turns")
        )

    remaining_turns = F.filter(
        coalesce_to_empty_array("turns"),
        lambda candidate: candidate["step"] >= first_step,
    )
    num_turns = array_size("turns")
    final_pos = array_position(col("turns.final"), True).cast("int")
    status = (
        when(final_pos > 0, ANSWERED)
        .when(first_step + num_turns > col("max_turns"), EXHAUSTED)
        .when(first_step + num_turns <= steps[-1], NO_REPLY)
        .otherwise(OPEN)
    )
    truncated_turns = F.slice(
        "turns", 1, when(final_pos > 0, final_pos).otherwise(num_turns)
    )
    return (
        runs.join(force_shuffle_join(turns_by_run), "run_id", "left")
        .withColumn("turns", F.filter(remaining_turns, is_reachable))
        .withColumns({"turns": truncated_turns, "status": status})
    )


def add_logged_turns(runs: DataFrame, log: DataFrame, max_turns: int) -> DataFrame:
    """Add each run's ``turns`` and ``status`` from a log, without executing tools."""
    runs_with_limit = runs.withColumn("max_turns", lit(max_turns))
    return assign_turns(runs_with_limit, log, range(1, max_turns + 1), lit(1))


def get_logged_calls(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return all logged tool calls for ``runs``, including calls that a run would never reach."""
    requests = (
        log.where(~is_final("stop_reason"))
        .select("run_id", "step", "blocks")
        .distinct()
    )
    matched = salted_lookup(
        requests, runs.select("run_id"), ["run_id"], "step", "left_semi"
    )
    return matched.select("run_id", "step", inline(extract_tool_calls("blocks")))


def start(agent: Agent, runs: DataFrame) -> DataFrame:
    """Initialize the state columns for runs (run_id, prompt, and optionally max_turns)."""
    run_limit = col("max_turns") if "max_turns" in runs.columns else lit(None)
    limit = coalesce(run_limit, lit(agent.max_turns))
    state = {
        "max_turns": limit,
        "status": lit(OPEN),
        "turns": array(),
        "results": array(),
    }
    return runs.withColumns(state)


def advance_runs(
    agent: Agent, runs: DataFrame, replies: DataFrame, steps: range
) -> DataFrame:
    """Execute one pass over the open runs and return their state after ``steps``."""
    history_cols = {"turns": "_earlier_turns", "results": "_earlier_results"}
    first_step = array_size("_earlier_turns") + 1
    state = assign_turns(
        runs.withColumnsRenamed(history_cols), replies, steps, first_step
    )
    state = _run_tool_calls(state, agent.tools)
    if agent.stop_on_error:
        state = _truncate_at_first_error(state)
    merged_cols = {
        name: concat(history_col, name) for name, history_col in history_cols.items()
    }
    return state.withColumns(merged_cols).drop(*history_cols.values())


def replay_runs(agent: Agent, runs: DataFrame, log: DataFrame) -> DataFrame:
    """Replay a log up to the agent's turn limit and return each run's state without storing it."""
    return advance_runs(agent, start(agent, runs), log, range(1, agent.max_turns + 1))


def build_final_state(
    agent: Agent, runs: DataFrame, replies: DataFrame, calls: DataFrame
) -> DataFrame:
    """Build the state of initialized runs from their replies and already executed tool calls."""
    results_by_run = calls.groupBy("run_id").agg(_collect_ordered_results())
    state = assign_turns(runs.drop("turns", "results"), replies, ALL_STEPS, lit(1))
    state = state.join(force_shuffle_join(results_by_run), "run_id", "left")
    state = state.withColumn("results", coalesce_to_empty_array("results"))
    return _truncate_at_first_error(state) if agent.stop_on_error else state


def _run_tool_calls(runs: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Explode the tool calls in ``turns``, execute them, and collect each run's ``results``."""

    def index_calls(turn: Column) -> Column:
        def add_position(call: Column, index: Column) -> Column:
            return call.withField("step", turn["step"]).withField("call_no", index + 1)

        return transform(turn["calls"], add_position)

    call = posexplode_outer(flatten(transform("turns", index_calls))).alias(
        "position", "call"
    )
    # Carry the run's columns on its first exploded row to avoid joining them back.
    run = when(zeroifnull("position") == 0, struct(*runs.columns)).alias("run")
    calls = runs.select("*", call).select("run_id", run, "call.*")
    return (
        run_tools(calls, tools)
        .groupBy("run_id")
        .agg(
            any_value("run", ignoreNulls=True).alias("run"), _collect_ordered_results()
        )
        .select("run.*", "results")
    )


def _collect_ordered_results() -> Column:
    """Collect a run's calls into an array sorted by (step, block_no).

    A custom comparator is needed because a result may contain a map, which is not orderable.
    """

    def compare(a: Column, b: Column) -> Column:
        step_sign, block_sign = (
            signum(a[name] - b[name]) for name in ("step", "block_no")
        )
        return (2 * step_sign + block_sign).cast("int")

    calls = collect_list(when(col("step").isNotNull(), struct(*RESULT_FIELDS)))
    return array_sort(calls, compare).alias("results")


def _truncate_at_first_error(state: DataFrame) -> DataFrame:
    error_pos = array_position(transform(col("results.error"), isnotnull), True).cast(
        "int"
    )
    failed_step = element_at("results", col("_failed_at"))["step"]
    truncated = {
        "results": F.slice("results", 1, col("_failed_at")),
        "turns": F.filter("turns", lambda turn: turn["step"] <= failed_step),
        "status": lit(TOOL_ERROR),
    }
    has_error = col("_failed_at") > 0
    return (
        state.withColumn("_failed_at", error_pos)
        .withColumns(
            {
                name: when(has_error, truncated[name]).otherwise(col(name))
                for name in truncated
            }
        )
        .drop("_failed_at")
    )


@dataclass(frozen=True)
class AgentLoop:
    """Runs an agent, checkpointing the state of the open runs to ``passes`` after every pass.

    Each pass starts from the previous checkpoint. This keeps query plans short and lets a new loop
    resume from the same table without repeating a turn or a tool call.
    """

    agent: Agent
    model: TurnModel | RunModel
    passes: StoredTable

    @property
    def reads_memory(self) -> bool:
        """Whether the model receives the conversation history preceding each run."""
        return isinstance(self.model, RunModel)

    def run(
        self,
        runs: DataFrame,
        max_passes: int | None = None,
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Execute ``runs``, resuming from any checkpoints, and return their state.

        ``max_passes`` stops a ``TurnModel`` loop early, leaving runs open for a later call.
        A ``RunModel`` also receives the ``earlier`` exchanges as conversation history.
        """
        if self.reads_memory:
            return self.passes.append(self.model.finish(self.agent, runs, earlier))
        if not self.passes.commits:
            return self._loop(start(self.agent, runs), 1, max_passes)
        open_runs = self.restore(runs).where(col("status") == OPEN)
        if step := _next_step(open_runs):
            self._loop(open_runs, step, max_passes)
        return self.stored(runs)

    def resume(self) -> DataFrame:
        """Finish all runs checkpointed as open and return the state of every stored run."""
        open_runs = materialize(self.stored().where(col("status") == OPEN))
        if step := _next_step(open_runs):
            self._loop(open_runs, step, None)
        return self.stored()

    def restore(self, runs: DataFrame) -> DataFrame:
        """Load or initialize the state of ``runs``, reopening any with status 'no_reply'."""
        initial = start(self.agent, runs)
        if not self.passes.commits:
            return initial
        restored = self.stored(runs).replace(NO_REPLY, OPEN, ["status"])
        return materialize(
            restored.unionByName(initial.join(restored, "run_id", "left_anti"))
        )

    def stored(self, runs: DataFrame | None = None) -> DataFrame:
        """Return the latest checkpointed state of ``runs``, or of all runs if omitted."""
        rows = (
            self.passes.read()
            if runs is None
            else read_matching_rows(self.passes, runs, ["run_id"])
        )
        # Break ties on turn count by status, which progresses from open to no_reply to terminal.
        progress = array_size("turns"), col("status") != OPEN, col("status") != NO_REPLY
        latest_first = Window.partitionBy("run_id").orderBy(*map(desc, progress))
        ranked = rows.withColumn("_age", row_number().over(latest_first))
        return ranked.where(col("_age") == 1).drop("_age")

    def _loop(self, runs: DataFrame, step: int, max_passes: int | None) -> DataFrame:
        finished_dfs = []
        for _ in count() if max_passes is None else range(max_passes):
            steps = range(step, step + self.model.steps_per_pass)
            awaiting_reply = runs.where(
                array_size("turns") < least("max_turns", lit(steps[-1]))
            )
            replies = self.model.replies(self.agent, awaiting_reply, steps)
            state = self.passes.append(advance_runs(self.agent, runs, replies, steps))
            finished_dfs.append(state.where(col("status") != OPEN))
            runs = state.where(col("status") == OPEN)
            if not (step := _next_step(runs)):
                return reduce(DataFrame.unionByName, finished_dfs)
        return reduce(DataFrame.unionByName, finished_dfs, runs)


def _next_step(open_runs: DataFrame) -> int | None:
    """Return the earliest next step across the open runs, or None if there are none."""
    return open_runs.agg(F.min(array_size("turns")) + 1).first()[0]


def final_text() -> Column:
    """Return the text of a run's final turn, or null if it has none."""
    return when(col("status") == ANSWERED, last("turns")["text"])


def answer() -> Column:
    """Return a run's final text, ``MAX_STEPS_REACHED`` if it hit its turn limit, or null."""
    return when(col("status") == EXHAUSTED, MAX_STEPS_REACHED).otherwise(final_text())


def failure() -> Column:
    """Return the failure message for a missing reply or exhausted turn limit, otherwise null."""
    status = col("status")
    return when(status == NO_REPLY, REPLY_MISSING).when(
        status == EXHAUSTED, MAX_STEPS_REACHED
    )


def successful_tool_results(*tool_names: str) -> Column:
    """Return the results of a run's successful calls to the given tools, in call order."""
    succeeded = F.filter(
        "results", lambda call: call["error"].isNull() & call["name"].isin(*tool_names)
    )
    return transform(
        succeeded, lambda call: get_result_value(call["result"], tool_names)
    )


def build_transcripts(state: DataFrame, tool_names: Sequence[str]) -> DataFrame:
    """Return one row per message: each run's prompt, then each tool-calling turn and its results.

    The final turn is omitted because it is the run's answer. A turn's results message is omitted
    if any of its calls failed.
    """

    def build_message(
        message_no: Column, role: str, content: Column, ids: Column, values: Column
    ) -> Column:
        return struct(
            message_no.cast("long").alias("message_no"),
            lit(role).alias("role"),
            content.cast("string").alias("content"),
            ids.alias("tool_use_ids"),
            values.alias("results"),
        )

    def build_exchange(turn: Column) -> Column:
        ids = turn["calls"]["id"]
        calls = F.filter("results", lambda call: call["step"] == turn["step"])
        request = build_message(
            2 * turn["step"] - 1, "assistant", turn["text"], ids, array()
        )
        values = transform(
            calls, lambda call: get_result_value(call["result"], tool_names)
        )
        observation = build_message(2 * turn["step"], "user", lit(None), ids, values)
        return array(request, when(forall(calls["error"], isnull), observation))

    prompt_message = build_message(lit(0), "user", col("prompt"), array(), array())
    exchanges = transform(
        F.filter("turns", lambda turn: ~turn["final"]), build_exchange
    )
    messages = concat(array(prompt_message), array_compact(flatten(exchanges)))
    return state.select("run_id", inline(messages))


def build_request_messages(tool_names: Sequence[str]) -> Column:
    """Build the messages (role, content) that request the next turn of an unfinished run.

    The prompt comes first, followed by each turn's original content blocks and its tool results.
    """

    def build_block(**fields: Column) -> Column:
        names = ("type", "text", "id", "name", "input", "result")
        return struct(*(fields.get(name, lit(None)).alias(name) for name in names))

    def build_exchange(turn: Column) -> Column:
        def build_result_block(call: Column) -> Column:
            result = get_result_value(call["result"], tool_names)
            return build_block(type=lit("tool_result"), id=call["id"], result=result)

        assistant_blocks = transform(
            coalesce_to_empty_array(turn["blocks"]),
            lambda b: b.withField("result", lit(None)),
        )
        calls = F.filter("results", lambda call: call["step"] == turn["step"])
        return array(
            message("assistant", assistant_blocks),
            message("user", transform(calls, build_result_block)),
        )

    prompt_message = message(
        "user", array(build_block(type=lit("text"), text=col("prompt")))
    )
    return concat(array(prompt_message), flatten(transform("turns", build_exchange)))
