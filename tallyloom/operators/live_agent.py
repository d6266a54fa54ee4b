"""The tool loop against a live service, run within tasks and stored call by call.

A task takes each of its conversations from message to message, and carries the memory along. It
asks the model and runs the tools that are plain functions, and each outcome is in the journal
before its run goes on. A call is known by its place, (run, step, call_no), where the model's turn
is call 0. Whatever is stored for a place is replayed instead of done again.

Only a tool that works on tables, such as the corpus search, makes a conversation wait. Those calls
of all waiting conversations then run together, and another *pass* takes them on.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, takewhile
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from tallyloom.functions.replies import TOOL_USE
from tallyloom.operators.agent import MAX_REPLY_TOKENS, Agent, build_final_state, start
from tallyloom.operators.joins import force_shuffle_join, salted_lookup
from tallyloom.operators.memory import CHAT_ORDER
from tallyloom.operators.reuse import fingerprint, read_matching_rows
from tallyloom.operators.service import Ask, Service
from tallyloom.operators.tools import (
    UNKNOWN_TOOL,
    CallPlace,
    FunctionTool,
    TableTool,
    Tool,
    result_schema,
    run_tools,
)
from tallyloom.session import materialize
from tallyloom.sources.journal import Journal, TaskJournal
from tallyloom.sources.store import Buckets, StoredTable, Workspace

# Beside the fields that the loop reads, a block keeps all it came with as JSON text.
RAW_BLOCKS_TYPE = """array<struct<type:string, text:string, id:string, name:string, input:string,
    raw:string>>"""

CALL_POSITION_KEY = ["run_key", "step", "call_no"]
TOOL_CALL_SCHEMA = """run_key string, run_id bigint, step bigint, call_no bigint, block_no bigint,
    id string, name string, input string"""

# A turn has the model's name, and as its input the last message that it answers, in JSON.
CALL_LOG_SCHEMA = f"""{TOOL_CALL_SCHEMA}, stop_reason string, blocks {RAW_BLOCKS_TYPE}, attempts bigint, result string,
    faults array<string>, error string"""
PROGRESS_SCHEMA = f"conv_id bigint, run_id bigint, answer string, waiting array<struct<{TOOL_CALL_SCHEMA}>>"


@dataclass(frozen=True)
class LiveRunModel:
    """A ``RunModel`` that asks a service. Every turn and tool call is added to ``log``.

    Runs that have a ``conv_id`` are answered in the order of (sent_at, run_id), and each is shown
    all earlier messages and answers. A conversation must fit in a task, as it must in a request.
    A run with a null prompt is not sent, and so gets no reply.
    """

    service: Service
    log: StoredTable

    def finish(
        self, agent: Agent, runs: DataFrame, earlier: DataFrame | None = None
    ) -> DataFrame:
        journal, runs = self.recover(), start(agent, runs)
        pending = self._keyed(runs).withColumn("answer", lit(None).cast("string"))
        if "conv_id" not in runs.columns:
            pending = pending.withColumns({"conv_id": col("run_id"), "sent_at": lit(0)})
        pending = pending.select(
            "conv_id", *CHAT_ORDER, "prompt", "answer", "run_key", "max_turns"
        )
        if earlier is not None:
            said = self._keyed(earlier.withColumnRenamed("message", "prompt"))
            pending = pending.unionByName(said, allowMissingColumns=True)

        work = partial(_run_conversations, _Setup.of(agent, self.service))
        pending = materialize(pending)
        scratch = Workspace(runs.sparkSession).table("pending")
        while True:
            progress = journal.run(self._dealt(pending), work, PROGRESS_SCHEMA)[1]
            halted = progress.where(col("answer").isNull())
            if not (count := halted.count()):
                return self._state(agent, runs)
            outcomes = _run_table_tools(halted.select(inline("waiting")), agent.tools)
            self.log.append(outcomes, buckets=Buckets.for_keys("run_key", count))
            pending = scratch.replace(
                _get_pending_conversations(pending, progress, halted.select("conv_id"))
            )

    def recover(self) -> Journal:
        """Bring into ``log`` what a crashed execution had finished."""
        self.log.schema = CALL_LOG_SCHEMA
        return Journal(self.log, CALL_POSITION_KEY)

    def calls(self, runs: DataFrame) -> DataFrame:
        """Read the turns and tool calls stored so far for runs (run_id, prompt).

        A turn that the service failed to give is left out, so the next execution asks for it again.
        """
        stored = read_matching_rows(self.log, self._keyed(runs), ["run_key"])
        return stored.where((col("call_no") > 0) | col("error").isNull())

    def _keyed(self, runs: DataFrame) -> DataFrame:
        model = lit(self.service.model).alias("model")
        return runs.withColumn("run_key", fingerprint(model, "run_id", "prompt"))

    def _dealt(self, pending: DataFrame) -> DataFrame:
        calls = self.calls(pending.where(col("answer").isNull()))
        known = calls.groupBy("run_key").agg(collect_list(struct("*")).alias("known"))
        informed = pending.join(force_shuffle_join(known), "run_key", "left")
        return self.service.deal(informed, "conv_id").sortWithinPartitions(
            "conv_id", *CHAT_ORDER
        )

    def _state(self, agent: Agent, runs: DataFrame) -> DataFrame:
        calls = self.calls(runs)
        is_turn = col("call_no") == 0
        result = from_json("result", result_schema(runs.sparkSession, agent.tools))
        outcomes = calls.where(~is_turn).withColumn("result", result)
        return build_final_state(agent, runs, calls.where(is_turn), outcomes)


def _run_table_tools(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    outcomes = run_tools(calls, [tool for tool in tools if isinstance(tool, TableTool)])
    return outcomes.withColumn(
        "result", to_json("result", {"ignoreNullFields": "false"})
    )


def _get_pending_conversations(
    pending: DataFrame, progress: DataFrame, halted: DataFrame
) -> DataFrame:
    """Keep the conversations that wait, with the answers given so far."""
    unfinished = salted_lookup(pending, halted, ["conv_id"], "run_id", "left_semi")
    given = progress.select("run_id", col("answer").alias("given"))
    answered = unfinished.join(force_shuffle_join(given), "run_id", "left")
    return answered.withColumn("answer", coalesce("answer", "given")).drop("given")


@dataclass(frozen=True)
class _Setup:
    """What tasks know of an agent. ``tools`` has ``None`` for those that work on tables."""

    service: Service
    request: dict
    tools: dict[str, FunctionTool | None]
    stop_on_error: bool

    @classmethod
    def of(cls, agent: Agent, service: Service) -> "_Setup":
        schemas = [tool.schema for tool in agent.tools]
        request = {
            "system": agent.instructions,
            "tools": schemas,
            "max_tokens": MAX_REPLY_TOKENS,
        }
        tools = {
            own.name: own if isinstance(own, FunctionTool) else None
            for own in agent.tools
        }
        return cls(service, request, tools, agent.stop_on_error)

    def waits(self, call: dict) -> bool:
        return call["name"] in self.tools and self.tools[call["name"]] is None


def _run_conversations(
    setup: _Setup, rows: Iterator[dict], journal: TaskJournal
) -> Iterator[dict]:
    """Take a task's conversations as far as they go; report on every run that it works on."""
    recovered = defaultdict(list)
    for record in journal.earlier():
        recovered[record["run_key"]].append(record)

    async def take_on(ask: Ask, conversation: list[dict]) -> list[dict]:
        memory, progress = [], []
        for row in conversation:
            if (answer := row["answer"]) is None:
                known = [*(row["known"] or ()), *recovered.pop(row["run_key"], ())]
                answer, waiting = await _Run(setup, journal, ask, row, known).play(
                    memory
                )
                ids = {name: row[name] for name in ("conv_id", "run_id")}
                progress.append({**ids, "answer": answer, "waiting": waiting})
                if waiting:
                    break
            said = {"user": row["prompt"], "assistant": answer or None}
            memory += [
                _message(*entry) for entry in said.items() if entry[1] is not None
            ]
        return progress

    conversations = (list(own) for _, own in groupby(rows, itemgetter("conv_id")))
    return chain.from_iterable(setup.service.serve(conversations, take_on))


class _Run:
    """One run within a task."""

    def __init__(
        self,
        setup: _Setup,
        journal: TaskJournal,
        ask: Ask,
        row: dict,
        known: list[dict],
    ):
        self.setup = setup
        self.journal = journal
        self.ask = ask
        self.row = row
        self.known = {(record["step"], record["call_no"]): record for record in known}

    async def play(self, memory: list[dict]) -> tuple[str | None, list[dict]]:
        """Return the answer, which is empty without a final turn, or else the calls waited for."""
        if self.row["prompt"] is None:
            return "", []
        history = [_message("user", self.row["prompt"])]
        for step in range(1, self.row["max_turns"] + 1):
            turn = self.known.get((step, 0)) or await self._take_turn(
                step, [*memory, *history]
            )
            if turn["error"] is not None:
                break
            if turn["stop_reason"] != TOOL_USE:
                texts = (
                    own["text"]
                    for own in turn["blocks"]
                    if own and own["type"] == "text"
                )
                return "".join(filter(None, texts)), []

            calls, observed = self._calls_of(turn), []
            for at, call in enumerate(calls):
                outcome = self.known.get((step, call["call_no"]))
                if outcome is None and self.setup.waits(call):
                    return None, list(takewhile(self.setup.waits, calls[at:]))
                outcome = outcome or await self._run_tool(call)
                if outcome["error"] is not None and self.setup.stop_on_error:
                    return "", []
                observed.append(_tool_result_block(outcome))
            said = [block and json.loads(block["raw"]) for block in turn["blocks"]]
            history += [_message("assistant", said), _message("user", observed)]
        return "", []

    async def _take_turn(self, step: int, messages: list[dict]) -> dict:
        service = self.setup.service
        latest = json.dumps(messages[-1], ensure_ascii=False)
        request = service.request(self.row, **self.setup.request, messages=messages)
        turn, error, attempts = await self.ask(request, _parse_turn)
        call = {**self._place(step, 0), "name": service.model, "input": latest}
        return await self._keep(
            {**call, **(turn or {}), "error": error, "attempts": attempts}
        )

    async def _run_tool(self, call: dict) -> dict:
        tool = self.setup.tools.get(call["name"])
        if tool is None:
            return await self._keep(
                {**call, "result": "{}", "faults": [], "error": UNKNOWN_TOOL}
            )
        place = CallPlace(*(call[name] for name in CallPlace._fields))
        result, faults, error = await tool.call(call["input"], place)
        outcome = {
            "result": json.dumps({tool.name: result}),
            "faults": faults,
            "error": error,
        }
        return await self._keep({**call, **outcome})

    def _calls_of(self, turn: dict) -> list[dict]:
        asked = [
            (at, x)
            for at, x in enumerate(turn["blocks"])
            if x and x["type"] == TOOL_USE
        ]
        return [
            {**self._place(turn["step"], call_no), "block_no": block_no}
            | {name: block[name] for name in ("id", "name", "input")}
            for call_no, (block_no, block) in enumerate(asked, 1)
        ]

    def _place(self, step: int, call_no: int) -> dict:
        run = {name: self.row[name] for name in ("run_key", "run_id")}
        return {**run, "step": step, "call_no": call_no}

    async def _keep(self, record: dict) -> dict:
        await self.journal.keep(record)
        return record


def _message(role: str, content: str | list) -> dict:
    return {"role": role, "content": content}


def _parse_turn(response: dict) -> dict:
    def whole(block: dict) -> dict:
        given = block.get("input")
        text = given if given is None or isinstance(given, str) else json.dumps(given)
        fields = {name: block.get(name) for name in ("type", "text", "id", "name")}
        return {**fields, "input": text, "raw": json.dumps(block)}

    blocks = [None if block is None else whole(block) for block in response["content"]]
    return {"stop_reason": response["stop_reason"], "blocks": blocks}


def _tool_result_block(call: dict) -> dict:
    """Tell the model a call's result, or its error with the place of every fault."""
    failed = call["error"] is not None
    value = call["error"] if failed else json.loads(call["result"])[call["name"]]
    told = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    if call["faults"]:
        told += f" at {json.dumps(call['faults'], ensure_ascii=False)}"
    return {
        "type": "tool_result",
        "tool_use_id": call["id"],
        "content": told,
        "is_error": failed,
    }
