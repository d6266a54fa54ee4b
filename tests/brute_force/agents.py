import math
import re
import zlib
from collections import Counter

from tests.brute_force.common import (
    as_double,
    default,
    group_by,
    is_number,
    is_string,
    job,
    deduplicate,
    parse_strict_json,
)
from tests.brute_force.search import make_search_fn

FAILURE_REASONS = {
    "answered": "",
    "no_reply": "no reply",
    "exhausted": "max steps reached",
}


def blocks(reply, block_type):
    return [
        block for block in reply.blocks or [] if block and block["type"] == block_type
    ]


def text(reply):
    return "".join(block["text"] or "" for block in blocks(reply, "text"))


def calls(reply):
    return blocks(reply, "tool_use")


def index_agent_replies(t):
    return {(reply.run_id, reply.step): reply for reply in t.agent_replies}


class AgentRunReplay:
    """An agent run replayed from the reply log, ignoring tool results."""

    def __init__(self, reply_log, run_id, limit):
        self.asking = []
        self.final = None
        self.status = "exhausted"
        for step in range(1, limit + 1):
            reply = reply_log.get((run_id, step))
            if reply is None or reply.stop_reason != "tool_use":
                self.final = reply
                self.status = "answered" if reply else "no_reply"
                break
            self.asking.append(reply)
        self.turns = len(self.asking) + bool(self.final)
        self.calls = [call for reply in self.asking for call in calls(reply)]
        self.summary = text(self.final) if self.final else ""
        self.error = FAILURE_REASONS[self.status]
        self.answer = None if self.status == "no_reply" else self.summary or self.error


def calculate(call):
    args = parse_strict_json(call["input"])
    if type(args) is not dict or set(args) != {"a", "b"}:
        return None
    if not all(map(is_number, args.values())):
        return None
    a, b = as_double(args["a"]), as_double(args["b"])
    return {"add": a + b, "multiply": a * b}.get(call["name"])


def values(replay):
    return [value for value in map(calculate, replay.calls) if value is not None]


def calculator_walks(t, limit=None):
    reply_log = index_agent_replies(t)
    requests = (r for r in t.agent_requests if r.entry == "calculator")
    return [
        (r, AgentRunReplay(reply_log, r.run_id, limit or default(r.max_steps, 5)))
        for r in requests
    ]


def chat_walks(t, limit=8):
    reply_log = index_agent_replies(t)
    messages = (m for m in deduplicate(t.chat_messages) if m.message is not None)
    sorted_messages = sorted(messages, key=lambda m: (m.sent_at, m.run_id))
    return [(m, AgentRunReplay(reply_log, m.run_id, limit)) for m in sorted_messages]


def search_arguments(call):
    args = parse_strict_json(call["input"])
    if call["name"] != "search_docs" or type(args) is not dict:
        return None
    query = args.pop("query", None)
    limit = args.pop("max_results", None)
    is_valid = not args and is_string(query) and (limit is None or type(limit) is int)
    return (query, limit) if is_valid else None


def search_results(replay, search):
    return [search(*args) for args in map(search_arguments, replay.calls) if args]


@job
def calculator_agent_job(t):
    for r, replay in calculator_walks(t):
        results = []
        outcome = (replay.status, replay.answer, replay.turns)
        for step, call in (
            (reply.step, call) for reply in replay.asking for call in calls(reply)
        ):
            if calculate(call) is None:
                outcome = "tool_error", None, step
                break
            results.append(calculate(call))
        yield r.run_id, *outcome, len(results), results[-1] if results else None


@job
def agent_transcripts(t):
    for r, replay in calculator_walks(t):
        yield r.run_id, 0, "user", r.question, [], []
        for reply in replay.asking:
            call_ids = [c["id"] for c in calls(reply)]
            results = [calculate(c) for c in calls(reply)]
            yield r.run_id, 2 * reply.step - 1, "assistant", text(reply), call_ids, []
            if None in results:
                break
            yield r.run_id, 2 * reply.step, "user", None, call_ids, results


@job
def calculator_packaged_agent_job(t):
    for r, replay in calculator_walks(t, 6):
        counts = (
            replay.turns,
            len(replay.calls),
            len(replay.calls) - len(values(replay)),
        )
        yield r.run_id, replay.summary, replay.error, replay.summary or replay.error, *counts


@job
def agent_loop_resume(t):
    for (r, initial), (_, resumed) in zip(
        calculator_walks(t, 2), calculator_walks(t, 6)
    ):
        turns = initial.turns, resumed.turns - initial.turns
        yield r.run_id, len(
            initial.asking
        ) == 2, *turns, resumed.status, resumed.answer, values(resumed)


@job
def tool_call_results(t):
    run_ids = {r.run_id for r in t.agent_requests if r.entry == "calculator"}
    replies = (
        r
        for r in index_agent_replies(t).values()
        if r.run_id in run_ids and r.stop_reason == "tool_use"
    )
    for reply in replies:
        for block_no, block in enumerate(reply.blocks or []):
            if block and block["type"] == "tool_use":
                value = calculate(block)
                error = (
                    "bad arguments"
                    if block["name"] in ("add", "multiply")
                    else "unknown tool"
                )
                outcome = value, error if value is None else None
                yield reply.run_id, reply.step, block_no, block["id"], block[
                    "name"
                ], *outcome


@job
def calculator_grounding_audit(t):
    for r, replay in calculator_walks(t, 6):
        if not replay.final:
            continue
        numbers = re.findall(
            r"-?\d+\.\d+|-?\d+", replay.summary.replace(",", ""), re.ASCII
        )
        result = [None, *values(replay)][-1]
        stated = [None, *map(float, numbers)][-1]
        if result is None or stated is None:
            verdict = "no_tools" if result is None else "no_number"
        elif math.isfinite(result + stated) and abs(result - stated) <= 1e-6 * max(
            1, abs(result)
        ):
            verdict = "grounded"
        else:
            verdict = "mismatch"
        yield r.run_id, result, stated, verdict


@job
def agent_step_budgets(t):
    for agent, replay_fn in (("calculator", calculator_walks), ("chat", chat_walks)):
        for budget in range(1, 13):
            replays = [replay for _, replay in replay_fn(t, budget)]
            status_counts = Counter(replay.status for replay in replays)
            turns = sum(replay.turns for replay in replays)
            yield agent, budget, status_counts["answered"], status_counts[
                "no_reply"
            ], status_counts["exhausted"], turns


@job
def stream_agent_progress(t):
    reply_log = index_agent_replies(t)
    for run_id, reply_count in Counter(run_id for run_id, _ in reply_log).items():
        replay = AgentRunReplay(reply_log, run_id, reply_count + 1)
        status = "answered" if replay.final else "waiting"
        yield run_id, status, replay.turns, reply_count - replay.turns, len(
            replay.calls
        ), replay.answer


@job
def stream_chat_answers(t):
    search = make_search_fn(t)
    for m, replay in chat_walks(t):
        doc_ids = [d.doc_id for hits in search_results(replay, search) for d in hits]
        yield m.run_id, m.conv_id, replay.summary, replay.error, replay.turns, doc_ids
    for m in deduplicate(t.chat_messages):
        if m.message is None:
            yield m.run_id, m.conv_id, "", "null input", 0, []


@job
def docs_chat_job(t):
    message_counts, prior_counts = Counter(), {}
    for m in sorted(deduplicate(t.chat_messages), key=lambda m: (m.sent_at, m.run_id)):
        prior_counts[m.run_id] = message_counts[m.conv_id]
        message_counts[m.conv_id] += m.message is not None
    return (
        (*row, [], "", doc_ids, prior_counts[row[0]])
        for *row, doc_ids in stream_chat_answers(t)
    )


@job
def chat_citation_audit(t):
    search = make_search_fn(t)
    for m, replay in chat_walks(t):
        if not replay.final:
            continue
        results = list(search_results(replay, search))
        retrieved_docs = {d for hits in results for d in hits}
        cited_ids = sorted(
            d.doc_id
            for d in retrieved_docs
            if d.title and d.title.lower() in replay.summary.lower()
        )
        checks = {"no_search": results, "no_hits": retrieved_docs, "uncited": cited_ids}
        verdict = next((name for name, found in checks.items() if not found), "cited")
        yield m.run_id, len(results), len(retrieved_docs), cited_ids, verdict


@job
def chat_event_export(t):
    for m, replay in chat_walks(t):
        events = [("message", None, m.message)]
        events += [("tool_call", call["name"], call["input"]) for call in replay.calls]
        events += [
            (
                ("answer", None, replay.summary)
                if replay.final
                else ("error", None, replay.error)
            )
        ]
        yield from (
            (m.run_id, event_no, m.conv_id, *event)
            for event_no, event in enumerate(events)
        )


@job
def chat_recent_memory(t):
    for conv_id, runs in group_by(chat_walks(t), lambda run: run[0].conv_id).items():
        for position, (m, _) in enumerate(runs):
            memory = []
            for previous, replay in runs[max(position - 10, 0) : position]:
                memory.append(("user", previous.message))
                if replay.summary:
                    memory.append(("assistant", replay.summary))
            yield m.run_id, conv_id, memory


@job
def stream_chat_memory(t):
    valid_messages = (m for m in deduplicate(t.chat_messages) if m.message is not None)
    for conv_id, messages in group_by(valid_messages, lambda m: m.conv_id).items():
        messages.sort(key=lambda m: (m.sent_at, m.run_id))
        yield conv_id, len(messages), [(m.run_id, m.message) for m in messages[-20:]]


@job
def conversation_memory(t):
    def sort_key(m):
        return (
            m.turn,
            m.role is not None,
            m.role or "",
            m.text is not None,
            m.text or "",
        )

    rows = sorted({m for m in t.conversations if m.turn is not None}, key=sort_key)
    for conv_id, messages in group_by(rows, lambda m: m.conv_id).items():
        for message_no, m in enumerate(messages):
            if m.role == "user":
                yield conv_id, message_no, m.text, [
                    (prev.role, prev.text) for prev in messages[:message_no]
                ]


@job
def conversation_sliding_memory(t):
    return ((*row, memory[-20:]) for *row, memory in conversation_memory(t))


@job
def tool_usage_report(t):
    agents = {
        "calculator": (
            {r.run_id for r, _ in calculator_walks(t)},
            ["add", "multiply"],
            calculate,
        ),
        "chat": (
            {m.run_id for m, _ in chat_walks(t)},
            ["search_docs"],
            search_arguments,
        ),
    }
    usage_rows = []
    for agent, (run_ids, tools, parse_call) in agents.items():
        replies = (
            r
            for r in index_agent_replies(t).values()
            if r.run_id in run_ids and r.stop_reason == "tool_use"
        )
        for run_id, call in (
            (reply.run_id, call) for reply in replies for call in calls(reply)
        ):
            error = "bad arguments" if call["name"] in tools else "unknown tool"
            usage_rows.append(
                (
                    agent,
                    call["name"],
                    error if parse_call(call) is None else "ok",
                    run_id,
                )
            )
    for key, rows in group_by(usage_rows, lambda row: row[:3]).items():
        yield *key, len(rows), len(set(rows))


@job
def chat_dialogue_job(t):
    for conv_id, runs in group_by(chat_walks(t), lambda run: run[0].conv_id).items():
        lines, answer_count = [], 0
        for m, replay in runs:
            memory = "".join(lines).encode()
            sizes = len(lines), answer_count, len(memory)
            yield m.run_id, conv_id, replay.summary, *sizes, zlib.crc32(memory)
            lines.append(f"user: {m.message}\n")
            if replay.summary:
                lines.append(f"assistant: {replay.summary}\n")
                answer_count += 1


@job
def function_tool_agent_job(t):
    search = make_search_fn(t)

    def execute_tool(call):
        args = parse_strict_json(call["input"])
        if calculate(call) is not None:
            return calculate(call), None, None
        if search_arguments(call):
            return (
                None,
                [(d.title, d.body) for d in search(*search_arguments(call))],
                None,
            )
        if call["name"] not in ("add", "multiply", "search_docs", "open_page"):
            return None, None, "unknown tool"
        is_query = (
            type(args) is dict and set(args) == {"query"} and is_string(args["query"])
        )
        is_valid_open_page = call["name"] == "open_page" and is_query
        return None, None, "offline" if is_valid_open_page else "bad arguments"

    for agent, replays in (
        ("calculator", calculator_walks(t, 6)),
        ("chat", chat_walks(t)),
    ):
        for reply in (reply for _, replay in replays for reply in replay.asking):
            for block_no, block in enumerate(reply.blocks or []):
                if block and block["type"] == "tool_use":
                    yield agent, reply.run_id, reply.step, block_no, block[
                        "name"
                    ], *execute_tool(block)


@job
def agent_pending_turns(t):
    fields = ["type", "text", "id", "name", "input", "result"]
    for r, replay in calculator_walks(t):
        if replay.status != "no_reply" or None in map(calculate, replay.calls):
            continue
        messages = [("user", [{"type": "text", "text": r.question}])]
        for reply in replay.asking:
            results = [
                {"type": "tool_result", "id": call["id"], "result": calculate(call)}
                for call in calls(reply)
            ]
            messages += [("assistant", reply.blocks or []), ("user", results)]
        for message_no, (role, content) in enumerate(messages):
            for block_no, block in enumerate(content):
                row_key = r.run_id, message_no, block_no, replay.turns + 1
                yield *row_key, role, *map((block or {}).get, fields)


@job
def agent_crash_replay_job(t):
    for r, replay in calculator_walks(t, 6):
        for reply in filter(None, [*replay.asking, replay.final]):
            yield r.run_id, reply.step, 0, text(reply), None, None, None
        for reply in replay.asking:
            for call_no, call in enumerate(calls(reply), 1):
                error = (
                    "bad arguments"
                    if call["name"] in ("add", "multiply")
                    else "unknown tool"
                )
                outcome = calculate(call), error if calculate(call) is None else None
                yield r.run_id, reply.step, call_no, None, call["name"], *outcome
