import hashlib
from collections import Counter
from itertools import takewhile

from tests.brute_force.calls import first_replied_calls, tokens
from tests.brute_force.common import (
    default,
    group_by,
    is_list_of,
    is_string,
    job,
    deduplicate,
    parse_strict_json,
)


def sha256(prompt):
    return hashlib.sha256(prompt.encode()).hexdigest()


def brief_prompt(topic):
    return f"In two sentences, why do {topic} belong on a workflow engine?"


def plan_prompt(question, num_topics):
    return (
        f"List exactly {default(num_topics, 3)} short research sub-topics for: {question}. "
        "Reply as a JSON array of strings, nothing else."
    )


def finding_prompt(topic):
    return f"In 3 sentences, give the key facts a decision-maker needs on: {topic}"


def notes(findings):
    return "\n".join("- %s: %s" % pair for pair in findings)


def synthesis_prompt(question, findings):
    return (
        f"Question: {question}\nFindings:\n{notes(findings)}\n\n"
        "Write a 4-sentence recommendation grounded in the findings."
    )


def extract_bracketed_text(reply):
    start, end = reply.find("["), reply.rfind("]")
    return reply[start : end + 1] if 0 <= start < end else None


class ResearchRun:
    """A research request replayed from the call log until it completes or cannot continue."""

    def __init__(self, request, first_calls):
        self.request = request
        self.run_id = request.run_id
        self.question = request.question
        self.topics = self.listed = self.pairs = self.answer = self.plan_error = None
        self.firsts = first_calls
        self.calls = []
        self.pending = set()
        self.status = "bad_input" if self.question is None else self.research()

    def ask(self, stage, prompt):
        if call := self.firsts.get(sha256(prompt)):
            self.calls.append(call)
            return call.reply
        self.pending.add((stage, prompt))
        return None

    def plan(self):
        reply = self.ask("plan", plan_prompt(self.question, self.request.n))
        if reply is None:
            return "no_reply"
        if extract_bracketed_text(reply) is None:
            return "no_brackets"
        parsed = parse_strict_json(extract_bracketed_text(reply))
        if type(parsed) is not list:
            return "bad_json"
        self.listed, topics = len(parsed), parsed[: default(self.request.n, 3)]
        if not is_list_of(topics, is_string):
            return "not_strings"
        self.topics = topics
        return None

    def research(self):
        self.plan_error = self.plan()
        if self.plan_error:
            return "no_plan" if self.plan_error == "no_reply" else "bad_plan"
        self.pairs = [
            (topic, self.ask("finding", finding_prompt(topic))) for topic in self.topics
        ]
        if self.pending:
            return "no_finding"
        self.answer = self.ask("synthesis", synthesis_prompt(self.question, self.pairs))
        return "no_answer" if self.pending else "ok"


def replay_research_runs(t):
    first_calls = first_replied_calls(t)
    return [
        ResearchRun(request, first_calls)
        for request in t.agent_requests
        if request.entry == "research"
    ]


def asked(t):
    return [run for run in replay_research_runs(t) if run.question is not None]


def runs_with_plan(t):
    return [run for run in replay_research_runs(t) if run.topics is not None]


def answered(t):
    return [run for run in replay_research_runs(t) if run.status == "ok"]


@job
def topic_brief_job(t):
    first_calls = first_replied_calls(t)
    for r in (r for r in t.agent_requests if r.entry == "brief"):
        if r.topic is None:
            yield r.run_id, None, "bad_input", None
        elif call := first_calls.get(sha256(brief_prompt(r.topic))):
            yield r.run_id, r.topic, "ok", call.reply
        else:
            yield r.run_id, r.topic, "no_reply", None


@job
def prompt_batch_export(t):
    initial_prompts = [
        ("plan", plan_prompt(r.question, r.request.n), r.run_id) for r in asked(t)
    ]
    briefs = (r for r in t.agent_requests if r.entry == "brief" and r.topic is not None)
    initial_prompts += [("brief", brief_prompt(r.topic), r.run_id) for r in briefs]
    for (stage, prompt), rows in group_by(initial_prompts, lambda row: row[:2]).items():
        yield sha256(prompt), stage, prompt, len(rows), min(rows)[2]


@job
def research_job(t):
    return (
        (r.run_id, r.question, r.status, r.topics, r.answer)
        for r in replay_research_runs(t)
    )


@job
def stream_research_answers(t):
    return ((r.run_id, r.status, r.pairs, r.answer) for r in replay_research_runs(t))


@job
def plan_topics(t):
    return ((r.run_id, r.topics, r.listed, r.plan_error) for r in asked(t))


@job
def topic_findings(t):
    for r in runs_with_plan(t):
        for pos, (topic, finding) in enumerate(r.pairs):
            error = "no reply" if finding is None else None
            yield r.run_id, pos, topic, finding_prompt(topic), finding, error


@job
def synthesis_prompts(t):
    for r in runs_with_plan(t):
        findings = list(takewhile(lambda pair: pair[1] is not None, r.pairs))
        prompt = synthesis_prompt(r.question, findings)
        yield r.run_id, len(findings), findings == r.pairs, notes(findings), prompt


@job
def research_html_reports(t):
    for r in answered(t):
        sections = "".join("<h3>%s</h3><p>%s</p>" % pair for pair in r.pairs)
        html = f"<h2>{r.question}</h2>{sections}<hr><h3>Recommendation</h3><p>{r.answer}</p>"
        yield r.run_id, len(r.pairs), html


@job
def research_pending_prompts(t):
    call_counts = Counter(call.prompt_sha256 for call in deduplicate(t.model_calls))
    for (stage, prompt), run_count in Counter(
        pending for r in asked(t) for pending in r.pending
    ).items():
        yield sha256(prompt), stage, prompt, run_count, call_counts[sha256(prompt)]


@job
def research_answer_upsert(t):
    for question, runs in group_by(answered(t), lambda r: r.question).items():
        latest = max(runs, key=lambda r: (r.request.submitted_at, r.run_id))
        yield question, latest.run_id, latest.topics, latest.answer, len(runs)


@job
def research_run_costs(t):
    for r in answered(t):
        latencies = [call.latency_ms or 0 for call in r.calls]
        token_totals = sum(c.input_tokens or 0 for c in r.calls), sum(
            c.output_tokens or 0 for c in r.calls
        )
        parallel_latency = (
            latencies[0] + max(latencies[1:-1], default=0) + latencies[-1]
        )
        yield r.run_id, len(r.calls), *token_totals, sum(latencies), parallel_latency


@job
def research_resume(t):
    status_counts = Counter(r.status for r in asked(t))
    findings = [finding for r in runs_with_plan(t) for _, finding in r.pairs]
    yield "plan", status_counts.total(), status_counts["no_plan"] + status_counts[
        "bad_plan"
    ], True
    yield "findings", len(findings), findings.count(None), True
    yield "synthesis", status_counts["ok"] + status_counts["no_answer"], status_counts[
        "no_answer"
    ], False


@job
def plan_reply_audit(t):
    requested_counts = {
        sha256(plan_prompt(r.question, r.request.n)): r.request.n for r in asked(t)
    }

    def classify_reply(call):
        text = extract_bracketed_text(call.reply)
        if not is_list_of(parse_strict_json(text), is_string):
            return "unreadable"
        if len(parse_strict_json(text)) != default(
            requested_counts[call.prompt_sha256], 3
        ):
            return "wrong_count"
        return (
            "extra_text"
            if set(call.reply.replace(text, "")) - set(" \t\n\r")
            else "exact"
        )

    plan_calls = (
        c
        for c in deduplicate(t.model_calls)
        if c.reply is not None and c.prompt_sha256 in requested_counts
    )
    for model, calls in group_by(plan_calls, lambda c: c.model_name).items():
        for verdict, count in Counter(map(classify_reply, calls)).items():
            yield model, verdict, count, count / len(calls)


@job
def shared_research_topics(t):
    first_calls = first_replied_calls(t)
    rows_by_topic = group_by(
        ((topic, r) for r in runs_with_plan(t) for topic in r.topics),
        lambda row: row[0],
    )
    for topic, rows in rows_by_topic.items():
        run_ids = {r.run_id for _, r in rows}
        questions = {r.question for _, r in rows}
        call = first_calls.get(sha256(finding_prompt(topic)))
        calls_saved = len(rows) - 1
        if len(run_ids) > 1:
            yield topic, len(run_ids), len(questions), calls_saved, (
                calls_saved * tokens(call) if call else None
            )


@job
def durable_completion_job(t):
    prompt_keys = [row[0] for row in prompt_batch_export(t)]
    for model in ("lm-small", "lm-medium"):
        model_calls = (
            c for c in reversed(deduplicate(t.model_calls)) if c.model_name == model
        )
        replies = {c.prompt_sha256: c.reply for c in model_calls if c.reply is not None}
        for key in prompt_keys:
            yield key, model, replies.get(key), None if key in replies else "no reply"


@job
def research_trace_job(t):
    for run in asked(t):
        steps = [("plan", run.question, plan_prompt(run.question, run.request.n))]
        steps += [
            (f"topic-{i}", topic, finding_prompt(topic))
            for i, topic in enumerate(run.topics or [])
        ]
        if run.status in ("ok", "no_answer"):
            steps.append(
                ("synthesize", run.question, synthesis_prompt(run.question, run.pairs))
            )
        errors = []
        for name, step_input, prompt in steps:
            call = run.firsts.get(sha256(prompt))
            reply, error = (call.reply, None) if call else (None, "no reply")
            yield run.run_id, f"{name}/llm", name, prompt, reply, error
            if name == "plan":
                reply = None
                error = "bad plan" if run.status == "bad_plan" else error
            yield run.run_id, name, "research", step_input, reply, error
            errors.append(error)
        error = next(filter(None, errors), None)
        yield run.run_id, "research", None, run.question, run.answer, error
