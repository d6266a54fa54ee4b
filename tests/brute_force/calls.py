import numpy as np

from tests.brute_force.common import group_by, job, deduplicate


def first_replied_calls(t):
    replied_calls = (
        call for call in reversed(deduplicate(t.model_calls)) if call.reply is not None
    )
    return {call.prompt_sha256: call for call in replied_calls}


def tokens(call):
    return (call.input_tokens or 0) + (call.output_tokens or 0)


def is_slow(call):
    return (call.latency_ms or 0) > 300_000


@job
def stream_reply_store(t):
    return (
        (key, c.call_id, c.model_name, c.reply)
        for key, c in first_replied_calls(t).items()
    )


@job
def completion_retries(t):
    for key, calls in group_by(
        deduplicate(t.model_calls), lambda c: c.prompt_sha256
    ).items():
        for attempt, call in enumerate(calls[:3], 1):
            if call.reply is not None and not is_slow(call):
                yield key, "ok", attempt, call.call_id, call.reply, None
                break
        else:
            error = "timeout" if is_slow(call) else call.failure
            yield key, (
                "failed" if attempt == 3 else "pending"
            ), attempt, call.call_id, None, error


@job
def model_call_health(t):
    first_calls = first_replied_calls(t)
    daily_calls = group_by(
        deduplicate(t.model_calls), lambda c: (c.started_at.date(), c.model_name)
    )
    for key, calls in daily_calls.items():
        redundant_calls = [
            c for c in calls if first_calls.get(c.prompt_sha256, c).call_id < c.call_id
        ]
        counts = (
            len(calls),
            sum(c.reply is None for c in calls),
            sum(map(is_slow, calls)),
        )
        yield *key, *counts, len(redundant_calls), sum(map(tokens, calls)), sum(
            map(tokens, redundant_calls)
        )


@job
def call_latency_model(t):
    valid_calls = (
        c
        for c in deduplicate(t.model_calls)
        if None not in (c.reply, c.input_tokens, c.output_tokens, c.latency_ms)
        and not is_slow(c)
    )
    for model, calls in group_by(valid_calls, lambda c: c.model_name).items():
        data = np.array(
            [(c.input_tokens, c.output_tokens, c.latency_ms) for c in calls], float
        )
        means = data.mean(axis=0)
        features = (data - means)[:, :2]
        target = (data - means)[:, 2]
        predictions = means[2] + features @ np.linalg.lstsq(features, target)[0]
        yield from (
            (c.call_id, model, c.latency_ms, ms)
            for c, ms in zip(calls, predictions.tolist())
        )
