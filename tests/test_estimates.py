"""Test that approximate jobs stay within error bounds, even when input exceeds sketch capacity."""

import random
from collections import Counter

import pytest

from tallyloom.plans import call_log, chunks, search
from tests.brute_force.common import group_by, deduplicate
from tests.brute_force.search import needle_counts
from tests.brute_force.text import chunk_metrics
from tests.odd_tables import START, day
from tests.support import InputTables, write_tables


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    tables_dir = tmp_path_factory.mktemp("large")
    for part in range(6):
        ids = range(part * 20_000, (part + 1) * 20_000)
        write_tables(
            tables_dir,
            model_calls=[
                (
                    i,
                    f"p{rng.randrange(90_000)}",
                    rng.choice("mn"),
                    "",
                    None,
                    1,
                    1,
                    i % 9973,
                    day(i % 3),
                )
                for i in ids
            ],
            search_requests=[
                (i, f"Q{int(rng.expovariate(1 / 40)) if i % 2 else i}", None, START)
                for i in ids
            ],
            chunks=[(i, 1, "a", START) for i in ids[::4]],
            chunk_lines=[
                (i - i % 4, i, "x" * rng.randrange(200), START) for i in ids if i % 7
            ],
        )
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(rows, groups, column):
    assert sorted(row[:2] for row in rows) == [
        (g, p) for g in sorted(groups) for p in (50, 90, 99)
    ]
    for row in rows:
        values, estimate, quantile = groups[row[0]], row[column], row.percentile / 100
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values) <= quantile + 0.005
        )
        assert (
            sum(value <= estimate for value in values) / len(values) >= quantile - 0.005
        )


def test_latency_percentiles(spark, data_dir):
    calls = (
        c
        for c in deduplicate(InputTables(data_dir).model_calls)
        if None not in (c.reply, c.latency_ms)
    )
    calls_by_model = group_by(calls, lambda call: call.model_name)
    latencies = {
        model: [call.latency_ms for call in calls]
        for model, calls in calls_by_model.items()
    }
    rows = call_log.approx_call_latency_quantiles(spark, data_dir).collect()
    assert_percentiles(rows, latencies, "latency_ms")
    assert all(row.calls == len(latencies[row.model_name]) for row in rows)


def test_chunk_size_percentiles(spark, data_dir):
    metrics = chunk_metrics(InputTables(data_dir))
    sizes = {"lines": [m[2] for m in metrics], "bytes": [m[4] for m in metrics]}
    rows = chunks.approx_chunk_size_quantiles(spark, data_dir).collect()
    assert_percentiles(rows, sizes if metrics else {}, "chunk_size")
    assert all(row.largest == max(sizes[row.measure]) for row in rows)


def test_distinct_prompts(spark, data_dir):
    calls_with_reply = (
        call for call in InputTables(data_dir).model_calls if call.reply is not None
    )
    calls_by_date = group_by(calls_with_reply, lambda call: call.started_at.date())
    rows = sorted(call_log.approx_distinct_prompts(spark, data_dir).collect())
    assert [row.call_date for row in rows] == sorted(calls_by_date)
    cumulative_prompts = set()
    for row in rows:
        daily_prompts = {call.prompt_sha256 for call in calls_by_date[row.call_date]}
        cumulative_prompts |= daily_prompts
        assert row.prompts == pytest.approx(len(daily_prompts), rel=0.05, abs=2)
        assert row.prompts_so_far == pytest.approx(
            len(cumulative_prompts), rel=0.05, abs=2
        )


def test_frequent_searches(spark, data_dir):
    counts = needle_counts(InputTables(data_dir))
    estimates = Counter(
        dict(search.approx_frequent_searches(spark, data_dir).collect())
    )
    total = counts.total()
    assert {
        needle for needle, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for needle, estimate in estimates.items():
        assert counts[needle] >= 0.004 * total
        assert abs(estimate - counts[needle]) <= 0.001 * total
