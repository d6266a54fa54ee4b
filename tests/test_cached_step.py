from datetime import datetime
from functools import partial
from operator import add

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tallyloom.operators import cached_step
from tallyloom.operators.cached_step import apply_cached, run_chain
from tallyloom.operators.durable import step_log
from tallyloom.operators.reuse import make_partitioner
from tallyloom.operators.row_step import RowStep
from tallyloom.sources.store import Workspace
from tests.support import (
    LARGE_TABLE_CONF,
    bytes_shuffled,
    list_data_files,
    collect_sorted_rows,
    rows_read,
    settings,
    shuffle_reads,
)


def test_computes_only_new_inputs_new_versions_and_previous_failures(spark, tmp_path):
    call_log = tmp_path / "journal"

    def halve(n):
        with call_log.open("a") as file:
            file.write(f"{n} ")
        if n % 2:
            raise ValueError("odd")
        return n // 2

    def run(numbers, version):
        call_log.write_text("")
        df = spark.createDataFrame([(n,) for n in numbers], "n long")
        workspace = Workspace(spark, tmp_path / "store")
        result = apply_cached(
            df, RowStep(halve, "long"), ["n"], workspace, "n", lit(version)
        )
        actual = collect_sorted_rows(
            result.select("n", "outcome", "result", "error", "attempts")
        )
        return actual, sorted(map(int, call_log.read_text().split()))

    miss = (2, "miss", 1, None, 1)
    failed = (3, "failed", None, "odd", 3)
    skipped = (None, "skipped", None, "null input", 0)
    assert run([2, 2, 3, None], "a") == ([miss, miss, failed, skipped], [2, 3, 3, 3])
    assert run([2, 3], "a") == ([(2, "hit", 1, None, 0), failed], [3, 3, 3])
    assert run([2], "b") == ([miss], [2])


def test_results_are_cached_separately_per_callable(spark, tmp_path):
    def make_appender(suffix):
        return lambda text: text + suffix

    def run(func, column="text"):
        df = spark.range(1).select(lit("ab").alias(column))
        workspace = Workspace(spark, tmp_path)
        row = apply_cached(
            df, RowStep(func, "string"), [column], workspace, column
        ).first()
        return row.result, row.outcome

    funcs = make_appender("!"), make_appender("?"), str.upper, partial(add, ">")
    assert list(map(run, funcs)) == [
        (text, "miss") for text in ("ab!", "ab?", "AB", ">ab")
    ]
    assert run(make_appender("!"), column="result") == ("ab!", "hit")


def test_cache_key_preserves_microsecond_precision(spark, tmp_path):
    timestamps = [(datetime(2030, 1, 1, microsecond=n),) for n in (1, 2)]
    df = spark.createDataFrame(timestamps, "at timestamp_ntz")
    step = RowStep(lambda ts: ts.microsecond, "long")
    result = apply_cached(df, step, ["at"], Workspace(spark, tmp_path), "at")
    assert collect_sorted_rows(result.select("result")) == [(1,), (2,)]


def test_code_change_recomputes_only_affected_inputs(spark, tmp_path):
    df = spark.createDataFrame(
        enumerate(["1", "1", "2", "-3", "x"]), "id long, text string"
    )
    workspace = Workspace(spark, tmp_path)

    def run(parse):
        chain = {
            "parse": RowStep(parse, "long"),
            "square": RowStep(lambda n: n * n, "long"),
        }
        log = (
            run_chain(df, ["id"], "text", chain, workspace).orderBy("step_no").collect()
        )
        counts = [
            (x.items, x.failures, x.counts["reused"], x.counts["computed"]) for x in log
        ]
        return counts, collect_sorted_rows(
            spark.read.parquet(log[-1].path).select("id", "result")
        )

    squares = [(0, 1), (1, 1), (2, 4), (3, 9)]
    assert run(int) == ([(5, 1, 0, 3), (4, 0, 0, 3)], squares)
    assert run(lambda text: abs(int(text))) == ([(5, 1, 0, 3), (4, 0, 2, 1)], squares)
    assert step_log(workspace).count() == 4


def test_step_shuffles_each_row_and_cached_result_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cached_step, "FEW_INPUTS", 0, raising=False)
    num_rows = 100_000
    workspace = Workspace(spark, tmp_path)
    df = spark.range(num_rows, numPartitions=1).withColumn("text", F.hex("id"))
    for num_reused in (0, num_rows):
        with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
            log = run_chain(
                df, ["id"], "text", {"size": RowStep(len, "long")}, workspace
            ).first()
        assert log.items == num_rows and log.counts == {
            "reused": num_reused,
            "computed": num_rows - num_reused,
        }
        assert sum(map(sum, stages)) < 1.25 * num_rows + num_reused


def test_handles_skewed_null_and_failing_inputs_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cached_step, "INPUT_PARTS", make_partitioner("_bucket", rows=5000, most=2)
    )
    texts = ["7"] * 6000 + ["x"] * 6000 + [None, "y", "y"] + list(map(str, range(9000)))
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "8")]
    df = spark.createDataFrame(rows, "id long, text string")
    workspace = Workspace(spark, tmp_path)

    def parse(text):
        if not text.isdigit():
            raise ValueError("no number")
        return int(text) or None

    def get_expected(text, outcome, attempts):
        if text is None:
            return None, "null input", "skipped", 0
        if not text.isdigit():
            return None, "no number", "failed", 3
        return parse(text), None, outcome, attempts

    for outcome, attempts, metric in (("miss", 1, "computed"), ("hit", 0, "reused")):
        log = run_chain(
            df, ["id"], "text", {"parse": RowStep(parse, "long")}, workspace
        ).first()
        actual = spark.read.parquet(log.path).select(
            "id", "result", "error", "outcome", "attempts"
        )
        assert collect_sorted_rows(actual) == collect_sorted_rows(
            (i, *get_expected(x, outcome, attempts)) for i, x in rows
        )
        assert log.counts == {"reused": 0, "computed": 0, metric: 9000}


def test_step_scans_input_three_times_and_cache_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cached_step, "FEW_INPUTS", 0)
    num_rows = 30_000
    num_distinct = 20_001
    workspace = Workspace(spark, tmp_path)
    text = when(col("id") % 3 > 0, F.hex("id")).when(col("id") > 0, "frequent")
    df = workspace.publish("rows", spark.range(num_rows).withColumn("text", text))
    chain = {"lower": RowStep(str.lower, "string"), "size": RowStep(len, "long")}
    for num_reused in (0, num_distinct):
        with settings(spark, LARGE_TABLE_CONF), rows_read(spark) as row_counts:
            log = (
                run_chain(df, ["id"], "text", chain, workspace)
                .orderBy("step_no")
                .collect()
            )
        assert [(x.items, x.failures) for x in log] == [
            (num_rows, 1),
            (num_rows - 1, 0),
        ]
        assert all(
            x.counts == {"reused": num_reused, "computed": num_distinct - num_reused}
            for x in log
        )
        assert sum(row_counts) < len(chain) * (3.1 * num_rows + num_reused)


@pytest.mark.parametrize("texts", [[], [None, None], ["x", "x", "", None]])
def test_chain_logs_every_step_when_no_rows_succeed(spark, tmp_path, texts):
    df = spark.createDataFrame([(1, text) for text in texts], "id long, text string")
    chain = {"parse": RowStep(int, "long"), "size": RowStep(abs, "long")}
    for _ in range(2):
        log = run_chain(df, ["id"], "text", chain, Workspace(spark, tmp_path))
        actual = log.select(
            "step_no", "items", "failures", "counts.reused", "counts.computed"
        )
        assert collect_sorted_rows(actual) == [
            (0, len(texts), len(texts), 0, 0),
            (1, 0, 0, 0, 0),
        ]


def test_populating_cache_shuffles_rare_keys_once_and_avoids_hot_key_skew(
    spark, tmp_path
):
    num_rows = 90_000
    workspace = Workspace(spark, tmp_path)
    text = when(col("id") % 3 > 0, F.hex("id")).otherwise("frequent")
    df = spark.range(num_rows, numPartitions=1).withColumn("text", text)
    with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
        result = apply_cached(df, RowStep(len, "long"), ["text"], workspace, "id")
    assert sum(map(sum, stages)) < num_rows
    assert max(max(tasks, default=0) for tasks in stages) < 0.2 * num_rows
    assert (
        result.where("outcome = 'miss' AND result = length(text)").count() == num_rows
    )


def test_low_cardinality_inputs_are_deduplicated_before_shuffle(spark, tmp_path):
    num_rows = 90_000
    workspace = Workspace(spark, tmp_path)
    df = spark.range(num_rows, numPartitions=1).withColumn(
        "text", F.hex(col("id") % 100)
    )
    with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
        apply_cached(df, RowStep(len, "long"), ["text"], workspace, "id")
    assert sum(map(sum, stages)) < 0.01 * num_rows


def test_duplicate_long_inputs_are_not_shuffled_to_one_task(spark, tmp_path):
    text = when(col("id") % 4 > 0, F.hex("id")).otherwise("long " * 1000)
    df = spark.range(4000, numPartitions=1).withColumn("text", text)
    with settings(spark, LARGE_TABLE_CONF), shuffle_reads(spark) as stages:
        apply_cached(
            df, RowStep(len, "long"), ["text"], Workspace(spark, tmp_path), "id"
        )
    assert max(max(tasks, default=0) for tasks in stages) <= 3001


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_returns_outcomes_for_null_empty_and_duplicate_rows(spark, tmp_path, copies):
    rows = [
        (1, "a", 0.0, "v"),
        (1, "a", -0.0, "v"),
        (None, "a", 0.0, "v"),
        (2, "a", 0.0, None),
    ]
    rows += [(3, "", 1.0, "v"), (4, None, 1.0, "v"), (5, "a", None, "v")]
    df = spark.createDataFrame(
        rows * copies, "id long, text string, x double, version string"
    )
    step = RowStep(lambda text, x: f"{text[0]}{x}", "string")
    workspace = Workspace(spark, tmp_path)
    success_rows = [(1, "a0.0"), (1, "a-0.0"), (None, "a0.0"), (2, "a0.0")]
    error_rows = [
        (3, None, "failed", 3),
        (4, None, "skipped", 0),
        (5, None, "skipped", 0),
    ]
    for outcome in (("miss", 1), ("hit", 0)):
        with settings(spark, LARGE_TABLE_CONF):
            result = apply_cached(
                df, step, ["text", "x"], workspace, "id", col("version")
            )
            actual = collect_sorted_rows(
                result.select("id", "result", "outcome", "attempts")
            )
        assert actual == collect_sorted_rows(
            ([row + outcome for row in success_rows] + error_rows) * copies
        )


def test_shuffle_bytes_per_row_and_outcome_stay_below_hex_fingerprint_size(
    spark, tmp_path
):
    num_rows = 50_000
    workspace = Workspace(spark, tmp_path)
    df = spark.range(num_rows, numPartitions=1).withColumn("text", F.hex("id"))
    with settings(spark, LARGE_TABLE_CONF):
        result = apply_cached(df, RowStep(len, "long"), ["text"], workspace, "id")
        with bytes_shuffled(spark) as byte_counts:
            assert collect_sorted_rows(result.groupBy("outcome").count()) == [
                ("miss", num_rows)
            ]
    assert sum(byte_counts) < 2 * 64 * num_rows


def test_cache_lookup_counts_only_hot_keys_and_distributes_their_rows(spark, tmp_path):
    num_rows = 180_000
    num_distinct = 60_001
    workspace = Workspace(spark, tmp_path)
    text = when(col("id") % 3 == 0, F.hex("id")).when(col("id") % 3 == 1, "frequent")
    df = spark.range(num_rows, numPartitions=1).withColumn("text", text)
    with settings(spark, LARGE_TABLE_CONF):
        result = apply_cached(df, RowStep(len, "long"), ["text"], workspace, "id")
        with shuffle_reads(spark) as stages:
            actual = collect_sorted_rows(
                result.groupBy("outcome", col("result") == length("text")).count()
            )
    assert actual == [("miss", True, 120_000), ("skipped", None, 60_000)]
    assert sum(map(sum, stages)) < 1.01 * (num_rows + num_distinct)
    assert max(max(tasks, default=0) for tasks in stages) < num_rows / 4


def test_mostly_cached_run_writes_new_results_to_buckets_without_shuffle(
    spark, tmp_path, monkeypatch
):
    num_cached = 65_000
    num_rows = 105_000
    workspace = Workspace(spark, tmp_path)

    def run(step: int, end: int):
        df = spark.range(0, end, step, numPartitions=1).withColumn("text", F.hex("id"))
        return apply_cached(df, RowStep(len, "long"), ["text"], workspace, "id")

    run(1, num_cached)
    with monkeypatch.context() as patch, shuffle_reads(spark) as stages:
        patch.setattr(cached_step, "FEW_INPUTS", 0)
        run(1, num_rows)
    assert sum(map(sum, stages)) < 1.25 * num_rows + num_cached
    files = list_data_files(tmp_path)
    assert len(files) == len({file.parent for file in files})
    # With this few inputs, the lookup is pruned to the matching buckets.
    assert (
        run(15_000, num_rows).where("outcome = 'hit' AND result = length(text)").count()
        == 7
    )
