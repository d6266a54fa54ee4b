"""Crash recovery tests for durable calls. All prompts, replies and corrupt records are synthetic."""

import asyncio
import json
import os
import subprocess
import sys
import threading
from itertools import groupby

import pyarrow.fs as arrow_fs
import pytest
from pyspark.sql.functions import col, sha2

from tallyloom.jobs import JOBS
from tests.support import stored


def prompts(spark, count):
    prompts_df = spark.range(count).select(col("id").cast("string").alias("prompt"))
    return prompts_df.withColumn("prompt_sha256", sha2("prompt", 256))


def make_file_logger(path):
    """Return a function that appends a line to ``path`` and can be called from any process."""

    def log(*values):
        with open(path, "a") as log_file:
            log_file.write(" ".join(map(str, values)) + "\n")

    return log


def make_crashing_client(log, should_crash):
    """Return an echo client that kills its process when ``should_crash(reply_count)`` is true."""
    replies = []

    async def client(request):
        if should_crash(len(replies)):
            os._exit(1)
        replies.append(request["messages"][0]["content"])
        log(replies[-1])
        return {"content": [{"type": "text", "text": replies[-1]}]}

    return client


EXPECTED_CALLS = [
    f"{run} {position}"
    for run in range(4)
    for position in ("1 0", "1 1", "1 2", "1 3", "2 0")
]


def test_simulated_crash_occurs_partway_through_first_model(spark, sample_dir):
    rows = (
        JOBS["durable_completion_job"](spark, sample_dir)
        .dropna(subset="reply")
        .collect()
    )
    actual = {(row.model_name, row.restored) for row in rows}
    assert actual == {("lm-small", True), ("lm-small", False), ("lm-medium", False)}


def test_simulated_crash_occurs_between_calls_within_a_turn(spark, sample_dir):
    rows = sorted(
        JOBS["agent_crash_replay_job"](spark, sample_dir).collect(), key=lambda x: x[:3]
    )
    for _, run_rows in groupby(rows, lambda row: row.run_id):
        restored = [row.restored for row in run_rows]
        assert restored == sorted(restored, reverse=True)
    steps = groupby((row for row in rows if row.call_no), lambda row: row[:2])
    assert any(len({row.restored for row in calls}) == 2 for _, calls in steps)
