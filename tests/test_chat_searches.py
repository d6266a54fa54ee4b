"""Tests for chats that issue thousands of search queries. All messages and turns are synthetic."""

import json
import random

import pytest

from tallyloom.jobs import JOBS
from tallyloom.operators.needle_filter import NeedleFilter
from tests.brute_force import EXPECTED
from tests.odd_tables import START, text_block
from tests.support import InputTables, assert_same_rows, write_tables


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    def make_search_call(query):
        tool_input = json.dumps({"query": query})
        return {
            "type": "tool_use",
            "id": "c",
            "name": "search_docs",
            "input": tool_input,
        }

    rng = random.Random(1)
    documents = []
    messages = []
    replies = []
    for run_id in range(400):
        queries = [rng.randbytes(32).hex() for _ in range(10)]
        documents.append((run_id, f"Page {run_id}.", " ".join(queries[: run_id % 3])))
        messages.append((run_id, run_id, "Where is it?", START))
        replies.append(
            (run_id, 1, "tool_use", list(map(make_search_call, queries)), START)
        )
        replies.append(
            (run_id, 2, "end_turn", [text_block(f"See page {run_id | 1}.")], START)
        )
    tables = {
        "help_docs": documents,
        "chat_messages": messages,
        "agent_replies": replies,
    }
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


@pytest.fixture
def filter_bytes(monkeypatch):
    """Record the size in bytes of each Bloom filter broadcast to the Python workers."""
    sizes, original_build = [], NeedleFilter.build

    def build_and_record_size(*args):
        bloom_filter = original_build(*args)
        sizes.append(bloom_filter.words.value.nbytes)
        return bloom_filter

    monkeypatch.setattr(NeedleFilter, "build", build_and_record_size)
    return sizes


def test_docs_chat_handles_many_searches_with_small_bloom_filter(
    spark, busy_dir, filter_bytes
):
    job_name = "docs_chat_job"
    assert_same_rows(
        JOBS[job_name](spark, busy_dir), EXPECTED[job_name](InputTables(busy_dir))
    )
    assert 0 < sum(filter_bytes) <= 8 * 2**20


def test_citation_audit_replays_many_searches_with_small_bloom_filter(
    spark, busy_dir, filter_bytes
):
    job_name = "chat_citation_audit"
    assert_same_rows(
        JOBS[job_name](spark, busy_dir), EXPECTED[job_name](InputTables(busy_dir))
    )
    assert 0 < sum(filter_bytes) <= 8 * 2**20
