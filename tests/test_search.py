"""Compare substring search to brute force with one scan, multiple scans and a saturated filter."""

import random
import time
import tracemalloc
from itertools import islice

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, position, repeat, sha2

from tallyloom.jobs import JOBS
from tallyloom.operators import needle_filter, substrings
from tallyloom.operators.needle_filter import NeedleFilter, pack_texts
from tallyloom.operators.search import Corpus, find_first_matches
from tallyloom.operators.substrings import (
    ALL_MATCHES,
    SCAN_ROWS,
    count_matches,
    find_matches,
)
from tests.brute_force import EXPECTED
from tests.odd_tables import START, make_edge_case_tables
from tests.support import (
    LARGE_TABLE_CONF,
    InputTables,
    assert_same_rows,
    get_physical_plan,
    settings,
    write_tables,
)

FILTER_CONFIGS = {
    "one": {},
    "several": {"MAX_FILTER_ENTRIES": 1500},
    "full": {"MAX_FILTER_BITS": 1},
}


@pytest.fixture
def offered(monkeypatch):
    """Capture the candidate DataFrames that scans pass to the join with the needles."""
    candidate_dfs = []
    original_lookup = substrings.salted_lookup

    def spy_lookup(df, *args):
        candidate_dfs.append(df)
        return original_lookup(df, *args)

    monkeypatch.setattr(substrings, "salted_lookup", spy_lookup)
    return candidate_dfs


def random_texts(rng, count, alphabet):
    return ["".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(count)]


def sample_needles(rng, texts, count):
    """Sample substrings with random lengths and offsets, plus near-miss variants."""
    needles = {""}
    for text in rng.choices(texts, k=count):
        start = rng.randrange(len(text) + 1)
        size = rng.randrange(90)
        substring = text[start : start + size]
        needles |= {
            substring,
            text[:size],
            text[-size:],
            substring[:-1] + "b",
            "a" + substring[1:],
        }
    return sorted(needles)


@pytest.mark.parametrize("filters", FILTER_CONFIGS)
@pytest.mark.parametrize("alphabet", ["ab", "ab \n.\\%é🙂\0"])
def test_find_matches(spark, monkeypatch, filters, alphabet):
    for name, value in FILTER_CONFIGS[filters].items():
        monkeypatch.setattr(substrings, name, value)
    rng = random.Random(1)
    texts = random_texts(rng, 120, alphabet)
    rows = [
        (i, rng.choice([None, text[:20]]), rng.choice([*texts, None]))
        for i, text in enumerate(texts)
    ]
    needles = sample_needles(rng, texts, 300)
    matches_df = find_matches(
        spark.createDataFrame(
            [(n, ALL_MATCHES) for n in needles * 2], "needle string, depth long"
        ),
        spark.createDataFrame(rows, "id long, title string, body string"),
        ["id"],
        ["title", "body"],
    ).select("needle", "id", "field_no")

    expected = []
    for needle in needles:
        for row_id, *fields in rows:
            matching_fields = [
                i
                for i, text in enumerate(fields)
                if text is not None and needle in text
            ]
            expected += [(needle, row_id, field_no) for field_no in matching_fields[:1]]
    assert_same_rows(matches_df, expected)
    assert "NestedLoop" not in get_physical_plan(
        matches_df
    ) and "Cartesian" not in get_physical_plan(matches_df)


def test_find_first_matches_limits_candidates_across_batches(spark, offered):
    """A single task respects each needle's match limit across duplicate rows and multiple batches."""
    rng = random.Random(2)
    texts = random_texts(rng, 4 * SCAN_ROWS, "abAB")
    needles = sorted(
        {needle.lower() for needle in sample_needles(rng, texts, 40)} | set("ab")
    )
    rows = rng.sample(list(enumerate(texts)) * 3, 3 * len(texts))
    matches_df = find_first_matches(
        spark.createDataFrame([(needle,) for needle in needles], "needle string"),
        spark.createDataFrame(rows, "id long, text string").coalesce(1),
        ["id"],
        "text",
        3,
    )
    expected = []
    for needle in needles:
        matching_rows = (row for row in enumerate(texts) if needle in row[1].lower())
        expected += [
            (needle, n, *row) for n, row in enumerate(islice(matching_rows, 3), 1)
        ]
    assert_same_rows(matches_df, expected)
    assert offered[0].count() <= len(expected) + 3


def collect_matches(spark, needles, texts):
    needles_df = spark.createDataFrame(
        [(n, ALL_MATCHES) for n in needles], "needle string, depth long"
    )
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return (
        find_matches(needles_df, texts_df, ["id"], ["text"])
        .select("needle", "id")
        .collect()
    )


def test_matches_long_needles_in_periodic_and_random_texts(spark):
    rng = random.Random(4)
    texts = [
        "-" * 700,
        "-" * 300 + "+" + "-" * 500,
        "abé" * 400,
        "".join(rng.choices("ab", k=3000)),
    ]
    needles = {"-" * size for size in range(60, 720, 3)}
    for text in rng.choices(texts, k=400):
        substring = text[rng.randrange(300) :][: rng.randrange(60, 1200)]
        edit_pos = rng.randrange(len(substring))
        needles |= {
            substring,
            text[-len(substring) :],
            f"{substring[:edit_pos]}a{substring[edit_pos + 1 :]}",
        }
    expected = [
        (needle, i)
        for needle in needles
        for i, text in enumerate(texts)
        if needle in text
    ]
    assert_same_rows(collect_matches(spark, needles, texts), expected)


def test_repeated_character_text_is_scanned_in_near_linear_time(spark):
    """A naive word-by-word scan would take ten billion steps for these needles."""
    needles = ["-" * 100_000, "-" * 100_000 + "+"]
    start_time = time.monotonic()
    assert_same_rows(
        collect_matches(spark, needles, ["-" * 1_000_000]), [(needles[0], 0)]
    )
    assert time.monotonic() - start_time < 60


def test_only_positions_matching_needle_prefix_are_hashed(spark, monkeypatch):
    needles = ["#", "zq", "jxz", "quartz", "a needle of several steps"]
    needles_df = spark.createDataFrame(
        [(n, 1) for n in needles], "needle string, depth long"
    )
    bloom = NeedleFilter.build(
        needles_df, 12, list(map(len, needles)), [1], len(needles[-1])
    )
    data, ends = pack_texts(
        pa.array(["other words, " * 5000 + needle for needle in needles])
    )
    hash_counts = []
    original_extend = needle_filter._extend

    def spy_extend(hashes, *args):
        hash_counts.append(len(hashes))
        return original_extend(hashes, *args)

    monkeypatch.setattr(needle_filter, "_extend", spy_extend)
    rows, _, starts, sizes = bloom.offers(data, ends)
    actual = [
        (row, data[start : start + size].decode())
        for row, start, size in zip(rows, starts, sizes)
    ]
    assert sorted(actual) == list(enumerate(needles))
    assert sum(hash_counts) < len(data) / 1000


def test_common_prefix_does_not_cause_row_explosion(spark, offered):
    texts_df = spark.range(1000).withColumn(
        "text", format_string("o" * 64 + " %d.", "id")
    )
    needles_df = texts_df.select(
        col("text").alias("needle"), lit(ALL_MATCHES).alias("depth")
    )
    assert find_matches(needles_df, texts_df, ["id"], ["text"]).count() == 1000
    assert offered[0].count() < 1010


@pytest.mark.parametrize(
    "name", ["doc_search", "search_query_coverage", "stored_line_search"]
)
def test_search_jobs_handle_megabytes_of_needles(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(substrings, "MAX_FILTER_ENTRIES", 12_000)
    monkeypatch.setattr(substrings, "MAX_FILTER_BITS", 17)
    rng = random.Random(3)
    tables = make_edge_case_tables()
    large_requests = [
        (10**9 + i, rng.randbytes(2500).hex(), None, START) for i in range(1000)
    ]
    tables["search_requests"] = [*tables["search_requests"], *large_requests]
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED[name](InputTables(data_dir)))


def test_result_limits_apply_when_needle_matches_every_document(spark):
    documents_df = spark.range(1500).selectExpr(
        "id as doc_id", "'Tasks' as title", "'' as body"
    )
    limits = [1, 512, 513, 1499, 2000, -1, -988, -1500]
    searches_df = spark.createDataFrame(
        [("task", n) for n in limits], "needle string, max_results long"
    )
    result_df = Corpus(documents_df).with_hit_lists(searches_df, "max_results", [])
    expected = [(n, list(range(1500))[:n]) for n in limits]
    assert_same_rows(result_df.select("max_results", "hits.doc_id"), expected)


def test_scan_memory_is_bounded_with_many_matches_per_byte(spark):
    text = random.Random(5).randbytes(500).hex()
    needles = {
        text[start : start + size] for start in range(len(text)) for size in (5, 6, 7)
    }

    def measure_peak_memory(batches):
        tracemalloc.start()
        matches = sum(int(candidates.count.sum()) for candidates in batches)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield pa.record_batch(
            {"id": [0], "needle": [""], "matches": [matches], "peak": [peak]}
        )

    needles_df = spark.createDataFrame(
        [(n, 1) for n in needles], "needle string, depth long"
    )
    texts_df = spark.range(1000, numPartitions=1).withColumn("text", lit(text))
    with settings(spark, LARGE_TABLE_CONF):
        extra_schema = "matches long, peak long"
        [stats] = substrings._scan(
            needles_df, texts_df, ["id"], ["text"], measure_peak_memory, extra_schema
        ).collect()
    assert stats.matches == 1000 * len(needles)
    assert stats.peak < 64 * 2**20


@pytest.fixture
def scan_peak(spark, monkeypatch, tmp_path):
    """Yield a function that returns the peak Python plus Arrow memory of any scan task, in bytes."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, task, schema):
        def profile_task(batches):
            tracemalloc.start()
            baseline_bytes = pa.total_allocated_bytes()
            arrow_peak = 0
            for batch in task(batches):
                arrow_peak = max(
                    arrow_peak, pa.total_allocated_bytes() - baseline_bytes
                )
                yield batch
            (
                tmp_path / f"{tracemalloc.get_traced_memory()[1] + arrow_peak}.peak"
            ).touch()
            tracemalloc.stop()

        return original_map_in_arrow(
            df, task if "needle" in df.columns else profile_task, schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda: max(int(file.stem) for file in tmp_path.glob("*.peak"))


def test_task_counts_long_needles_without_retaining_them_in_memory(spark, scan_peak):
    """Each of the 2,000 8 KB needles matches two texts, and only the first match is requested."""
    text = repeat(sha2((col("id") % 2000).cast("string"), 256), 128)
    texts_df = spark.range(4000, numPartitions=1).withColumn("text", text)
    needles_df = spark.range(2000).select(text.alias("needle"), lit(1).alias("depth"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        matches_df = find_matches(needles_df, texts_df, ["id"], ["text"])
    assert_same_rows(
        matches_df.select("id", col("needle") == text), [(i, True) for i in range(2000)]
    )
    # Even with the 8 MiB Bloom filter, peak task memory stays below the total size of the needles.
    assert scan_peak() < 2000 * 8192


def test_deduplicates_rows_without_copying_batch():
    ids = sorted([*range(5000), *range(0, 5000, 7), *[2500] * 500])
    batch = pa.record_batch({"id": ids, "text": ["x" * 1000] * len(ids)})
    batches = [batch.slice(0, 3000), batch.slice(0, 0), batch.slice(3000)]
    baseline_bytes = pa.total_allocated_bytes()
    deduplicated_ids = []
    for batch_slice in substrings._iter_deduplicated_slices(
        iter(batches), ["id"], ["text"]
    ):
        deduplicated_ids += batch_slice["id"].to_pylist()
        assert pa.total_allocated_bytes() - baseline_bytes < 2**20
    assert deduplicated_ids == list(range(5000))


def test_scan_memory_is_bounded_with_overlapping_matches(spark, scan_peak):
    text = random.Random(6).randbytes(4000).hex()
    texts_df = spark.range(3, numPartitions=1).withColumn("text", lit(text))
    needle_col = F.substring(lit(text), col("id") + 1, 4000).alias("needle")
    needles_df = spark.range(4000).select(needle_col, lit(2).alias("depth"))
    start = position("needle", lit(text)) - 1

    matches_df = find_matches(needles_df, texts_df, ["id"], ["text"]).select(
        start, "id"
    )
    assert_same_rows(
        matches_df, [(offset, i) for offset in range(4000) for i in range(2)]
    )
    counts_df = count_matches(needles_df, texts_df, ["id"], ["text"])
    counts_df = counts_df.select(start, "matches", "first_field_matches", "first.id")
    assert_same_rows(counts_df, [(offset, 3, 3, 0) for offset in range(4000)])
    assert scan_peak() < 32 * 2**20


def test_scan_memory_is_bounded_when_long_line_matches_many_needles(spark, scan_peak):
    words = [f"word{number}." for number in range(3000)]
    line = " ".join(words)
    lines_df = spark.range(1, numPartitions=1).withColumn("line", lit(line))
    needles_df = spark.createDataFrame([(word,) for word in words], "needle string")
    matches_df = find_first_matches(needles_df, lines_df, ["id"], "line", 3)
    expected = [(word, 1, True) for word in words]
    assert_same_rows(
        matches_df.select("needle", "hit_no", col("line") == line), expected
    )
    assert scan_peak() < 32 * 2**20
