from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyloom.llm import prefix_sweep
from tallyloom.llm.url_filter import apply_url_rules
from tests.llm.brute_force import classify_url
from tests.llm.corpora import assert_rows, uses_python_udf, table
from tests.support import LARGE_TABLE_CONF, settings

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"

NESTED_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/private", "block"),
    ("net", "/a/very/long/path/wins/", "allow"),
    ("a.org", "/x", "allow"),
    ("org", "/x/y", "block"),
    ("whole.com", "", "block"),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://EXAMPLE.Net/en/1?q=/de/#x",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://a.b.example.net/en/private/1",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://example.net?x=/en/",
    "http://x.com/?to=http://example.net/en/",
    "http://example.net/a/very/long/path/wins/1",
    "http://É.a.org/x/y",
    "http://whole.com",
    "ftp://net/\n/語\U0010ffff",
    "http://example.net/en/" + "long/" * 50_000,
]


def judged(spark, pages, rules):
    return apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), table(spark, rules, RULES_SCHEMA)
    )


def test_applies_longest_matching_rule_to_edge_case_rows(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (5, EDGE_CASE_URLS[5]),
        (5, EDGE_CASE_URLS[8]),
        (None, EDGE_CASE_URLS[8]),
    ]
    result_df = judged(spark, pages, NESTED_RULES)
    assert_rows(
        result_df,
        [(page_id, *classify_url(url, NESTED_RULES)) for page_id, url in pages],
    )
    assert not uses_python_udf(result_df)


def test_many_nested_rules_across_blocks(spark):
    rng = Random(1)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", ""], k=rng.randint(1, 4)))

    def make_path():
        return "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 4)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [
        f"http://{make_host()}{make_path()}{rng.choice(['', 'x' * 95])}"
        for _ in range(1400)
    ]
    pages = list(enumerate(urls + ["http://a.b/ab"] * 700))
    assert_rows(
        judged(spark, pages, rules),
        [(i, *classify_url(url, rules)) for i, url in pages],
    )


def test_conflicting_rules_and_null_fields(spark):
    rules = [("A.com", None, "block"), ("a.com", "", "allow")]
    rules += [(None, "/", "block"), ("b", "", None)]
    expected = [(1, "a.com", "/", "a.com", "block"), (2, "b", "/", None, "allow")]
    assert_rows(judged(spark, [(1, "x://a.com/"), (2, "x://b/")], rules), expected)


def test_empty_tables(spark):
    assert_rows(judged(spark, [], NESTED_RULES), [])
    assert_rows(judged(spark, [(1, "x://a/b")], []), [(1, "a", "/b", None, "allow")])


@pytest.mark.parametrize(
    "key", [b"net.hot.", b"net.hot.#" + b"/long" * 40], ids=["short", "long"]
)
def test_hot_key_is_split_across_blocks(spark, key):
    salted_keys_df = spark.range(20_000).select(
        prefix_sweep._place(lit(key), F.hash("id")).alias("at")
    )
    block_id = prefix_sweep._block(
        prefix_sweep._compute_range_boundaries(salted_keys_df), col("at")
    )
    assert (
        salted_keys_df.groupBy(block_id.alias("block"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_long_rules_with_common_prefix_apply_to_all_matching_pages(spark):
    prefixes = ["/" + "x" * length for length in (87, 88, 89, 90, 150)]
    rules = [
        ("a.org", prefix + suffix, "block")
        for prefix in prefixes
        for suffix in ("", "b", "bc")
    ]
    urls = [
        f"http://a.org{prefix}{suffix}"
        for prefix in prefixes
        for suffix in ("", "a", "b", "bcd", "z")
    ]
    pages = list(enumerate(urls * 40))
    assert_rows(
        judged(spark, pages, rules),
        [(i, *classify_url(url, rules)) for i, url in pages],
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    result_df = judged(spark, [(None, EDGE_CASE_URLS[8])] * 6000, NESTED_RULES)
    with settings(spark, LARGE_TABLE_CONF):
        partition_counts = (
            result_df.groupBy(spark_partition_id(), "rule").count().collect()
        )
    assert {row.rule for row in partition_counts} == {"example.net/en/private"}
    assert (
        sum(row["count"] for row in partition_counts)
        == 6000
        > 4 * max(row["count"] for row in partition_counts)
    )
