"""Jobs that run and analyze logged keyword searches. ``needle`` holds the lowercased query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline, lower, when

from tallyloom.operators.chunks import LINE_KEY, drop_orphan_lines
from tallyloom.operators.search import (
    SEARCH_KEY,
    DOCUMENT_FIELDS,
    Corpus,
    find_first_matches,
    with_search_key,
)
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

# A query is reported if its estimated share of all searches is at least FREQUENT_SHARE. A sketch
# tracking TRACKED_NEEDLES items has an error below 0.0005, so shares of 0.005 or more are always
# reported and shares below 0.004 never are.
FREQUENT_SHARE = 0.0045
TRACKED_NEEDLES = 6000
MOST_FREQUENT = 250


def doc_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each search, the first documents whose title or body contains the query."""
    searches = materialize(_read_searches(spark, data_dir))
    hits = _read_corpus(spark, data_dir).with_hit_rows(
        searches, "search_id", DOCUMENT_FIELDS
    )
    return hits.select("search_id", "hit_no", "doc_id", *DOCUMENT_FIELDS)


def doc_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search hits per document to identify popular pages and pages never returned."""
    corpus = _read_corpus(spark, data_dir)
    counts = (
        corpus.hits(_read_searches(spark, data_dir))
        .groupBy("doc_id")
        .agg(
            F.sum("searches").alias("times_returned"),
            F.sum(when(col("hit_no") == 1, col("searches"))).alias("times_first"),
            count_distinct("needle").alias("needles"),
        )
    )
    return corpus.documents.select("doc_id").join(counts, "doc_id", "left").fillna(0)


def search_query_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search and match counts per query to find content gaps and overly broad queries."""
    queries = _read_needles(spark, data_dir)
    search_counts = materialize(
        queries.groupBy("needle").agg(count("*").alias("searches"))
    )
    match_counts = _read_corpus(spark, data_dir).coverage(search_counts)
    return search_counts.join(match_counts, "needle", "left").fillna(
        0, ["matching_docs", "title_docs"]
    )


def stored_line_search(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Search the stored chunks and return the first ``places`` matching lines for each query."""
    requests = read_table(spark, data_dir, "search_requests")
    queries = requests.select(lower("query_text").alias("needle")).dropna().distinct()
    chunks = read_table(spark, data_dir, "chunks")
    lines = read_table(spark, data_dir, "chunk_lines").select(*LINE_KEY, "line")
    return find_first_matches(
        queries, drop_orphan_lines(chunks, lines), LINE_KEY, "line", places
    )


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent queries with a top-k sketch, as candidates for result caching."""
    top_queries = expr(f"approx_top_k(needle, {MOST_FREQUENT}, {TRACKED_NEEDLES})")
    return (
        _read_needles(spark, data_dir)
        .agg(top_queries.alias("top"), count("*").alias("all_searches"))
        .select("all_searches", inline("top").alias("needle", "searches"))
        .where(col("searches") >= FREQUENT_SHARE * col("all_searches"))
        .drop("all_searches")
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus(read_table(spark, data_dir, "help_docs"))


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests")
    searches = with_search_key(requests, col("query_text"), col("max_results"))
    return searches.select("search_id", *SEARCH_KEY).distinct()


def _read_needles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_searches(spark, data_dir).select("needle").dropna()
