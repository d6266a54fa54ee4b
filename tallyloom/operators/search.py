"""Keyword search: a case-insensitive, literal substring match, with hits in corpus order.

The lowercased query and ``max_results`` form the *search key*. Searches are deduplicated on this
key, so each distinct search is evaluated only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    lit,
    lower,
    struct,
    when,
)

from tallyloom.functions.arrays import clamp_slice_length, coalesce_to_empty_array
from tallyloom.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    lookup,
    prefilter_by_keys,
    force_shuffle_join,
    salted_lookup,
)
from tallyloom.operators.ordering import (
    collect_ordered_values,
    add_row_numbers,
    assign_blocks_by_range,
)
from tallyloom.operators.pages import page_numbers, page_index
from tallyloom.operators.substrings import ALL_MATCHES, count_matches, find_matches
from tallyloom.session import materialize

DEFAULT_MAX_RESULTS = 3
SEARCH_KEY = ["needle", "max_results"]
SEARCH_PAGE_KEY = [*SEARCH_KEY, "page_no"]
DOCUMENT_FIELDS = ["title", "body"]


def with_search_key(df: DataFrame, query: Column, max_results: Column) -> DataFrame:
    """Add the search key columns, ``needle`` and ``max_results``."""
    limit = coalesce(max_results, lit(DEFAULT_MAX_RESULTS)).cast("long")
    return df.withColumns({"needle": lower(query), "max_results": limit})


class Corpus:
    """Searchable documents (doc_id, title, body), scanned in place without an index."""

    def __init__(self, documents: DataFrame):
        self.documents = documents
        lowercase_fields = (lower(name).alias(name) for name in DOCUMENT_FIELDS)
        self._lowered = documents.select("doc_id", *lowercase_fields)

    def coverage(self, needles: DataFrame) -> DataFrame:
        """Return matching_docs, title_docs and first_doc_id for each ``needle`` with a match."""
        counts = count_matches(needles, self._lowered, ["doc_id"], DOCUMENT_FIELDS)
        return counts.select(
            "needle",
            col("matches").alias("matching_docs"),
            col("first_field_matches").alias("title_docs"),
            col("first.doc_id").alias("first_doc_id"),
        )

    def hits(self, searches: DataFrame) -> DataFrame:
        """Return the hits per search key: (needle, max_results, searches, hit_no, doc_id).

        Each key gets its first ``max_results`` matches; a negative value drops that many from the
        end. The ``searches`` column counts the input rows that share the key.
        """
        return self._answer(searches)[1].drop("page_no")

    def with_hit_rows(
        self, searches: DataFrame, spread_by: str, fields: Sequence[str]
    ) -> DataFrame:
        """Return one row per search and hit, adding ``hit_no``, ``doc_id`` and ``fields``.

        To limit skew, a search key with many hits is partitioned by page. A key shared by many
        searches is salted on ``spread_by``, the column that distinguishes them. The document fields
        are joined last.
        """
        pages, hits, matches = self._answer(searches)
        hot_keys = HotKeys(searches, SEARCH_KEY)
        pages = hot_keys.replicate(pages.select(*SEARCH_PAGE_KEY))
        hits = hot_keys.replicate(hits.drop("searches"))
        search_pages = lookup(
            hot_keys.salt(searches, spread_by),
            pages,
            [*SEARCH_KEY, SALT_COLUMN],
            "inner",
        )
        hit_rows = lookup(
            search_pages, hits, [*SEARCH_PAGE_KEY, SALT_COLUMN], "inner"
        ).drop("page_no", SALT_COLUMN)
        return self._with_fields(hit_rows, matches, fields, spread_by)

    def with_hit_lists(
        self,
        searches: DataFrame,
        spread_by: str,
        fields: Sequence[str],
        output_col: str = "hits",
    ) -> DataFrame:
        """Add ``output_col``, an ordered array of each search's hits as (doc_id, fields)."""
        _, hits, matches = self._answer(searches)
        hits = self._with_fields(hits, matches, fields, "needle")
        hit_lists = collect_ordered_values(
            hits, SEARCH_KEY, "hit_no", struct("doc_id", *fields), output_col
        )
        return salted_lookup(searches, hit_lists, SEARCH_KEY, spread_by).withColumn(
            output_col, coalesce_to_empty_array(output_col)
        )

    def _answer(self, searches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return (pages, hits, matches): one row per search key and page, per hit and per match."""
        limit = col("max_results")
        eligible_searches = searches.where(col("needle").isNotNull() & (limit != 0))
        distinct_searches = materialize(
            eligible_searches.groupBy(*SEARCH_KEY).agg(count("*").alias("searches"))
        )
        needles = distinct_searches.withColumn(
            "depth", when(limit < 0, ALL_MATCHES).otherwise(limit)
        )
        matches = assign_blocks_by_range(self._matches(needles), ["needle"], ["doc_id"])

        ranked = add_row_numbers(matches, ["needle"], ["doc_id"], "hit_no", 1)
        ranked = ranked.withColumn("page_no", page_index(col("hit_no") - 1))
        pages = (
            distinct_searches.join(matches.groupBy("needle").count(), "needle")
            .withColumn("returned", clamp_slice_length(col("count"), limit))
            .withColumn("page_no", explode(page_numbers(col("returned"))))
        )
        hits = (
            pages.join(force_shuffle_join(ranked), ["needle", "page_no"])
            .where(col("hit_no") <= col("returned"))
            .select(*SEARCH_PAGE_KEY, "searches", "hit_no", "doc_id")
        )
        return pages, hits, matches

    def _matches(self, needles: DataFrame) -> DataFrame:
        """Return (needle, doc_id) for at least the first ``depth`` matches of each needle."""
        matches = find_matches(needles, self._lowered, ["doc_id"], DOCUMENT_FIELDS)
        return matches.select("needle", "doc_id")

    def _fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return at least the documents whose ``doc_id`` is in the materialized ``keys_df``."""
        return self.documents

    def _with_fields(
        self, hits: DataFrame, matches: DataFrame, fields: Sequence[str], spread_by: str
    ) -> DataFrame:
        if not fields:
            return hits
        documents = prefilter_by_keys(
            self._fetch(matches).select("doc_id", *fields), matches, ["doc_id"]
        )
        return salted_lookup(hits, documents, ["doc_id"], spread_by)


def find_first_matches(
    needles: DataFrame, texts: DataFrame, key: Sequence[str], field: str, limit: int
) -> DataFrame:
    """Return each needle's first ``limit`` matching rows by key, with ``needle`` and ``hit_no``.

    Duplicate rows count once. Each task emits only its local top matches, so this requires neither
    range blocks nor sorted input.
    """
    limited_needles = materialize(needles.withColumn("depth", lit(limit)))
    matches = find_matches(
        limited_needles, texts.withColumn("_lowered", lower(field)), key, ["_lowered"]
    )
    hit_no = dense_rank().over(Window.partitionBy("needle").orderBy(*key))
    top_matches = matches.withColumn("hit_no", hit_no).where(col("hit_no") <= limit)
    return top_matches.select(
        "needle", col("hit_no").cast("long"), *texts.columns
    ).distinct()
