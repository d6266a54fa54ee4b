"""A persistent cache of text job results, keyed by a fingerprint of the input and code version."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, sha2, struct, substring, unhex

from tallyloom.functions.text import word_count
from tallyloom.operators.chunks import LINE_KEY, drop_null_lines
from tallyloom.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    lookup,
    force_shuffle_join,
    salted_lookup,
)
from tallyloom.operators.ordering import assign_blocks_by_range
from tallyloom.operators.reuse import (
    fingerprint,
    make_partitioner,
    fingerprint_lists,
    compute_missing_results,
    read_matching_rows,
)
from tallyloom.operators.summaries import summarize
from tallyloom.session import materialize
from tallyloom.sources.archive import describe_chunks, write_archive
from tallyloom.sources.store import Workspace

DIGEST_BYTES = 16

# Number of new chunks or batches per commit. Each commit rescans the lines, so the number of
# commits is capped.
ROWS_PER_COMMIT = 5_000_000
MAX_COMMITS = 8

CHUNK_PAGES_SCHEMA = (
    "fingerprint string, page_no bigint, lines array<string>, words bigint"
)
SUMMARIES_SCHEMA = """archive_id string, computed_by bigint, chunks bigint, lines bigint, words bigint,
    first_line string, archive string"""

# Expands chunks to one row per page, with the chunk's columns, page_no and the uppercased lines.
PageSource = Callable[[DataFrame], DataFrame]


def fingerprint_chunks(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each chunk's ``size`` in lines, its ``input_fingerprint`` and its ``fingerprint``.

    The input is the ordered list of raw lines; ``fingerprint`` covers the code version as well.
    Lines are hashed before any shuffle. The result is checkpointed.
    """
    digest = substring(unhex(sha2("line", 256)), 1, DIGEST_BYTES).alias("digest")
    digests = drop_null_lines(lines).select(*LINE_KEY, digest).distinct()
    blocks = assign_blocks_by_range(digests, ["chunk_id"], ["line_no"])
    input_fingerprints = fingerprint_lists(blocks, ["chunk_id"], "line_no", "digest")
    return materialize(
        chunks.join(input_fingerprints, "chunk_id", "left")
        .fillna(0, ["size"])
        .withColumnRenamed("fingerprint", "input_fingerprint")
        .withColumn("fingerprint", fingerprint("code_version", "input_fingerprint"))
    )


def fingerprint_batches(chunks: DataFrame) -> DataFrame:
    """Compute each batch's ``archive_id`` by hashing its ordered list of chunk fingerprints."""
    digests = chunks.select(
        "batch_id", "chunk_id", unhex("fingerprint").alias("digest")
    )
    blocks = assign_blocks_by_range(digests, ["batch_id"], ["chunk_id"])
    batches = fingerprint_lists(blocks, ["batch_id"], "chunk_id", "digest")
    return materialize(
        batches.select("batch_id", col("fingerprint").alias("archive_id"))
    )


class TextStore:
    """Processed chunks, archives and summaries, persisted across runs."""

    def __init__(self, store: Workspace):
        self.store = store
        self.pages = store.table("chunk_pages", CHUNK_PAGES_SCHEMA)
        self.summaries = store.table("summaries", SUMMARIES_SCHEMA)

    def process_chunks(
        self, requested: DataFrame, page_source: PageSource
    ) -> DataFrame:
        """Compute and store pages for uncached chunks in ``requested`` (one per fingerprint).

        Returns the pages of all requested chunks; see ``compute_missing_results``.
        """

        def compute_pages(missing: DataFrame) -> DataFrame:
            words = word_count(array_join("lines", "\n")).alias("words")
            return page_source(missing).select(
                "fingerprint", "chunk_id", "page_no", "lines", words
            )

        partitioner = make_partitioner("chunk_id", ROWS_PER_COMMIT, MAX_COMMITS)
        return compute_missing_results(
            requested, self.pages, compute_pages, parts=partitioner
        )

    def stored_pages(self, chunks: DataFrame) -> DataFrame:
        """Read the pages of processed chunks from the store. Usable as a ``PageSource``.

        To limit skew, large chunks are partitioned by page, as in ``chunk_pages``, and hot
        fingerprints are salted.
        """
        hot_keys = HotKeys(chunks, ["fingerprint"])
        # After a single run nearly all stored pages are needed, so prefiltering is not worthwhile.
        has_multiple_commits = len(self.pages.commits) > 1
        cached_pages = (
            read_matching_rows(self.pages, chunks, ["fingerprint"])
            if has_multiple_commits
            else self.pages.read()
        )
        pages = hot_keys.replicate(cached_pages)
        page_key = ["fingerprint", SALT_COLUMN, "page_no"]
        salted_chunks = hot_keys.salt(chunks, struct("batch_id", "chunk_id"))
        chunk_page_keys = lookup(
            salted_chunks,
            pages.select(*page_key),
            ["fingerprint", SALT_COLUMN],
            "inner",
        )
        return (
            force_shuffle_join(pages).join(chunk_page_keys, page_key).drop(SALT_COLUMN)
        )

    def summarize_batches(
        self, batches: DataFrame, chunks: DataFrame, page_source: PageSource
    ) -> DataFrame:
        """Add the summary columns and a ``reused`` flag to each batch (batch_id, archive_id).

        For each new ``archive_id``, the batch with the lowest id is merged and archived, and its
        summary is read back from the archive. A batch's text is stored in the table at ``archive``,
        under the batch id ``computed_by``.
        """

        def archive_and_summarize(missing: DataFrame) -> DataFrame:
            batch_chunks = materialize(
                salted_lookup(chunks, missing, ["batch_id"], "chunk_id", "inner")
            )
            # Named after the next summaries commit, so a retry overwrites any orphaned archive.
            table = self.store.table(f"archives/{len(self.summaries.commits)}")
            archive = write_archive(table, page_source(batch_chunks))
            return (
                summarize(
                    describe_chunks(batch_chunks, archive), ["archive_id", "batch_id"]
                )
                .withColumn("computed_by", col("batch_id"))
                .withColumn("archive", lit(table.path))
                .drop("failed_chunks")
            )

        requested = batches.groupBy("archive_id").agg(
            F.min("batch_id").alias("batch_id")
        )
        partitioner = make_partitioner("batch_id", ROWS_PER_COMMIT, MAX_COMMITS)
        summaries = compute_missing_results(
            requested,
            self.summaries,
            archive_and_summarize,
            "archive_id",
            parts=partitioner,
        )
        is_newly_computed = col("fresh") & (col("computed_by") == col("batch_id"))
        batch_summaries = salted_lookup(batches, summaries, ["archive_id"], "batch_id")
        return batch_summaries.withColumn("reused", ~is_newly_computed)
