"""Transformations for chunks of text lines.

A chunk is one row in the chunk manifest (chunk_id, batch_id) plus zero or more rows in the lines
table (chunk_id, line_no, line). Empty chunks appear only in the manifest. Throughout this module,
duplicate lines count once, and text excludes null lines and orphan lines (those whose chunk is not
in the manifest).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import length, collect_ordered_list
from tallyloom.functions.text import byte_count, line_count, word_count
from tallyloom.operators.joins import (
    get_broadcastable_keys,
    force_shuffle_join,
    salted_lookup,
)
from tallyloom.operators.ordering import (
    collect_ordered_values,
    add_row_numbers,
    assign_blocks_by_range,
    add_exclusive_prefix_sums,
)
from tallyloom.operators.pages import page_index
from tallyloom.session import materialize

EMPTY_CHUNK = "empty chunk"
LINE_KEY = ["chunk_id", "line_no"]
PAGE_KEY = ["chunk_id", "page_no"]


def drop_null_lines(lines: DataFrame) -> DataFrame:
    """Drop rows where ``line`` is null."""
    return lines.where(col("line").isNotNull())


def drop_orphan_lines(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop lines whose chunk is not in the manifest.

    There are usually few enough orphan chunk IDs to broadcast, which avoids shuffling the text.
    """
    delivered_ids = lines.select("chunk_id").distinct()
    orphan_ids = materialize(delivered_ids.join(chunks, "chunk_id", "left_anti"))
    broadcast_ids = get_broadcastable_keys(orphan_ids, ["chunk_id"])
    if broadcast_ids is None:
        return salted_lookup(lines, orphan_ids, ["chunk_id"], "line_no", "left_anti")
    return lines.join(broadcast_ids, "chunk_id", "left_anti")


def compute_line_sizes(lines: DataFrame) -> DataFrame:
    """Compute line sizes, then deduplicate, so that the counts are shuffled instead of the text."""
    return lines.select(
        *LINE_KEY,
        word_count("line").alias("words"),
        line_count("line").alias("text_lines"),
        byte_count("line").alias("byte_count"),
    ).dropDuplicates(LINE_KEY)


def add_chunk_sizes(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each chunk's ``lines``, ``null_lines``, ``byte_count``, ``words`` and ``error``."""
    sizes = (
        compute_line_sizes(lines)
        .groupBy("chunk_id")
        .agg(
            count("byte_count").alias("lines"),
            count_if(col("byte_count").isNull()).alias("null_lines"),
            F.sum("byte_count").alias("byte_count"),
            F.sum("words").alias("words"),
        )
    )
    chunks_with_sizes = chunks.join(sizes, "chunk_id", "left")
    return flag_empty_chunks(
        chunks_with_sizes.fillna(0, ["lines", "null_lines", "byte_count"])
    )


def flag_empty_chunks(counts: DataFrame) -> DataFrame:
    """Add ``error``, set for empty chunks (those whose ``words`` is null)."""
    return counts.withColumn("error", when(col("words").isNull(), EMPTY_CHUNK))


def aggregate_batch_counts(counts: DataFrame) -> DataFrame:
    """Collect each batch's ``word_counts`` and ``failed_chunk_ids``, both in chunk order."""
    outcome = struct("chunk_id", "words", col("error").isNull().alias("ok"))
    return collect_ordered_values(
        counts, ["batch_id"], "chunk_id", outcome, "outcomes"
    ).select(
        "batch_id",
        F.filter("outcomes", lambda chunk: chunk["ok"])["words"].alias("word_counts"),
        F.filter("outcomes", lambda chunk: ~chunk["ok"])["chunk_id"].alias(
            "failed_chunk_ids"
        ),
    )


def chunk_pages(
    chunks: DataFrame, lines: DataFrame, value: Column | str = "line"
) -> DataFrame:
    """Return one row per chunk and ``page_no``, collecting each line's ``value`` into ``lines``.

    Joining the text on ``chunk_id`` would send a skewed chunk to a single task. Instead, only the
    page numbers are joined on that key. The text is then joined by page, reusing the shuffle that
    sorts and deduplicates the lines.
    """
    page_keys = lines.select(
        "chunk_id", page_index("line_no").alias("page_no")
    ).distinct()
    matched_pages = salted_lookup(page_keys, chunks, ["chunk_id"], "page_no", "inner")
    return force_shuffle_join(_group_into_pages(lines, value)).join(
        matched_pages, PAGE_KEY
    )


def build_uppercase_pages(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``chunk_pages`` with the lines uppercased."""
    return chunk_pages(chunks, lines).withColumn("lines", transform("lines", upper))


def merge_segments(
    chunks: DataFrame, lines: DataFrame, segment_lines: int
) -> DataFrame:
    """Concatenate each chunk's uppercased lines into segments of ``segment_lines`` lines.

    The last segment may be shorter. A prefix sum gives each page's line offset, which is used to
    split the page at segment boundaries.
    """
    page_groups = drop_null_lines(lines).groupBy(
        "chunk_id", page_index("line_no").alias("page_no")
    )
    sizes = page_groups.agg(length(collect_set("line_no")).alias("size"))
    matched_pages = salted_lookup(
        sizes, chunks.select("chunk_id"), ["chunk_id"], "page_no", "inner"
    )
    blocks = assign_blocks_by_range(matched_pages, ["chunk_id"], ["page_no"])
    offsets = add_exclusive_prefix_sums(
        blocks, ["chunk_id"], ["page_no"], {"offset": col("size")}
    )

    first_line = col("offset")
    last_line = col("offset") + col("size") - 1
    overlapping_segments = sequence(
        floor(first_line / segment_lines), floor(last_line / segment_lines)
    )
    end = ((col("segment_no") + 1) * segment_lines - first_line).cast("int")
    start = greatest(end - segment_lines, lit(0))
    return (
        force_shuffle_join(_group_into_pages(lines, "line"))
        .join(offsets, PAGE_KEY)
        .withColumn("segment_no", explode(overlapping_segments))
        .withColumn("piece", F.slice("lines", start + 1, end - start))
        .groupBy("chunk_id", "segment_no")
        .agg(
            F.sum(length("piece")).alias("lines"),
            collect_ordered_list("page_no", array_join("piece", "\n")).alias(
                "merged_text"
            ),
        )
        .withColumn("merged_text", upper(array_join("merged_text", "\n")))
    )


def compute_line_offsets(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Locate each line in its batch's text: ``archive_line``, ``byte_offset``, ``byte_length``."""
    sizes = compute_line_sizes(lines.withColumn("line", upper("line"))).drop("words")
    batches = chunks.select("chunk_id", "batch_id")
    matched_lines = salted_lookup(
        sizes, batches, ["chunk_id"], "line_no", "inner"
    ).dropna()
    increments = {
        "lines_before": col("text_lines"),
        "byte_offset": col("byte_count") + 1,
    }
    blocks = assign_blocks_by_range(matched_lines, ["batch_id"], LINE_KEY)
    return add_exclusive_prefix_sums(blocks, ["batch_id"], LINE_KEY, increments).select(
        *LINE_KEY,
        "batch_id",
        (col("lines_before") + 1).alias("archive_line"),
        "byte_offset",
        col("byte_count").alias("byte_length"),
    )


def find_skewed_chunks(sizes: DataFrame, skew_factor: int) -> DataFrame:
    """Return chunks over ``skew_factor`` times the mean line count, with line share and rank."""
    sizes = materialize(sizes)
    total_chunks, total_lines = sizes.agg(
        count("*"), zeroifnull(F.sum("lines"))
    ).first()
    skewed = sizes.where(
        col("lines") > skew_factor * total_lines // max(total_chunks, 1)
    )
    largest_first = [desc("lines"), "chunk_id"]
    ranked = add_row_numbers(
        assign_blocks_by_range(skewed, [], largest_first),
        [],
        largest_first,
        "size_rank",
        1,
    )
    return ranked.withColumn("line_share", try_divide("lines", lit(total_lines)))


def audit_delivery(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile delivered lines with the manifest, returning one row per chunk found in either."""
    delivery_stats = (
        lines.groupBy(*LINE_KEY)
        .agg(count("*").alias("copies"), (count("line") == 0).alias("is_null"))
        .groupBy("chunk_id")
        .agg(
            count("*").alias("lines"),
            count_if("is_null").alias("null_lines"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            greatest(
                F.max("line_no") - count_if(col("line_no") >= 0) + 1, lit(0)
            ).alias("missing_lines"),
        )
    )
    count_cols = ["lines", "null_lines", "repeated_rows", "missing_lines"]
    status = (
        when(col("batch_id").isNull(), "unlisted")
        .when(col("lines") == 0, "empty")
        .when(col("missing_lines") > 0, "gaps")
        .when(col("null_lines") > 0, "null_lines")
        .otherwise("ok")
    )
    joined = chunks.join(delivery_stats, "chunk_id", "full").fillna(0, count_cols)
    return joined.select("chunk_id", "batch_id", *count_cols, status.alias("status"))


def _group_into_pages(lines: DataFrame, value: Column | str) -> DataFrame:
    page_groups = drop_null_lines(lines).groupBy(
        "chunk_id", page_index("line_no").alias("page_no")
    )
    return page_groups.agg(collect_ordered_list("line_no", value).alias("lines"))
