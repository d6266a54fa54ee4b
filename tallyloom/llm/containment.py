"""Column expressions for word shingles and exact containment checks of short texts in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyloom.functions.arrays import coalesce_to_empty_array
from tallyloom.llm.staging import with_join_hint, apply_bloom_filter
from tallyloom.operators.joins import force_shuffle_join, salted_lookup
from tallyloom.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Composite hash key that distinguishes rows even when their ids are null or duplicated.
ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
DOCUMENT_COLUMNS = ["doc_id", "text"]


def with_row_keys(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and add the ``ROW_KEY_COLUMNS``."""
    keys = (
        xxhash64(column).alias(name)
        for column, name in zip(DOCUMENT_COLUMNS, ROW_KEY_COLUMNS)
    )
    return documents.select("doc_id", "text", *keys)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def hash_shingle_at(words_col: str, position: Column, width: int) -> Column:
    """Hash up to ``width`` words starting at ``position``."""
    return xxhash64(*(get(words_col, position + offset) for offset in range(width)))


def shingles(words_col: str, width: Column | int) -> Column:
    """Return the shingle hashes in order, consistent with ``hash_shingle_at``.

    An array with fewer than ``width`` words produces a single shingle.
    """
    starts = sequence(lit(1), greatest(size(words_col) - width + 1, lit(1)))
    return transform(starts, lambda start: xxhash64(F.slice(words_col, start, width)))


def prepare_targets(texts: DataFrame, name_col: str, width: int) -> DataFrame:
    """Convert search texts (``name_col``, text) to (target, name, width, shingles).

    A text with fewer than ``width`` words becomes one shingle whose width is its word count. Texts
    with no words are dropped, and rows are deduplicated.
    """
    return materialize(
        texts.select(col(name_col).alias("name"), words("text").alias("words"))
        .distinct()
        .where(size("words") > 0)
        .withColumn("width", least(size("words"), lit(width)))
        .select(
            monotonically_increasing_id().alias("target"),
            "name",
            "width",
            shingles("words", col("width")).alias("shingles"),
        )
    )


def get_shingle_widths(targets: DataFrame) -> list[int]:
    """Return the sorted distinct shingle widths. Their count is at most the configured width."""
    return sorted(targets.agg(collect_set("width")).first()[0]) or [1]


def held_shingles(
    rows: DataFrame, candidates: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return (row key, name, shingles, held) for distinct (row key, target) candidates.

    ``held`` lists the target's distinct ``shingles`` that occur anywhere in the document. A Bloom
    filter prunes documents with no candidates before the shuffle.
    """
    candidates = materialize(candidates)
    target_shingles = targets.withColumn("shingles", array_distinct("shingles"))
    targets_by_document = (
        salted_lookup(
            candidates, target_shingles, ["target"], ROW_KEY_COLUMNS[0], "inner"
        )
        .groupBy(*ROW_KEY_COLUMNS, "width")
        .agg(collect_list(struct("name", "shingles")).alias("targets"))
    )
    candidate_documents = apply_bloom_filter(
        rows.drop("doc_id"), candidates, "text_hash"
    )

    # Shingle each document once per width instead of once per candidate target.
    matched_shingles = array_intersect(
        flatten("targets.shingles"), shingles("words", col("width"))
    )
    return (
        candidate_documents.join(
            force_shuffle_join(targets_by_document), ROW_KEY_COLUMNS
        )
        .withColumn("words", words("text"))
        .select(*ROW_KEY_COLUMNS, "targets", matched_shingles.alias("held"))
        .select(*ROW_KEY_COLUMNS, "held", inline_outer("targets"))
        .withColumn("held", array_intersect("held", "shingles"))
    )


def verify_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    targets: DataFrame,
    name_col: str,
    threshold: float,
) -> DataFrame:
    """Verify distinct (row key, target) candidates by exact containment.

    Containment is the fraction of a target's distinct shingles that occur anywhere in the document.
    Returns (row key, matches) for documents with at least one match. ``matches`` lists one
    (``name_col``, containment) entry per name at or above ``threshold``, sorted by descending
    containment and then by name.
    """
    sorted_matches = sort_array(
        collect_list(struct((-col("share")).alias("loss"), "name"))
    )

    def to_match_struct(entry: Column) -> Column:
        return struct(
            entry["name"].alias(name_col), (-entry["loss"]).alias("containment")
        )

    return (
        held_shingles(rows, candidates, targets)
        .groupBy(*ROW_KEY_COLUMNS, "name")
        .agg(F.max(size("held") / size("shingles")).alias("share"))
        .where(col("share") >= threshold)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(transform(sorted_matches, to_match_struct).alias("matches"))
    )


def with_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (doc_id, matches) for every document, given the output of ``verify_candidates``."""
    joined = (
        with_row_keys(documents)
        .drop("text")
        .join(force_shuffle_join(matches), ROW_KEY_COLUMNS, "left")
    )
    return joined.select("doc_id", coalesce_to_empty_array("matches").alias("matches"))


def drop_matched_documents(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by ``verify_candidates``, preserving all columns."""
    matched_keys = materialize(matches.select(ROW_KEY_COLUMNS))
    join_conditions = [
        xxhash64(documents[column]) == matched_keys[key]
        for key, column in zip(ROW_KEY_COLUMNS, DOCUMENT_COLUMNS)
    ]
    return documents.join(with_join_hint(matched_keys), join_conditions, "left_anti")
