"""Prevent partition skew caused by heavily duplicated rows.

Texts are assigned to blocks by row hash, so that task retries are deterministic. Copies of a text
with different ids are distributed naturally, but identical rows would all land in the same block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tallyloom.operators.pages import explode_positions

COPIES_COLUMN = "copies"

# Collapse duplicates when more than this many rows share an id.
MAX_DUPLICATES = 16

# Maximum number of hot ids to filter on during the scan. Above this, all rows are deduplicated.
MAX_LISTED_IDS = 1000


def collapse_duplicates(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text, copies) with no row appearing more than ``MAX_DUPLICATES`` times.

    The ``copies`` of identical rows sum to their count in ``documents``. Detecting hot ids reads
    only the id column, and only their texts are shuffled unless there are too many hot ids to list.
    """
    rows = documents.select("doc_id", "text")
    id_hash = xxhash64("doc_id")
    counts = (
        rows.groupBy(id_hash.alias("id_hash"))
        .count()
        .where(col("count") > MAX_DUPLICATES)
    )
    hot_hashes = [
        row.id_hash for row in counts.orderBy("id_hash").take(MAX_LISTED_IDS + 1)
    ]
    should_collapse = (
        id_hash.isin(hot_hashes) if len(hot_hashes) <= MAX_LISTED_IDS else lit(True)
    )
    collapsed = (
        rows.where(should_collapse)
        .groupBy("doc_id", "text")
        .agg(count("*").alias(COPIES_COLUMN))
    )
    return collapsed.union(
        rows.where(~should_collapse).withColumn(COPIES_COLUMN, lit(1))
    )


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Explode each materialized row into ``copies`` rows across tasks, indexed by ``copy``."""
    is_single = col(COPIES_COLUMN) == 1
    columns = rows.drop(COPIES_COLUMN).columns
    exploded = explode_positions(
        rows.where(~is_single), columns, col(COPIES_COLUMN), "copy"
    )
    return (
        rows.where(is_single)
        .withColumn("copy", lit(0))
        .unionByName(exploded)
        .drop(COPIES_COLUMN)
    )
