"""Find benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so equal-length sketches would
rarely collide. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and
each partition's parameters are derived from its upper bound:

- An item's sketch is its k smallest shingle hashes, where k exceeds the number of shingles a
  document can be missing and still match the partition's largest item.
- A document's sketch contains all its hashes up to the partition's hash cutoff, the maximum value
  in that partition's item sketches. The sketch therefore grows with the document.

A document that contains an item is guaranteed a known minimum number of sketch collisions with it,
so there are no false negatives. Pairs that reach this minimum are verified by exact containment.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
)

from tallyloom.llm.containment import (
    ROW_KEY_COLUMNS,
    with_row_keys,
    prepare_targets,
    hash_shingle_at,
    verify_candidates,
    with_matches,
    drop_matched_documents,
    words,
)
from tallyloom.llm.staging import probe_index
from tallyloom.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Sketch values beyond the minimum needed for full recall. Each adds one required collision.
EXTRA_SKETCH_VALUES = 2


def find_benchmark_items(
    documents: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find the matching ``items`` (item_id, text) for each row of ``documents`` (doc_id, text).

    A document matches an item if it contains at least ``threshold`` of the item's distinct
    ``width``-word shingles, ignoring case, whitespace and punctuation. Shorter items must appear in
    full. ``matches`` lists (item_id, containment) by descending containment and then by id, and
    ``contaminated`` is true if there are any matches.

    Documents and items with null text or no words never match. Items are deduplicated. Every
    document row is evaluated on its own text and returned, even if its id is null or duplicated.
    """
    document_matches = with_matches(
        documents, _find_matches(documents, items, width, threshold)
    )
    return document_matches.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_items``, preserving all columns."""
    return drop_matched_documents(
        documents, _find_matches(documents, items, width, threshold)
    )


def _find_matches(
    documents: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    keyed_documents = with_row_keys(documents)
    targets = prepare_targets(items, "item_id", width)
    index = materialize(_build_item_sketches(targets, threshold))

    # A document's per-partition sketches are nested, so the highest cutoff covers all partitions.
    max_hash_by_width = dict(index.groupBy("width").agg(F.max("value")).collect()) or {
        width: -(2**63)
    }
    sketches = (
        _build_document_sketches(keyed_documents, *params)
        for params in max_hash_by_width.items()
    )
    probes = reduce(DataFrame.union, sketches)
    index = index.drop("width")
    candidates = (
        probe_index(probes, index, "value", ROW_KEY_COLUMNS[0])
        .groupBy(*ROW_KEY_COLUMNS, "target", "collisions_needed")
        .count()
        .where(col("count") >= col("collisions_needed"))
        .select(*ROW_KEY_COLUMNS, "target")
    )
    return verify_candidates(keyed_documents, candidates, targets, "item_id", threshold)


def _build_item_sketches(targets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per value in each item's sketch. Size partition bounds are powers of two."""

    def max_missing_shingles(num_shingles: Column) -> Column:
        # The epsilon guards against rounding error; overestimating cannot cause false negatives.
        return floor(num_shingles * (1 - threshold) + 1e-6).cast("int")

    num_shingles = size("hashes")
    partition_bound = F.pow(lit(2), ceil(log2(num_shingles)))
    sketch_size = least(
        max_missing_shingles(partition_bound) + 1 + EXTRA_SKETCH_VALUES, num_shingles
    )
    return targets.withColumn("hashes", sort_array(array_distinct("shingles"))).select(
        "target",
        "width",
        (sketch_size - max_missing_shingles(num_shingles)).alias("collisions_needed"),
        explode(F.slice("hashes", 1, sketch_size)).alias("value"),
    )


def _build_document_sketches(
    keyed_documents: DataFrame, width: int, max_hash: int
) -> DataFrame:
    last_start = greatest(size("words") - width, lit(0))
    return (
        keyed_documents.select(*ROW_KEY_COLUMNS, words("text").alias("words"))
        .select("*", explode(sequence(lit(0), last_start)).alias("position"))
        .select(
            *ROW_KEY_COLUMNS,
            hash_shingle_at("words", col("position"), width).alias("value")
        )
        .where(col("value") <= max_hash)
    )
