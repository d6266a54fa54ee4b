"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (rarest first).

Two similar sets share a shingle in their prefixes, so prefix shingles are the join key. A candidate
pair must pass length, positional and suffix filters (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008), and is then verified once against the full sets.

Identical sets are deduplicated into one *node*, identified by their smallest id. Nodes that share a
prefix shingle form a *bucket*. A large group of near duplicates has far more pairs than are needed
to connect it, so only pairs in different connected components are compared. The members of a large
bucket are first compared with a single pivot, which connects such groups. Its *outsiders*, the
members outside its largest component, are then compared with all members.
"""

from fractions import Fraction
from functools import reduce
from itertools import count
from math import inf
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_count,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.components import find_connected_components
from tallyloom.llm.repeated_rows import COPIES_COLUMN, expand_duplicates
from tallyloom.llm.shingle_sets import (
    SIGNATURE_COLUMNS,
    build_ordered_sets,
    compute_set_digest,
)
from tallyloom.llm.staging import (
    materialize_and_release,
    with_join_hint,
    size_aware_join,
)
from tallyloom.operators.joins import SALT_COLUMN, HotKeys, lookup, force_shuffle_join
from tallyloom.session import materialize
from tallyloom.sources.store import empty_dataframe

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum number of outsiders to compare with their entire bucket. Outsiders that remain after a
# pivot pass rarely pass the filters, so a higher limit is affordable for them.
INITIAL_SMALL_BUCKET_LIMIT = 3
POST_PIVOT_SMALL_BUCKET_LIMIT = 256

MEMBERS_PER_SALT = 256


def find_similar_groups(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute ``n_shingles`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each text becomes the set of
    its distinct shingles of ``width`` words, as 64-bit hashes; a shorter text is a single shingle.
    Two documents share an edge if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component.

    A null or blank text has no shingles and no edges. A row with a null id has no edges and a null
    component. Duplicate rows are all returned. Different texts with the same id each keep their
    own row, but merge the components they are connected to.
    """
    return _JaccardJoin(documents, width, threshold).grouped_rows().drop("digest")


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id document in each ``find_similar_groups`` group, with all its columns.

    Rows with a null id are kept. Other rows are deduplicated on id and text. A text with no
    matches is kept even if another text with the same id is dropped.
    """
    grouped = _JaccardJoin(documents, width, threshold).grouped_rows()
    is_duplicate = col("doc_id") != col("component_id")
    affected_ids = materialize(
        grouped.groupBy("doc_id")
        .agg(bool_and(is_duplicate).alias("goes"), F.count("doc_id").alias("rows"))
        .where(col("goes") | (col("rows") > 1))
    )
    same_id = documents["doc_id"] == affected_ids["doc_id"]
    unaffected_rows = documents.join(with_join_hint(affected_ids), same_id, "left_anti")
    repeated_ids = affected_ids.where(~col("goes"))
    if repeated_ids.isEmpty():
        return unaffected_rows
    # A repeated id does not identify which texts to drop, so also match on the shingle set digest.
    duplicates = force_shuffle_join(
        grouped.where(is_duplicate).select("doc_id", "digest").distinct()
    )
    return unaffected_rows.union(
        documents.join(with_join_hint(repeated_ids), same_id, "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .select(
            "doc_id",
            compute_set_digest("text", width).alias("digest"),
            struct("*").alias("row"),
        )
        .join(duplicates, ["doc_id", "digest"], "left_anti")
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct sets (a, b, similarity) and the duplicates (doc_id, node).

    Edges connect nodes, with ``a < b``. The second DataFrame has one row for each additional id
    that a node represents. The edge count is quadratic in the size of a near-duplicate group, so
    prefer ``find_similar_groups`` unless the edges are needed. The same matching rules apply.
    """
    join = _JaccardJoin(documents, width, threshold)
    postings = join.postings.withColumn("component", col("node"))
    pairs = join.candidates(
        join.members(postings, _find_multi_component_buckets(postings, 0)), few=inf
    )
    doc_nodes = size_aware_join(
        join.rows.select("doc_id", "digest").dropna().distinct(),
        join.sets.select("digest", "node"),
        ["digest"],
        "doc_id",
    )
    edges = join.verify(materialize(pairs)).select("a", "b", "similarity")
    return edges, doc_nodes.where(col("doc_id") != col("node")).select("doc_id", "node")


class _JaccardJoin:
    """Materialized shingle sets for a corpus, and the stages of their self-join."""

    def __init__(self, documents: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.rows = materialize_and_release(
            build_ordered_sets(documents, width, self.threshold)
        )
        set_data = when(size("shared") > 0, struct("n_shingles", "shared", "prefix"))
        self.sets = materialize(
            self.rows.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"), any_value(set_data, True).alias("lists")
            )
            .select("digest", "node", "lists.*")
        )
        suffix_length = col("shared_size") - col("pos") - 1
        self.postings = self.sets.select(
            "node",
            "n_shingles",
            size("shared").alias("shared_size"),
            posexplode("prefix"),
        ).select("node", "n_shingles", suffix_length.alias("rest"), "col.*")

    def grouped_rows(self) -> DataFrame:
        """Return (doc_id, n_shingles, digest, component_id) for every row of the corpus."""
        nodes = self.sets.select("digest", "node")
        digest_labels = (
            nodes.join(self.components(), "node")
            .select("digest", "component")
            .distinct()
        )
        rows = expand_duplicates(
            self.rows.select("doc_id", COPIES_COLUMN, "n_shingles", "digest")
        )
        rows = rows.withColumn("row", xxhash64("doc_id", "copy"))
        has_digest = col("digest").isNotNull()
        return (
            size_aware_join(
                rows.where(has_digest), materialize(digest_labels), ["digest"], "row"
            )
            .unionByName(rows.where(~has_digest).withColumn("component", col("doc_id")))
            .select(
                "doc_id", "n_shingles", "digest", col("component").alias("component_id")
            )
        )

    def components(self) -> DataFrame:
        """Return (node, component) for every node.

        Buckets with few outsiders are resolved in one pass; only the rest carry over to the next.
        Those get two pivot passes, then more for as long as each pass halves their pair count.
        """
        labels = self.sets.select("node", col("node").alias("component"))
        postings = self.postings.withColumn("component", col("node"))
        checked_pairs = empty_dataframe(labels.sparkSession, "a bigint, b bigint")
        pair_count = None
        for iteration in count():
            buckets = _find_multi_component_buckets(postings, iteration)
            stats = buckets.agg(F.sum("pairs"), F.max("outsiders")).first()
            prev_pair_count, (pair_count, max_outsiders) = pair_count, stats
            if not pair_count:
                break
            stalled = iteration >= 2 and pair_count > prev_pair_count / 2
            probe_limit = (
                inf
                if stalled
                else (
                    POST_PIVOT_SMALL_BUCKET_LIMIT
                    if iteration
                    else INITIAL_SMALL_BUCKET_LIMIT
                )
            )
            members = self.members(postings, buckets)
            pairs = materialize(
                self.candidates(members, probe_limit).join(
                    checked_pairs, ["a", "b"], "left_anti"
                )
            )
            checked_pairs = checked_pairs.union(pairs.select("a", "b"))
            if not pairs.isEmpty():
                edges = self.verify(pairs).select("one", "other").toDF("a", "b")
                roots = find_connected_components(edges).toDF("component", "root")
                merged = size_aware_join(labels, roots, ["component"], "node", "left")
                component = coalesce("root", "component").alias("component")
                labels = materialize(merged.select("node", component))
            if max_outsiders <= probe_limit:
                break
            unresolved = members.where(col("outsiders") > probe_limit).select(
                self.postings.columns
            )
            postings = size_aware_join(unresolved, labels, ["node"], "shingle")
        return labels

    def members(self, postings: DataFrame, buckets: DataFrame) -> DataFrame:
        """Join postings to their bucket statistics and materialize the result.

        Postings that fail the positional filter even against the bucket's shortest set are dropped.
        """
        can_match = self._suffices(1 + col("rest"), col("n_shingles") + col("shortest"))
        return materialize(
            size_aware_join(postings, buckets, ["shingle"], "node").where(can_match)
        )

    def candidates(self, members: DataFrame, few: float) -> DataFrame:
        """Return distinct node pairs (a, b) that may connect two components (one, other).

        A bucket with at most ``few`` outsiders is probed by all of them, and otherwise by its
        pivot. Large buckets are salted across tasks, with the probes replicated to every salt.
        """
        num_salts = ceil(col("members") / MEMBERS_PER_SALT)
        is_outsider = expr("component != major")
        is_pivot = expr("node = pivot")
        is_probe = when(col("outsiders") <= few, is_outsider).otherwise(is_pivot)
        salted = members.withColumn("salt", pmod(xxhash64("node"), num_salts))
        probes = members.where(is_probe).withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        fields = struct("node", "component", "n_shingles", "rest", *SIGNATURE_COLUMNS)
        join_keys = ["shingle", "salt"]
        return (
            salted.select(*join_keys, fields.alias("x"))
            .join(
                force_shuffle_join(probes.select(*join_keys, fields.alias("y"))),
                join_keys,
            )
            .where(col("x.component") != col("y.component"))
            .where(self._passes_filters(col("x"), col("y")))
            .select(
                least("x.node", "y.node").alias("a"),
                greatest("x.node", "y.node").alias("b"),
                least("x.component", "y.component").alias("one"),
                greatest("x.component", "y.component").alias("other"),
            )
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized pairs to those that meet the threshold, and add ``similarity``."""
        rows = pairs
        for side, other_side in ("ab", "ba"):
            set_data = struct("n_shingles", "shared").alias(f"set_{side}")
            sets = self.sets.select(col("node").alias(side), set_data)
            sets = sets.join(with_join_hint(pairs.select(side)), side, "left_semi")
            hot_keys = HotKeys(pairs, [side])
            salted = hot_keys.salt(rows, other_side)
            replicated = force_shuffle_join(hot_keys.replicate(sets))
            rows = lookup(salted, replicated, [side, SALT_COLUMN], "inner").drop(
                SALT_COLUMN
            )
        overlap = size(array_intersect("set_a.shared", "set_b.shared"))
        total_size = col("set_a.n_shingles") + col("set_b.n_shingles")
        similarity = (overlap / (total_size - overlap)).alias("similarity")
        return rows.where(self._suffices(overlap, total_size)).select(
            *pairs.columns, similarity
        )

    def _passes_filters(self, x: Column, y: Column) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared shingle.

        Each signature bit that differs implies at least one shingle that is in only one suffix.
        """
        lengths = x["n_shingles"], y["n_shingles"]
        threshold = self.threshold
        length_filter = (
            least(*lengths) * threshold.denominator
            >= greatest(*lengths) * threshold.numerator
        )
        positional_filter = self._suffices(
            1 + least(x["rest"], y["rest"]), add(*lengths)
        )
        hamming_distance = reduce(
            add, (bit_count(x[name].bitwiseXOR(y[name])) for name in SIGNATURE_COLUMNS)
        )
        max_suffix_overlap = shiftright(x["rest"] + y["rest"] - hamming_distance, 1)
        return (
            length_filter
            & positional_filter
            & self._suffices(1 + max_suffix_overlap, add(*lengths))
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def _find_multi_component_buckets(postings: DataFrame, iteration: int) -> DataFrame:
    """Compute statistics for the buckets that contain more than one component.

    ``members`` is the bucket size and ``shortest`` the size of its smallest set. ``major`` is its
    largest component and ``pivot`` a member of that component. ``pairs`` is the cost of comparing
    the ``outsiders`` with all members. Edits introduce rare shingles, so the first pivot is the
    member with the fewest shingles before this one. Later pivots are chosen pseudorandomly.
    """
    tiebreaker = pmod(xxhash64("node", lit(iteration)), lit(2**20)) / 2**20
    position = col("n_shingles") - col("rest") if iteration == 0 else lit(1)
    pivot_score = 1 / (1 + position + tiebreaker)
    weight = col("size") + col("merit")
    num_outsiders = (F.sum("size") - F.max("size")).cast("double")
    return materialize(
        postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("n_shingles").alias("shortest"),
            F.max(pivot_score).alias("merit"),
            max_by("node", pivot_score).alias("pivot"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("size").alias("members"),
            F.min("shortest").alias("shortest"),
            max_by("component", weight).alias("major"),
            max_by("pivot", weight).alias("pivot"),
            num_outsiders.alias("outsiders"),
            (num_outsiders * (F.sum("size") - 1)).alias("pairs"),
        )
        .where(col("pairs") > 0)
    )
