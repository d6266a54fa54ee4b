"""A persistent inverted index for substring search, so small batches avoid a full corpus scan.

An *n-gram* is a string of up to three characters. For each n-gram and block of ids, a *posting
list* holds the ids of the documents that contain it. A needle that is itself an n-gram is resolved
directly from its posting lists. Longer needles probe the rarest n-gram in each third, because
adjacent n-grams tend to co-occur. The probed lists are intersected, and the candidate documents are
fetched by id and verified in two passes: first a small multiple of the required matches, then the
rest only if the first pass finds too few.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    contains,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.operators.joins import (
    force_shuffle_join,
    salted_lookup,
    repartition_if_small,
)
from tallyloom.operators.search import DOCUMENT_FIELDS, Corpus
from tallyloom.operators.substrings import split_batch
from tallyloom.session import materialize
from tallyloom.sources.store import (
    Buckets,
    StoredTable,
    Workspace,
    collect_distinct_keys,
)

NGRAM_SIZE = 3
BLOCK_BITS = 12
PROBED_NGRAMS = 3

# An n-gram's code points are packed into one integer. The end-of-text sentinel is a lone surrogate,
# which cannot occur in valid text.
CODE_POINT_BITS = 21
TEXT_END = "\ud800"

# Cap the batch size, because n-gram extraction allocates several integers per input character.
TEXTS_PER_BATCH = 1024
BYTES_PER_BATCH = 1 << 18

# Number of candidates verified per requested match in the first pass.
INITIAL_CANDIDATES = 4

# Fall back to a full scan if the index would read more postings than this per corpus character.
POSTINGS_PER_CHARACTER = 8

NGRAM_COUNTS_SCHEMA = "gram string, documents bigint"
POSTINGS_SCHEMA = "gram string, block bigint, doc_ids array<bigint>"

# Parquet v2 delta-encodes the sorted ids, using one or two bytes each.
INDEX_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "128",
}


class IndexedCorpus(Corpus):
    """A file-backed corpus whose index is persisted in ``store`` and reused until the files change.

    Returns the same results as ``Corpus``, and falls back to a full scan when that is cheaper for a
    batch of searches.
    """

    def __init__(self, documents: DataFrame, store: Workspace):
        super().__init__(documents)
        index = Workspace(
            store.spark, f"{store.path}/search_index/{_files_version(documents)}"
        )
        self.texts = index.table("documents", documents.schema)
        self.postings = StoredTable(
            store.spark,
            f"{index.path}/postings",
            POSTINGS_SCHEMA,
            write_options=INDEX_WRITE_OPTIONS,
        )
        self.gram_counts = index.table("grams", NGRAM_COUNTS_SCHEMA)
        sizes = index.table("sizes", "documents bigint, characters bigint")
        if not sizes.commits:
            sizes.replace(self._build())
        self.characters = sizes.read().first()["characters"]

    def _build(self) -> DataFrame:
        """Build the index, or resume an interrupted build, and return the corpus size."""
        character_count = zeroifnull(F.sum(length(concat_ws("", *DOCUMENT_FIELDS))))
        sizes = materialize(self.documents.agg(count("*"), character_count))
        document_count = sizes.first()[0]
        self.texts.replace(
            self.documents, 0, Buckets.for_keys("doc_id", document_count)
        )

        doc_ids = sort_array(array_distinct(flatten(collect_list("doc_ids"))))
        field_text = explode(array_compact(array(*DOCUMENT_FIELDS))).alias("text")
        postings = (
            repartition_if_small(self._lowered, ["doc_id"])
            .select(col("doc_id").cast("long"), field_text)
            .mapInArrow(partial(_build_partial_postings, BLOCK_BITS), POSTINGS_SCHEMA)
            .groupBy("gram", "block")
            .agg(doc_ids.alias("doc_ids"))
        )
        ngram_buckets = Buckets.for_keys("gram", document_count)
        postings_by_ngram = self.postings.replace(postings, 0, ngram_buckets).groupBy(
            "gram"
        )
        self.gram_counts.replace(
            postings_by_ngram.agg(F.sum(F.size("doc_ids")).alias("documents")),
            0,
            ngram_buckets,
        )
        return sizes.toDF("documents", "characters")

    def _matches(self, needles: DataFrame) -> DataFrame:
        distinct_needles = needles.groupBy("needle").agg(F.max("depth").alias("depth"))
        # A long needle fans out to many n-gram and block rows, so key those rows by its hash.
        distinct_needles = distinct_needles.withColumn(
            "search", unhex(sha2("needle", 256))
        )
        probes = self._rarest_grams(distinct_needles)
        posting_count = probes.agg(F.sum("documents")).first()[0] or 0
        if posting_count > POSTINGS_PER_CHARACTER * self.characters:
            return super()._matches(needles)

        candidate_lists = self._candidates(probes)
        exploded_ids = posexplode("doc_ids").alias("place", "doc_id")
        in_first_pass = (col("before") + col("place")) / INITIAL_CANDIDATES < col(
            "depth"
        )

        def select_candidates(searches: DataFrame, condition: Column) -> DataFrame:
            candidates = salted_lookup(
                candidate_lists, searches, ["search"], "before", "inner"
            ).select("*", exploded_ids)
            return materialize(candidates.where(condition).select("needle", "doc_id"))

        matches = self._verified(select_candidates(distinct_needles, in_first_pass))
        match_counts = distinct_needles.join(
            matches.groupBy("needle").count(), "needle", "left"
        )
        remaining = select_candidates(
            match_counts.where(zeroifnull("count") < col("depth")), ~in_first_pass
        )
        return (
            matches if remaining.isEmpty() else matches.union(self._verified(remaining))
        )

    def _fetch(self, keys_df: DataFrame) -> DataFrame:
        return _read_rows_for_keys(self.texts, keys_df, "doc_id")

    def _rarest_grams(self, needles: DataFrame) -> DataFrame:
        """Return (search, gram, documents, probes), excluding needles with an unindexed n-gram."""
        starts = sequence(lit(1), greatest(F.size("letters") - NGRAM_SIZE + 1, lit(1)))
        ngram_array = transform(
            starts, lambda start: array_join(F.slice("letters", start, NGRAM_SIZE), "")
        )
        needle_chars = needles.select("search", split("needle", "").alias("letters"))
        section = floor(col("pos") / F.size("grams") * PROBED_NGRAMS).alias("section")
        ngrams = (
            needle_chars.select("search", array_distinct(ngram_array).alias("grams"))
            .select("*", posexplode("grams").alias("pos", "gram"))
            .select("search", "gram", section)
        )
        counts = _read_rows_for_keys(self.gram_counts, ngrams, "gram")
        ngram_frequency = struct(zeroifnull("documents").alias("documents"), "gram")
        rarest = (
            F.min(when(col("section") == i, ngram_frequency))
            for i in range(PROBED_NGRAMS)
        )
        return materialize(
            salted_lookup(ngrams, counts, ["gram"], "search")
            .groupBy("search")
            .agg(array_compact(array(*rarest)).alias("rarest"))
            .where(array_min("rarest.documents") > 0)
            .select("search", inline("rarest"), F.size("rarest").alias("probes"))
        )

    def _candidates(self, probes: DataFrame) -> DataFrame:
        """Intersect each search's posting lists per block; ``before`` counts earlier candidates."""
        postings = force_shuffle_join(
            _read_rows_for_keys(self.postings, probes, "gram")
        )
        intersection = aggregate(
            "lists", col("lists")[0], lambda acc, ids: array_intersect(acc, ids)
        )
        block_window = Window.partitionBy("search").orderBy("block")
        offset = F.sum(F.size("doc_ids")).over(block_window) - F.size("doc_ids")
        return materialize(
            salted_lookup(probes, postings, ["gram"], "search", "inner")
            .groupBy("search", "probes", "block")
            .agg(collect_list("doc_ids").alias("lists"))
            .where(F.size("lists") == col("probes"))
            .select("search", "block", intersection.alias("doc_ids"))
            .select("search", "doc_ids", offset.alias("before"))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        is_single_ngram = length("needle") <= NGRAM_SIZE
        unverified = candidates.where(~is_single_ngram)
        lowercase_fields = array(*map(lower, DOCUMENT_FIELDS)).alias("fields")
        texts = self._fetch(unverified).select("doc_id", lowercase_fields)
        contains_needle = exists("fields", lambda field: contains(field, "needle"))
        verified = salted_lookup(
            unverified, texts, ["doc_id"], "needle", "inner"
        ).where(contains_needle)
        return materialize(
            verified.select(candidates.columns).union(candidates.where(is_single_ngram))
        )


def _build_partial_postings(
    block_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Build partial posting lists for small batches of texts, so only the lists are shuffled."""
    for batch in batches:
        for sub_batch in split_batch(batch, ["text"], TEXTS_PER_BATCH, BYTES_PER_BATCH):
            rows = sub_batch.sort_by("doc_id")
            for ngrams, ngram_idx, row_idx in _extract_ngrams(rows["text"].to_pylist()):
                doc_ids = rows["doc_id"].to_numpy()[row_idx]
                block_ids = doc_ids >> block_bits
                starts = np.flatnonzero(
                    np.diff(ngram_idx, prepend=-1) | np.diff(block_ids, prepend=0)
                )
                posting_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(row_idx)), doc_ids
                )
                columns = {
                    "gram": ngrams.take(ngram_idx[starts]),
                    "block": block_ids[starts],
                }
                yield pa.record_batch({**columns, "doc_ids": posting_lists})


def _extract_ngrams(
    texts: list[str],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each size from 0 up, yield the distinct n-grams and sorted (n-gram, text) index pairs."""
    joined = "".join(text + TEXT_END for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    row_idx = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    starts = np.arange(len(code_points))
    keys = np.zeros(len(code_points), np.int64)
    for size in range(NGRAM_SIZE + 1):
        encoded = pc.dictionary_encode(keys)
        ngram_idx, ngram_offsets = encoded.indices.to_numpy(), np.zeros(
            len(encoded.dictionary), int
        )
        ngram_offsets[ngram_idx] = starts
        ngrams = pa.array(
            [joined[offset : offset + size] for offset in ngram_offsets.tolist()],
            pa.string(),
        )
        pairs = np.sort(ngram_idx.astype(np.int64) * len(texts) + row_idx[starts])
        yield ngrams, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))

        next_code_points = code_points[starts + size]
        can_extend = next_code_points != ord(TEXT_END)
        starts = starts[can_extend]
        keys = (keys << CODE_POINT_BITS | next_code_points)[can_extend]


def _read_rows_for_keys(table: StoredTable, keys_df: DataFrame, key: str) -> DataFrame:
    """Read at least the rows matching ``keys_df``, pruning to their pages if there are few keys."""
    keys = collect_distinct_keys(keys_df, key)
    return table.read() if keys is None else table.lookup(key, keys)


def _files_version(rows: DataFrame) -> str:
    """Hash the input files' paths, sizes and modification times, or the rows if not file-backed."""
    if files := rows.inputFiles():
        rows = rows.sparkSession.read.format("binaryFile").load(files).drop("content")
    return (
        f"{(rows.agg(bit_xor(xxhash64(*rows.columns))).first()[0] or 0) % 2**64:016x}"
    )
