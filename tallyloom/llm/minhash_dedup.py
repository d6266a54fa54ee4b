"""Near-duplicate detection using HyperMinHash LSH, with every edge verified by exact Jaccard.

Texts are sketched before any shuffle, and identical shingle sets are deduplicated into one *node*,
identified by their smallest ID. Nodes with the same band key form a *bucket*. Near-duplicates share
dozens of buckets, so buckets are merged into candidate groups keyed by ``home``: the smallest node
that shares any bucket with the bucket's own smallest node. A text is shuffled once per candidate
group, and not at all if it has none. Within a group, a pair is verified if it shares a band, spans
two components and passes the sketch-based similarity filter. A task emits only the edges needed to
merge its components and never materializes all pairs.

A group too large for one task is split into chunks. The first pass compares every chunk with the
same small sample of *probes*, which connects a large cluster of near-duplicates in linear time.
The second pass compares every chunk with the nodes outside the group's largest component. A *tile*
pairs one chunk with one batch of probes (the ``party`` column).
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.buffers import (
    slice_by_size,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from tallyloom.llm.components import find_connected_components
from tallyloom.llm.hyperminhash import HyperMinHashSketcher
from tallyloom.llm.shingle_sets import compute_shingle_sets
from tallyloom.llm.staging import size_aware_join, probe_index, apply_bloom_filter
from tallyloom.operators.joins import force_shuffle_join
from tallyloom.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target chunk size. Each node counts as its text size plus a fixed overhead of NODE_BYTES.
CHUNK_BYTES = 8 * 2**20
NODE_BYTES = 2048

# A candidate group's first-pass probes total about 1 / PROBE_CHUNK_DIVISOR of a chunk.
PROBE_CHUNK_DIVISOR = 32

SKETCH_TYPE = "struct<n_shingles:bigint, digest:binary, registers:binary>"

# Join key for a set's representative row: its ID, and a hash of its ID and text.
SET_KEY_COLUMNS = ["node", "row"]

Counts = TypeVar("Counts", Column, np.ndarray)


def sketch(text: Column | str, width: int, sketcher: HyperMinHashSketcher) -> Column:
    """Return a text's ``n_shingles``, its shingle set ``digest`` and its 16-bit ``registers``."""

    def iter_sketches(texts: pa.Array) -> Iterator[tuple[int, bytes, bytes]]:
        for batch_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy()
        ):
            shingle_sets = compute_shingle_sets(texts[batch_slice], width)
            for shingles, registers in zip(
                shingle_sets, sketcher.registers(shingle_sets)
            ):
                yield len(shingles), blake2b(
                    shingles, digest_size=16
                ).digest(), registers.tobytes()

    def sketch_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "registers": pa.binary(),
        }
        return pa.array(list(iter_sketches(texts)), pa.struct(fields))

    return arrow_udf(sketch_batch, SKETCH_TYPE)(text)


def find_minhash_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_probability: float = HyperMinHashSketcher.miss_probability,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``documents`` (doc_id, text).

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each text becomes a set of
    ``width``-word shingles, stored as 64-bit hashes; a shorter text is a single shingle. Two
    documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest ID in the connected component, and that document is marked ``kept``. There are no false
    positives; see ``HyperMinHashSketcher`` for the false negative rate. ``chunk_bytes`` does not
    affect the result.

    A null or blank text has no shingles and no matches. A row with a null ID matches nothing, has a
    null component and is kept. Duplicate rows are preserved. Different texts with the same ID stay
    separate rows, but the components they match are merged.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    search = _MinHashSearch(
        documents, width, HyperMinHashSketcher(threshold, miss_probability), chunk_bytes
    )
    labelled = size_aware_join(search.sets, search.roots(), ["node"], "digest", "left")
    duplicates = labelled.where(col("root").isNotNull() | (col("rows") > 1))
    labels = materialize(
        duplicates.select("digest", coalesce("root", "node").alias("component"))
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    rows = search.rows.select("doc_id", "n_shingles", "digest", "place")
    return size_aware_join(rows, labels, ["digest"], "place", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


class _MinHashSearch:
    """Materializes the sketches of a corpus and searches them for near-duplicates."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        sketcher: HyperMinHashSketcher,
        chunk_bytes: int,
    ):
        self.width = width
        self.sketcher = sketcher
        self.chunk_bytes = chunk_bytes
        doc_id = col("doc_id").cast("long")
        self.texts = documents.select(
            doc_id, "text", xxhash64(doc_id, "text").alias("row")
        )
        sketched = self.texts.select(
            "doc_id",
            "row",
            (octet_length("text").cast("long") + NODE_BYTES).alias("bytes"),
            sketch("text", width, sketcher).alias("sketch"),
        )
        row_id = monotonically_increasing_id().alias("place")
        self.rows = materialize(
            sketched.select("doc_id", "row", "bytes", "sketch.*", row_id)
        )

        def compute_band_keys(registers: pa.Array) -> pa.Array:
            keys = sketcher.band_keys(_unpack_registers(registers, sketcher)).view(
                np.int64
            )
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * sketcher.bands
            return pa.ListArray.from_arrays(offsets, keys.ravel())

        canonical = F.min(
            struct(doc_id.alias("node"), "row", "bytes", "n_shingles", "registers")
        )
        self.sets = materialize(
            self.rows.where(doc_id.isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest")
            .agg(canonical.alias("first"), count("*").alias("rows"))
            .select("digest", "rows", "first.*")
            .withColumn(
                "bands", arrow_udf(compute_band_keys, "array<bigint>")("registers")
            )
        )

    def roots(self) -> DataFrame:
        """Return (node, root) for every node connected to a node with a smaller ID."""
        members = self._members()
        singletons = members.withColumn("component", col("node"))
        sample_key = pmod(
            xxhash64("row", lit("guest")), col("chunks") * PROBE_CHUNK_DIVISOR
        )
        probes = singletons.where((col("chunks") > 1) & (sample_key == 0))
        single_batch = {"parties": lit(1).cast("long")}
        tiles = _build_tiles(
            singletons.withColumns(single_batch), probes.withColumns(single_batch)
        )
        roots = find_connected_components(
            self._links(tiles.withColumn("probes", lit(True)))
        )

        chunked_members = members.where(col("chunks") > 1)
        if chunked_members.isEmpty():
            return roots
        edges = self._links(self._outsider_tiles(chunked_members, roots))
        return (
            roots if edges.isEmpty() else find_connected_components(edges.union(roots))
        )

    def _members(self) -> DataFrame:
        """Return (home, node, row, bytes, chunks). Sets sharing a band share a candidate group."""
        # Skip sets so small that a single extra shingle puts the similarity below the threshold.
        size = col("n_shingles")
        eligible = self.sets.where(
            _meets_threshold(1, 2 * size + 1, _exact_threshold(self.sketcher))
        )
        postings = eligible.select(
            *SET_KEY_COLUMNS, "bytes", explode("bands").alias("key")
        )
        buckets = materialize(
            postings.groupBy("key")
            .agg(F.min("node").alias("first"), F.max("node").alias("last"))
            .where(col("first") < col("last"))
            .drop("last")
        )
        collisions = materialize(
            probe_index(postings, buckets, "key", "row").drop("key").distinct()
        )
        groups = materialize(
            collisions.groupBy("node").agg(F.min("first")).toDF("first", "home")
        )
        members = materialize(
            size_aware_join(collisions, groups, ["first"], "row")
            .drop("first")
            .distinct()
        )
        num_chunks = ceil(F.sum("bytes") / self.chunk_bytes).alias("chunks")
        large_groups = materialize(
            members.groupBy("home").agg(num_chunks).where("chunks > 1")
        )
        return size_aware_join(members, large_groups, ["home"], "row", "left").fillna(
            1, ["chunks"]
        )

    def _outsider_tiles(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        with_roots = size_aware_join(members, roots, ["node"], "row", "left")
        members = materialize(
            with_roots.withColumn("component", coalesce("root", "node"))
        )
        sizes = members.groupBy("home", "component").agg(F.sum("bytes").alias("bytes"))
        largest = F.max(struct("bytes", "component"))["component"].alias("major")
        num_batches = ceil((F.sum("bytes") - F.max("bytes")) / self.chunk_bytes).alias(
            "parties"
        )
        unmerged = materialize(
            sizes.groupBy("home").agg(largest, num_batches).where("parties > 0")
        )
        members = size_aware_join(members, unmerged, ["home"], "row")
        return _build_tiles(members, members.where(col("component") != col("major")))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Join sketches and texts to the tiles, and materialize edges (a, b) between components."""
        tiles = materialize(tiles)
        width = self.width
        sketcher = self.sketcher
        sketches = apply_bloom_filter(
            self.sets.select(*SET_KEY_COLUMNS, "registers", "bands"), tiles, "row"
        )
        texts = apply_bloom_filter(self.texts, tiles, "row").withColumnRenamed(
            "doc_id", "node"
        )
        return materialize(
            tiles.join(force_shuffle_join(sketches), SET_KEY_COLUMNS)
            .join(
                force_shuffle_join(texts.dropDuplicates(SET_KEY_COLUMNS)),
                SET_KEY_COLUMNS,
            )
            .groupBy("home", "chunk", "party")
            .applyInArrow(
                lambda tile: _link_tile(tile, width, sketcher), "a bigint, b bigint"
            )
        )


def _build_tiles(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair every chunk of members with every batch of probes in the same candidate group."""

    def assign_tiles(
        nodes: DataFrame, chunk: Column, batch: Column, is_probe: bool
    ) -> DataFrame:
        tile_key = chunk.alias("chunk"), batch.alias("party")
        return nodes.select(
            "home",
            *tile_key,
            *SET_KEY_COLUMNS,
            "component",
            lit(is_probe).alias("probes")
        )

    def hash_partition(count_col: str) -> Column:
        return pmod("row", count_col)

    def replicate(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    targets = assign_tiles(
        members, hash_partition("chunks"), replicate("parties"), False
    )
    return targets.union(
        assign_tiles(probes, replicate("chunks"), hash_partition("parties"), True)
    )


def _link_tile(tile: pa.Table, width: int, sketcher: HyperMinHashSketcher) -> pa.Table:
    """Compare a tile's probe rows with its other rows, and return edges that merge components."""
    sets = _DeltaEncodedSets(compute_shingle_sets(tile["text"], width))
    sizes = sets.sizes
    threshold = _exact_threshold(sketcher)
    registers = _unpack_registers(tile["registers"], sketcher)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), sketcher.bands)
    component = tile["component"].to_numpy().copy()
    unvisited = np.ones(len(tile), bool)
    edges = {"a": [], "b": []}
    for row in np.flatnonzero(tile["probes"].to_numpy()):
        unvisited[row] = False
        size_mask = _meets_threshold(
            abs(sizes - sizes[row]), sizes + sizes[row], threshold
        )
        candidates = np.flatnonzero(
            unvisited & size_mask & (component != component[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        sketch_mask = sketcher.may_link(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[sketch_mask]
        is_match = _meets_threshold(
            sets.between(row, candidates), sizes[candidates] + sizes[row], threshold
        )
        matched_components = np.unique(component[candidates[is_match]])
        edges["a"] += [component[row]] * len(matched_components)
        edges["b"] += matched_components.tolist()
        component[np.isin(component, matched_components)] = component[row]
    return pa.table(
        {endpoint: pa.array(nodes, pa.int64()) for endpoint, nodes in edges.items()}
    )


class _DeltaEncodedSets:
    """Sets stored as deltas from the majority shingles, which is compact for near-duplicates."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        common = shingles[2 * doc_freqs > len(sets)]
        deltas = [
            np.setxor1d(shingle_set, common, assume_unique=True) for shingle_set in sets
        ]
        self._lengths = np.array([len(delta) for delta in deltas])
        self._starts = sizes_to_offsets(self._lengths)
        distinct, self._members = np.unique(np.concatenate(deltas), return_inverse=True)
        self._holder = np.full(len(distinct), -1, np.int32)

    def between(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the symmetric difference size between set ``row`` and each set in ``others``."""
        self._holder[self._members[self._starts[row] : self._starts[row + 1]]] = row
        lengths = self._lengths[others]
        is_shared = (
            self._holder[self._members[concat_ranges(self._starts[others], lengths)]]
            == row
        )
        return (
            self._lengths[row]
            + lengths
            - 2 * segment_sums(is_shared, sizes_to_offsets(lengths))
        )


def _meets_threshold(
    diff_size: Counts | int, total_size: Counts, threshold: Fraction
) -> Counts:
    """Check the Jaccard threshold, given two sets' symmetric difference size and summed size."""
    return (total_size - diff_size) * threshold.denominator >= (
        total_size + diff_size
    ) * threshold.numerator


def _exact_threshold(sketcher: HyperMinHashSketcher) -> Fraction:
    return Fraction(sketcher.threshold).limit_denominator(10**6)


def _unpack_registers(
    registers: pa.Array | pa.ChunkedArray, sketcher: HyperMinHashSketcher
) -> np.ndarray:
    return flatten_to_bytes(registers)[0].view(np.uint16).reshape(-1, sketcher.buckets)
