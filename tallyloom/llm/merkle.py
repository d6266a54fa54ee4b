"""Build a Merkle manifest of a table: one root hash, plus an inclusion proof for each row.

Each group of rows has its own tree, and a top-level tree combines their roots (*subroots*) into the
overall root. Trees are partitioned into *superblocks*: ranges of consecutive nodes that form a
subtree a few levels deep. The bottom-up pass reduces each superblock to one node of the next tier.
The top-down pass cogroups each superblock with that parent node's proof, and a single task rebuilds
the subtree, prepends the local proof steps and recomputes the root from every proof. A task holds
only one superblock at a time.

A proof has one step per level: the concatenated sibling digests, with ``*`` at the node's position.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    contains,
    equal_null,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    when,
)

from tallyloom.operators.joins import salted_lookup
from tallyloom.operators.ordering import add_row_numbers, assign_blocks_by_range
from tallyloom.session import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"

NODE_SCHEMA = "tree string, position bigint, digest string"
PROOF_SCHEMA = f"""{NODE_SCHEMA}, name string, proof array<string>, subroot string, root string,
    folded_root string"""


@dataclass(frozen=True)
class TreeShape:
    """The branching factor and levels per superblock. Only ``arity`` affects the digests."""

    arity: int = 8
    superblock_levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                "arity must be at least 2 and superblock_levels at least 1"
            )

    def levels(self, digests: list[str], superblock_id: int) -> list[list[str]]:
        """Hash a superblock bottom-up and return its levels; the last holds only its root.

        Only a tree's first superblock can stop early: if it is not full, it is the whole tree.
        """
        levels = [digests]
        while len(levels) <= self.superblock_levels and (
            superblock_id or len(levels[-1]) > 1
        ):
            starts = range(0, len(levels[-1]), self.arity)
            levels.append(
                [_hash("".join(levels[-1][i : i + self.arity])) for i in starts]
            )
        return levels

    def step(self, level: list[str], idx: int) -> str:
        """Return the proof step from the node at ``level[idx]`` to its parent."""
        start = idx - idx % self.arity
        return "".join(
            [*level[start:idx], PROOF_PLACEHOLDER, *level[idx + 1 : start + self.arity]]
        )


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(val).cast("string"), lit(":"), val) for val in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate the sibling digests in a proof, level by level and from left to right."""
    return replace(array_join(proof, ""), lit(PROOF_PLACEHOLDER), lit(""))


def build_merkle_manifest(
    df: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    presented: Sequence[str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return (key, position, leaf, subroot, root, proof, folded_root, verified) for each row.

    Leaves within a group are sorted by ``key``, an integer or string column, and subroots by their
    group cast to string; both sort ascending with nulls first. Until one node remains, every
    ``arity`` consecutive nodes are replaced by the SHA-256 of their concatenated hex digests, as
    are any leftover nodes at the end of a level.

    ``presented`` names the columns holding another version of ``fields``, for example from a
    mirror. ``folded_root`` is the root recomputed from that version's leaf hash and the row's
    proof, and ``verified`` is true if it matches ``root``. ``presented`` defaults to ``fields``.

    Every row is a leaf, including duplicates, and ties on the key are broken by leaf hash. Null and
    empty strings hash differently. For a single row, the leaf is the root and the proof is empty.
    """
    presented = presented or fields
    matches = reduce(
        and_, (equal_null(*pair) for pair in zip(fields, presented, strict=True))
    )
    leaves = df.select(
        # Tree IDs must be non-null, since a null join key would never match.
        coalesce(concat(lit("="), col(group).cast("string")), lit("")).alias("tree"),
        col(key).alias("name"),
        leaf_hash(fields).alias("digest"),
        when(~matches, leaf_hash(presented)).alias("presented"),
        monotonically_increasing_id().alias("row"),
    )

    def build_root_proof(root: DataFrame) -> DataFrame:
        digest = col("digest")
        empty_proof = array().cast("array<string>")
        return root.withColumns(
            {"proof": empty_proof, "subroot": digest, "root": digest}
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(
            lit("").alias("tree"), col("tree").alias("name"), "digest"
        )
        proofs = _build_proofs(
            _assign_positions(nodes, ["name"]), shape, build_root_proof
        )
        node_keys = {"tree": col("name"), "position": lit(0).cast("long")}
        return proofs.withColumns({**node_keys, "subroot": col("digest")})

    nodes = _assign_positions(
        materialize(leaves), ["name", "digest", "presented", "row"]
    )
    return _build_proofs(nodes, shape, build_subroot_proofs).select(
        col("name").cast(df.schema[key].dataType).alias(key),
        "position",
        col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "folded_root",
        (col("folded_root") == col("root")).alias("verified"),
    )


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Verify rows against a stored manifest and a trusted ``root``; return (key, leaf, verified).

    A row is verified if its leaf hash and its proof in the manifest reproduce ``root``, so the
    manifest itself need not be trusted. Modified and unknown rows fail; duplicates are preserved.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        valid_step = when(contains(step, lit(PROOF_PLACEHOLDER)), step)
        return sha2(replace(valid_step, lit(PROOF_PLACEHOLDER), digest), 256)

    row_id = monotonically_increasing_id()
    leaves = materialize(
        df.select(key, leaf_hash(fields), row_id).toDF("name", "leaf", "row")
    )
    computed_root = aggregate("proof", col("leaf"), hash_parent)
    leaf_status = manifest.groupBy("leaf").agg(
        bool_or(computed_root == root).alias("verified")
    )
    result = salted_lookup(leaves, leaf_status, ["leaf"], "row").fillna(
        {"verified": False}
    )
    return result.select(col("name").alias(key), "leaf", "verified")


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = add_row_numbers(
        assign_blocks_by_range(nodes, ["tree"], order_by),
        ["tree"],
        order_by,
        "position",
    )
    # Cast to string: pandas converts integer columns with nulls to float, which loses precision.
    return numbered.withColumn("name", col("name").cast("string")).drop("row")


def _build_proofs(
    nodes: DataFrame, shape: TreeShape, root_proof_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a tier of nodes as ``PROOF_SCHEMA`` rows; ``root_proof_fn`` handles the tree roots."""

    def reduce_superblock(block: pd.DataFrame) -> pd.DataFrame:
        tree = block["tree"].iat[0]
        superblock_id = block["superblock"].iat[0]
        [digest] = shape.levels(
            block.sort_values("position")["digest"].tolist(), superblock_id
        )[-1]
        return pd.DataFrame(
            {"tree": [tree], "position": [superblock_id], "digest": [digest]}
        )

    def build_superblock_proofs(
        block: pd.DataFrame, parent_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block = block.sort_values("position")
        parent = parent_pdf.iloc[0]
        levels = shape.levels(block["digest"].tolist(), parent["superblock"])
        proofs = [list(parent["proof"])]
        for level in reversed(levels[:-1]):
            indices = range(len(level))
            proofs = [
                [shape.step(level, i), *proofs[i // shape.arity]] for i in indices
            ]
        presented_digests = block.get("presented", block["digest"]).combine_first(
            block["digest"]
        )
        return block[["tree", "position", "digest"]].assign(
            name=block.get("name"),
            proof=pd.Series(proofs, block.index, object),
            subroot=parent["subroot"],
            root=parent["root"],
            folded_root=list(map(_compute_root_from_proof, presented_digests, proofs)),
        )

    superblock = expr(f"position div {shape.arity**shape.superblock_levels}")
    superblocks = nodes.withColumn("superblock", superblock).groupBy(
        "tree", "superblock"
    )
    tier = materialize(superblocks.applyInPandas(reduce_superblock, NODE_SCHEMA))
    is_root_tier = tier.where(col("position") > 0).isEmpty()
    tier_proofs = (
        root_proof_fn(tier)
        if is_root_tier
        else _build_proofs(tier, shape, root_proof_fn)
    )
    parents = tier_proofs.select(
        "tree", col("position").alias("superblock"), "proof", "subroot", "root"
    )
    cogrouped = superblocks.cogroup(parents.groupBy("tree", "superblock"))
    return cogrouped.applyInPandas(build_superblock_proofs, PROOF_SCHEMA)


def _compute_root_from_proof(digest: str, proof: list[str]) -> str:
    for step in proof:
        digest = _hash(step.replace(PROOF_PLACEHOLDER, digest))
    return digest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
