"""Connected components by hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tallyloom.llm.staging import size_aware_join
from tallyloom.session import materialize
from tallyloom.sources.store import Workspace


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in ``edges`` (a, b).

    The ``root`` is the smallest node in a component. Each iteration keeps only a node's edge to its
    smallest neighbour, redirects it to that neighbour's own smallest neighbour, and reassigns the
    node's other edges to the first neighbour. The edge count never increases and long paths are
    halved, until each component is a star around its root.
    """
    # Write to a table: a checkpoint would propagate the optimizer's size estimate, whose digit
    # count multiplies with each iteration.
    edge_table = Workspace(edges.sparkSession).table("edges")
    edges = edge_table.replace(_orient_edges(edges, col("a"), col("b"), lit(True)))
    while not edges.where("moved").isEmpty():
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        grandparents = parents.toDF("root", "onward")
        joined = size_aware_join(edges, parents, ["node"], "root")
        joined = size_aware_join(joined, grandparents, ["root"], "node", "left")
        is_parent_edge = col("root") == col("smallest")
        source = when(is_parent_edge, col("node")).otherwise(col("smallest"))
        changed = ~is_parent_edge | col("onward").isNotNull()
        edges = edge_table.replace(
            _orient_edges(joined, source, coalesce("onward", "root"), changed)
        )
    return edges.select("node", "root")


def _orient_edges(edges: DataFrame, a: Column, b: Column, changed: Column) -> DataFrame:
    endpoints = greatest(a, b).alias("node"), least(a, b).alias("root")
    oriented_edges = edges.where(a != b).select(*endpoints, changed.alias("moved"))
    return oriented_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
