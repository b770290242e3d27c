"""Connected components of a graph with string or numeric node IDs.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The algorithm
converges in few iterations even for long chains, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.operators.relational import skew_join
from moodtide.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` has the endpoint columns `a` and `b`. Root nodes have no output row of their own.
    """
    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = materialize(oriented_edges, "components")
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "components"
        )
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return skew_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_join(edges, min_roots, ["node"])
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and is not a root itself."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    violation_flags = endpoints.groupBy("name").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
