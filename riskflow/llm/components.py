"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.joins import join_lookup
from riskflow.sources.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(node, root)`` with ``root < node``, map each ``node`` to the smallest node in its component.

    Steps use only min aggregations and joins, so no task holds an adjacency list and the edge count never grows.
    """
    edges = workspace.store(edges.distinct())
    while not _is_star_forest(edges):
        next_edges = workspace.store(_small_star(_large_star(edges)))
        workspace.release(edges)
        edges = next_edges
    return edges


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    joined = join_lookup(edges, _min_root_per_node(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_root_per_node(edges, "node"), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter("has_root = 1 AND degree > 1").count() == 0
