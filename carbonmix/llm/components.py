"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.sources.files import Materialize


def connected_components(pairs: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each `node` to the smallest id in its component, as `parent`, given a two-column edge list.

    The smallest node of each component gets no row of its own. Runs until convergence, and the number of
    iterations grows with the logarithm of the longest path.
    """
    edges = materialize(_orient_edges(pairs))
    while not (non_star_nodes := materialize(_find_non_star_nodes(edges))).isEmpty():
        edges = materialize(_small_star(_large_star(edges, non_star_nodes)))
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    return edges.distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find the nodes that violate the star structure: those with multiple parents, or with a parent and children."""
    reversed_edges = edges.select(
        col("parent").alias("node"), col("node").alias("child")
    )
    neighbours = edges.unionByName(reversed_edges, allowMissingColumns=True).groupBy(
        "node"
    )
    nodes = neighbours.agg(
        F.min("parent").alias("lowest"),
        count("*").alias("degree"),
        collect_salt_bitmask("child"),
    )
    return nodes.filter(col("lowest").isNotNull() & (col("degree") > 1)).drop("degree")


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent.

    The join is salted to handle skew, since a single node may have most of the children.
    """
    joined = salted_join(
        edges,
        "node",
        non_star_nodes.withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = edges.join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "node"
    )
    reattached_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return _orient_edges(
        with_min_parent.select(reattached_node.alias("moved"), "lowest")
    )
