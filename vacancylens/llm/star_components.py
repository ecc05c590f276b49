"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.operators.materialize import checkpoint


def star_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of the edges ``(a, b)``.

    Returns ``(node, root)`` for each non-root node, where the root is the smallest node in its component. Self-loops
    and edges with a null endpoint are ignored. Adjacency lists are never collected: each step aggregates the minimum
    neighbour, checkpoints it and joins it back, so adaptive query execution can handle skew from high-degree nodes.
    """
    pairs = pairs.filter(F.col("a") != F.col("b"))
    edges = checkpoint(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while True:
        min_neighbours = checkpoint(_min_neighbours(edges))
        if min_neighbours.filter(~F.col("is_leaf")).isEmpty():
            return edges
        edges = checkpoint(_small_star(checkpoint(_large_star(edges, min_neighbours))))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its minimum neighbour and whether the node is a leaf."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "root")
    min_neighbours = endpoints.groupBy("end").agg(
        F.min("root").alias("lowest"), (F.count("*") == 1).alias("is_leaf")
    )
    return min_neighbours.filter(F.col("lowest") < F.col("end"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(min_neighbours, F.col("root") == F.col("end"), "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = checkpoint(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
