"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.operators.materialize import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by the edges ``(a, b)``.

    A component is identified by one of its nodes. Each iteration maps every node to the node with the lowest hash among
    itself and its neighbours, using a new seed. The graph shrinks by a constant factor on average, so even a long chain
    converges in a logarithmic number of iterations. Neighbours are aggregated without being collected into a list, so
    high-degree nodes are safe.
    """
    edges = checkpoint(_distinct_links(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(checkpoint(_merge_targets(edges, seed=len(mappings))))
        edges = checkpoint(
            _distinct_links(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("priority"), F.col(name).alias("node")
        )
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = df.join(mapping.toDF(column, "merged_into"), column, "left")
    return joined_df.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )
