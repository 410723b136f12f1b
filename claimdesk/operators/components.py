"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    stack,
    xxhash64,
)

from claimdesk.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges into
    the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor on
    average, so even a long chain needs only a logarithmic number of iterations. Self-loops are ignored.
    """
    edges = materialize(_symmetrize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        candidates = edges.select(
            col("a").alias("node"), explode(array("a", "b")).alias("choice")
        )
        representative = min_by("choice", xxhash64("choice", lit(len(mappings))))
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .withColumn(endpoint, col("merged"))
                .drop("merged")
            )
        edges = materialize(edges.filter("a != b").distinct())

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
        .distinct()
    )
