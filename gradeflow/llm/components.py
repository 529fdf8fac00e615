"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.storage import stored


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    linked = _with_least_neighbour(edges)
    return (
        linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        .where("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repeats,
    self-links and nulls do not matter. Returns ``node, component`` for nodes
    that have a link to another one. Rounds grow with the logarithm of the
    graph's size, and every round's links are written to shared storage.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "component-links")
