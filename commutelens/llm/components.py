"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROUNDS = 60
#: Tasks over which the edges of one node are spread.
SPREAD = 8


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _join_nodes(edges: DataFrame, nodes: DataFrame, end: str, other: str) -> DataFrame:
    """Edges with what is known of the node at one end. Most edges may lead to one
    node, so they are dealt to several copies of it by their other end."""
    copies = nodes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = edges.withColumn("part", F.pmod(F.xxhash64(other), F.lit(SPREAD)).cast("int")).withColumn("node", F.col(end))
    return dealt.join(copies, ["node", "part"])


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``: bigint) with the smallest node
    that they are connected to.

    Each round links the neighbours of every node to the smallest among them,
    first the larger neighbours, then the smaller ones, until each component is
    a star around its smallest node. The number of rounds grows with the
    logarithm of the graph, and the number of edges does not grow. Rounds are
    written below the new folder ``folder``.

    Returns ``node`` and ``component``; nodes without an edge to another node
    are left out.
    """
    spark = edges.sparkSession
    schema = "a bigint, b bigint"
    edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/0")
    edges = spark.read.schema(schema).parquet(f"{folder}/0")
    state = _state(edges)
    for turn in range(1, MOST_ROUNDS + 1):
        # Larger neighbours: each node has its smallest neighbour, if smaller.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        larger = _join_nodes(edges, least, "b", "a").select("a", F.col("least").alias("b"))
        # Smaller neighbours: all of them, and the node, go to the smallest.
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        smaller = _join_nodes(larger, least, "a", "b").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        smaller.where("a <> b").distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    raise RuntimeError(f"components not found in {MOST_ROUNDS} rounds")
