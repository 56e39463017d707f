"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.staging import stage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``a``: the smallest node among itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, root: the smallest node that each node in ``edges`` (a, b) reaches.

    Every round hangs the larger neighbours of a node, then its smaller ones,
    below its smallest neighbour. Rounds end when nothing moves, after about
    the logarithm of the longest chain. Only per-node minima are gathered, so a
    node with most of the edges is no bottleneck. Each round is stored in the
    shared scratch folder, which survives lost executors. Nodes without an edge
    are not returned.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        seen = tuple(state)
        both = edges.union(edges.select("b", "a"))
        large = both.where("b > a").join(_least_neighbour(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        small = large.join(_least_neighbour(large), "a")
        hung = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = stage(hung.where("a > b").distinct(), "edges")
