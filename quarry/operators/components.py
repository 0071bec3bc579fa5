"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node, ``root``, for each ``node`` of the undirected edges ``a``, ``b``.

    Each round hangs every node's larger neighbours on its smallest one, then
    does the same with its smaller neighbours. The edges shrink to one star per
    component within a number of rounds that grows with the logarithm of the
    longest path. Loops, repeated edges and edges with a null end are dropped.
    Each round is checkpointed, so a lost executor costs at most one round.
    """
    checkpoint_root(edges.sparkSession)
    stars = _tidy(edges).checkpoint()
    seen = _signature(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges with the smaller end in ``a``."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    # Only the larger neighbours move, so each edge is looked up from its smaller end.
    return _tidy(edges.join(least, "a").select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _tidy(moved.unionByName(least.select(F.col("least").alias("a"), "b")))
