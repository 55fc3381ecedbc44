"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.runtime import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links; equal when nothing changed."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())


def _hook(pairs: DataFrame) -> DataFrame:
    """Link every ``b`` of an ``a`` to the least id around that ``a`` instead."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node, component`` for each id that has a link to another id.

    ``component`` is the smallest id that links lead to. Null ends are ignored,
    as are repeated links and links from an id to itself; ids without a link
    are not in the result, which is empty for no links.

    Alternating star contractions halve the distance to the smallest id in
    each round. Minima are combined before the shuffle and hot ids stay rows of
    a join, which adaptive execution splits; no neighbour list is gathered.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = edges.filter("a > b").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        small = _hook(large)
        edges = (
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .filter("a > b")
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
