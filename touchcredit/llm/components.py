"""Connected components of a stored set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``node``, ``component``.

    ``links`` has two columns of node ids. Large-star and small-star steps alternate: each
    hangs a node's neighbours onto the smallest of them, until nothing changes. A row is a
    link at every step, so no node gathers its neighbours in memory. Steps are written to
    the checkpoint folder. Nodes that are their own component's smallest are included.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric boolean matrix."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    roots = np.arange(n)
    while True:
        nearest = np.where(linked, roots[None, :], n).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == roots).all():
            return roots
        roots = nearest
