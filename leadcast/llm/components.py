"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.session import materialize


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the same positions 0..n-1 as the links (a, b): each to its smallest.

    Tasks send these on instead of every pair they found.
    """
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    members = np.flatnonzero(root != np.arange(n))
    return members, root[members]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b): the smallest id reachable.

    Each round points every id's larger neighbours, and then the id itself, at its smallest
    neighbour, until only stars are left. That takes a number of rounds that grows with the
    logarithm of the longest chain. Minima are aggregates and the joins can be split at hot ids,
    so an id with a third of all links is no single task. Rounds are checkpointed.
    """
    found = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    found, state = materialize(found), None
    while True:
        both = found.union(found.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # every neighbour above an id now points at the lowest one around that id
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        # every neighbour below an id, and the id, point at the lowest
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a")
        found = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
                            .union(below.select("a", F.col("low").alias("b"))).distinct())
        now = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return found.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        found.select("b", "b").distinct())
