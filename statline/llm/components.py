"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.session import shared_dir


def components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The smallest node reachable from every node of ``edges``: columns ``node`` and ``component``.

    Rounds of large-star and small-star steps hang each node under the
    smallest one it knows of until nothing changes, in about as many rounds as
    the logarithm of the longest chain. A round moves one row for each edge and
    takes its minima before the shuffle, so a node with very many neighbours is
    spread over tasks. Each round is checkpointed to shared storage.
    """
    shared_dir(edges.sparkSession)
    pairs = _checkpoint(
        edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component"))
        .where("node <> component")
        .distinct()
    )
    before = None
    while (now := _summary(pairs)) != before:
        before = now
        both = pairs.union(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        # large star: every neighbour above a node hangs under the node's smallest neighbour
        low = both.groupBy("node").agg(F.min("component").alias("low"))
        large = both.join(low, "node").where("component > node").select(
            F.col("component").alias("node"), F.least("node", "low").alias("component")
        ).distinct()
        # small star: a node and its neighbours below it hang under the smallest of them
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(low, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        pairs = _checkpoint(small.union(low).where("node <> component").distinct())
    return pairs


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _summary(pairs: DataFrame) -> tuple:
    """Row count and two hashes' sums, which change whenever the pairs do."""
    hashed = F.xxhash64("node", "component")
    return tuple(
        pairs.agg(
            F.count("*"),
            F.bit_xor(hashed),
            F.sum((hashed % 1_000_003).cast("decimal(38,0)")),
        ).first()
    )
