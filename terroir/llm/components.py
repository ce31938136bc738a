"""Connected components of a large graph by alternating star contractions.

Every round points each node's larger neighbours, then its smaller ones, at
the smallest node it knows. The edges end as one star per component, after a
number of rounds that follows the logarithm of the longest path. Minimums are
aggregated before the shuffle, so a node with very many neighbours is no
bottleneck, and no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    ``edges`` holds two columns of node ids in any direction; loops, nulls and
    repeats are ignored. The smallest node of a component has a row too.
    """
    u, v = F.col(left), F.col(right)
    now = materialize(
        edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    )
    before, after = None, _state(now)
    while after[0] and after != before:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        before, after = after, _state(now)
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
