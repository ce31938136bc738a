"""Splitting rows into folds of nearly equal size that keep related rows together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.stats import count_rows

#: Groups are hashed into so many buckets, whose sizes are all that the driver sees.
BUCKETS = 2000


def with_fold(df: DataFrame, group: Column, folds: int = 5, name: str = "fold") -> DataFrame:
    """``df`` with a fold from 1 to ``folds``; rows with equal ``group`` share one.

    Folds are filled with whole buckets, largest first, always the emptiest
    next, and numbered by falling size. They are about equal unless a single
    group is larger than its share, and a rerun gives the same ones.
    """
    bucket = F.pmod(F.xxhash64(group), F.lit(BUCKETS)).cast("int")
    sizes = df.groupBy(bucket.alias("bucket")).agg(count_rows().alias("n")).collect()
    filled = [(0, k) for k in range(folds)]
    fold_of = [0] * BUCKETS
    for row in sorted(sizes, key=lambda r: (-r["n"], r["bucket"])):
        size, k = heapq.heappop(filled)
        fold_of[row["bucket"]] = k
        heapq.heappush(filled, (size + row["n"], k))
    number = {k: place for place, (_, k) in enumerate(sorted(filled, key=lambda f: (-f[0], f[1])), 1)}
    return df.withColumn(name, F.get(F.lit([number[k] for k in fold_of]), bucket))
