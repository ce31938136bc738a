"""Grouped statistics, thresholds and extremes.

Aggregations use built-in aggregate functions only, so Spark runs them as a
partial aggregate before the shuffle and a final one after it: a hot group
costs one row per map task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import round2


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def score_price_stats(points: str = "points", price: str = "price") -> list[Column]:
    """Score and price statistics of a group of reviews, in report order.

    Means and sample standard deviations are rounded to ``decimal(10,2)``;
    price extremes are not. Nulls are skipped; a statistic with no values is
    null, and a standard deviation of one value is null.
    """
    return [
        round2(F.avg(points)).alias("points_mean"),
        round2(F.stddev_samp(points)).alias("points_stddev"),
        round2(F.avg(price)).alias("price_mean"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        round2(F.stddev_samp(price)).alias("price_stddev"),
        count_rows().alias("n_tested"),
    ]


def price_stats(price: str = "price") -> list[Column]:
    return [
        round2(F.avg(price)).alias("price_mean"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        round2(F.stddev_samp(price)).alias("price_stddev"),
    ]


def min_support(grouped: DataFrame, min_rows: int = 20, count_col: str = "n_tested") -> DataFrame:
    """Keep groups with strictly more than ``min_rows`` rows."""
    return grouped.filter(F.col(count_col) > min_rows)


def at_extreme(df: DataFrame, column: str, which: str = "max") -> DataFrame:
    """Rows whose ``column`` equals its global minimum or maximum.

    The extreme is a one-row aggregate joined back on equality with the
    column, which Spark runs as a broadcast hash join: ``df`` is not
    shuffled, and the shared input plan is computed once for both sides.
    """
    agg = F.max(column) if which == "max" else F.min(column)
    extreme = df.agg(agg.alias(column))
    return df.join(F.broadcast(extreme), column, "left_semi")


def with_scalar(df: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row, one-column aggregate as ``name``.

    The aggregate runs as a scalar subquery: Spark computes it once and uses
    the value as a constant, with no join.
    """
    return df.withColumn(name, scalar.scalar())


def top_keys(ranked: DataFrame, key: str, order: Sequence[Column], n: int) -> DataFrame:
    """The ``key`` values of the first ``n`` rows of ``ranked`` in ``order``.

    At most ``n`` rows, so the result is safe to broadcast.
    """
    return ranked.orderBy(*order).limit(n).select(key)


def keep_top_keys(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``top`` (a bounded key list).

    A null key in ``top`` takes its slot but matches nothing.
    """
    return df.join(F.broadcast(top), on=df[key] == top[key], how="left_semi")
