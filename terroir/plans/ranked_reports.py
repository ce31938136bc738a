"""Ranked score and price reports over the clean reviews.

Reports rank groups on their mean score rounded to two decimals, breaking
ties on the group keys (binary order, nulls first), so that every rank is
reproducible. Ranks are computed by :func:`terroir.operators.numbering.dense_number`,
which never funnels the groups into one task.

Dependencies: best_countries feeds best_varieties_in_top_countries, and
best_varieties feeds best_countries_for_top_varieties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.columns import round2
from terroir.operators.numbering import asc, dense_number, desc
from terroir.operators.stats import (
    at_extreme,
    count_rows,
    keep_top_keys,
    min_support,
    price_stats,
    score_price_stats,
    top_keys,
)
from terroir.sources.schemas import REVIEW_COLUMNS

MIN_REVIEWS = 20


def _rank(df: DataFrame, order, keys: list[str]) -> DataFrame:
    return dense_number(df, [*order, *[asc(k) for k in keys]], id_col="row_num")


def best_varieties(clean: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Varieties with more than ``min_reviews`` reviews, ranked by mean score."""
    stats = clean.groupBy("variety").agg(*score_price_stats())
    return _rank(min_support(stats, min_reviews), [desc("points_mean")], ["variety"])


def _country_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country").agg(
        *score_price_stats(), F.count_distinct("variety").alias("n_varieties")
    )


def country_variety_diversity(clean: DataFrame) -> DataFrame:
    """Countries ranked by the number of distinct varieties they cover."""
    return _rank(_country_stats(clean), [desc("n_varieties")], ["country"])


def best_countries(clean: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Countries ranked by mean score over all countries, then those with
    more than ``min_reviews`` reviews kept, so ranks can have gaps."""
    ranked = _rank(_country_stats(clean).drop("n_varieties"), [desc("points_mean")], ["country"])
    return min_support(ranked, min_reviews)


def _pair_ranking(reviews: DataFrame, min_reviews: int) -> DataFrame:
    stats = reviews.groupBy("country", "variety").agg(*score_price_stats())
    return _rank(min_support(stats, min_reviews), [desc("points_mean")], ["country", "variety"])


def best_varieties_in_top_countries(
    clean: DataFrame, countries: DataFrame, n: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """(country, variety) pairs ranked by mean score within the ``n``
    best-ranked countries of ``countries`` (a best_countries result)."""
    top = top_keys(countries, "country", [F.col("row_num").asc()], n)
    return _pair_ranking(keep_top_keys(clean, top, "country"), min_reviews)


def best_countries_for_top_varieties(
    clean: DataFrame, varieties: DataFrame, n: int = 20, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """(country, variety) pairs ranked by mean score among the ``n``
    best-ranked varieties of ``varieties`` (a best_varieties result)."""
    top = top_keys(varieties, "variety", [F.col("row_num").asc()], n)
    return _pair_ranking(keep_top_keys(clean, top, "variety"), min_reviews)


def most_tested_pairs(clean: DataFrame) -> DataFrame:
    """(country, variety) pairs ranked by number of reviews."""
    stats = clean.groupBy("country", "variety").agg(*price_stats(), count_rows().alias("n_tested"))
    return _rank(stats, [desc("n_tested")], ["country", "variety"])


def country_ranking_all(clean: DataFrame) -> DataFrame:
    """Every country ranked by mean score, with no minimum review count."""
    stats = clean.groupBy("country").agg(*score_price_stats())
    return _rank(stats, [desc("points_mean")], ["country"])


def country_variety_profile(clean: DataFrame) -> DataFrame:
    """Every (country, variety) pair with its unrounded mean score, highest first."""
    stats = clean.groupBy("country", "variety").agg(
        F.avg("points").alias("points_mean"),
        round2(F.stddev_samp("points")).alias("points_stddev"),
        *price_stats(),
        count_rows().alias("n_tested"),
    )
    return stats.orderBy(desc("points_mean"), asc("country"), asc("variety"))


def best_country_for_variety(
    clean: DataFrame, variety: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Countries ranked by mean score for one variety (matched exactly)."""
    stats = clean.filter(F.col("variety") == F.lit(variety)).groupBy("country").agg(*score_price_stats())
    return _rank(min_support(stats, min_reviews), [desc("points_mean")], ["country"])


def province_price_profile(clean: DataFrame) -> DataFrame:
    """Score and price profile per (country, province)."""
    return clean.groupBy("country", "province").agg(
        count_rows().alias("n_rows"),
        F.count("price").alias("n_priced"),
        round2(F.avg("points")).alias("points_mean"),
        round2(F.avg("price")).alias("price_mean"),
        round2(F.stddev_samp("price")).alias("price_stddev"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    )


def reviews_in_top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """Clean reviews of the ``n`` countries with the most reviews, with the
    country's rank (ties by country, binary ascending)."""
    counts = clean.groupBy("country").agg(count_rows().alias("_n"))
    # At most n rows reach the window, so one task is enough for it.
    top = (
        counts.orderBy(desc("_n"), asc("country"))
        .limit(n)
        .withColumn("country_rank", F.row_number().over(Window.orderBy(desc("_n"), asc("country"))).cast("int"))
        .select("country", "country_rank")
    )
    return clean.join(F.broadcast(top), "country").select("country_rank", *REVIEW_COLUMNS)


def most_expensive_reviews(numbered: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest-priced reviews, ties by lower id, with their rank.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its
    own ``n`` best rows and only those meet.
    """
    if n not in (10, 20, 30, 100):
        raise ValueError("n must be 10, 20, 30 or 100")
    top = numbered.filter(F.col("price").isNotNull()).orderBy(desc("price"), asc("id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(desc("price"), asc("id"))).cast("int")
    )
    return ranked.select("rank", "id", "price", "points", "country", "variety", "winery")


def price_extreme_reviews(numbered: DataFrame) -> DataFrame:
    """Every review priced at the global minimum or maximum price; a review
    at both (one price only) is listed twice."""
    priced = numbered.filter(F.col("price").isNotNull())
    lo = at_extreme(priced, "price", "min").withColumn("extreme", F.lit("min"))
    hi = at_extreme(priced, "price", "max").withColumn("extreme", F.lit("max"))
    return lo.unionByName(hi).select("id", "extreme", "price", "points", "country", "variety", "winery")
