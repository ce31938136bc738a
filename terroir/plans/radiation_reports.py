"""Radiation and price reports over the enriched reviews.

Every report returns all of its groups in its stated order; ``limit`` keeps
only the first rows when a short listing is wanted. Counts named
``n_tested`` count rows with a non-null country. Rounded columns are
``decimal(10,2)``, rounded half up after sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import annual_total, mean_radiation, round2
from terroir.operators.numbering import asc, desc
from terroir.operators.stats import at_extreme, count_rows, count_where
from terroir.plans.stations import country_iso_codes


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df.limit(limit) if limit is not None else df


def _n_tested() -> Column:
    return F.count("country").alias("n_tested")


def price_by_points(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Per score: reviews, mean radiation, and the price distribution."""
    out = enriched.groupBy("points").agg(
        _n_tested(),
        round2(mean_radiation()).alias("radiation"),
        round2(F.avg("price")).alias("avg_price"),
        round2(F.stddev_samp("price")).alias("stddev_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )
    return _limited(out.orderBy(asc("points")), limit)


def radiation_by_points(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Per score: the distribution of radiation."""
    r = "radiation_avg"
    out = enriched.groupBy("points").agg(
        _n_tested(),
        round2(F.max(r)).alias("max_radiation"),
        round2(F.min(r)).alias("min_radiation"),
        round2(F.stddev_samp(r)).alias("stddev_radiation"),
        round2(mean_radiation()).alias("avg_radiation"),
    )
    return _limited(out.orderBy(asc("points")), limit)


def _profile_measures(with_avg_points: bool) -> list[Column]:
    r = "radiation_avg"
    head = [round2(mean_radiation()).alias("radiation"), _n_tested()]
    if with_avg_points:
        head.append(round2(F.avg("points")).alias("avg_points"))
    return head + [
        round2(F.max(r)).alias("max_radiation"),
        round2(F.min(r)).alias("min_radiation"),
        round2(F.stddev_samp(r)).alias("stddev_radiation"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.max("points").alias("max_points"),
        F.min("points").alias("min_points"),
        round2(F.stddev_samp("points")).alias("stddev_points"),
        round2(F.stddev_samp("price")).alias("stddev_price"),
    ]


def variety_radiation_profile(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Radiation, score and price profile per variety, most reviewed first."""
    out = enriched.groupBy("variety").agg(*_profile_measures(True))
    return _limited(out.orderBy(desc("n_tested"), asc("variety")), limit)


WINERY_KEYS = ["country", "province", "region_1", "region_2", "variety", "winery"]


def winery_region_profile(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Radiation, score and price profile per region, variety and winery.

    The region id follows from the four levels, so it adds no split and is
    not a grouping key.
    """
    out = enriched.groupBy(*WINERY_KEYS).agg(*_profile_measures(False))
    return _limited(out.orderBy(desc("n_tested"), *[asc(k) for k in WINERY_KEYS]), limit)


def lowest_score_groups(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Priced reviews at the lowest score over all enriched reviews, counted
    per (country, province, region_1, region_2, variety). The two finer
    region levels are grouped on but not shown, so rows can repeat."""
    at_low = at_extreme(enriched, "points", "min").filter(F.col("price").isNotNull())
    keys = ["country", "province", "region_1", "region_2", "variety"]
    grouped = at_low.groupBy(*keys).agg(
        round2(mean_radiation()).alias("radiation"), count_rows().alias("n_tested")
    )
    ordered = grouped.orderBy(desc("n_tested"), *[asc(k) for k in keys])
    return _limited(ordered.select("country", "province", "radiation", "variety", "n_tested"), limit)


def highest_score_reviews(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Priced reviews at the highest score over all enriched reviews, cheapest first."""
    at_high = at_extreme(enriched, "points", "max").filter(F.col("price").isNotNull())
    ordered = at_high.orderBy(
        asc("price"), asc("country"), asc("province"), asc("radiation_avg")
    ).select("country", "points", "province", "price", round2("radiation_avg").alias("radiation"))
    return _limited(ordered, limit)


def country_radiation(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Review-weighted mean radiation per country, highest unrounded mean first."""
    out = enriched.groupBy("country").agg(mean_radiation().alias("_mean"), _n_tested())
    ordered = out.orderBy(desc("_mean"), asc("country"))
    return _limited(
        ordered.select("country", round2("_mean").alias("radiation"), "n_tested"), limit
    )


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    """(n, r) over rows where both are present; r null when n < 2 or either
    side has zero variance. Built from central moments, clamped to [-1, 1]."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = count_where(both)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(vx * vy))
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    return n, F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pearson_exact(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) for two whole-number columns, from exact integer moments.

    Counts, sums, sums of squares and of products are exact decimals, so
    ``n*Sxy - Sx*Sy`` and the two variance terms are exact; only the final
    division and square root round. The result does not depend on the order
    rows are added in. Null when n < 2 or either side has zero variance.
    """
    both = x.isNotNull() & y.isNotNull()
    big = "decimal(38,0)"
    xs, ys = F.when(both, x.cast(big)), F.when(both, y.cast(big))
    n = count_where(both)
    nb = n.cast(big)
    sx, sy = F.sum(xs), F.sum(ys)
    num = nb * F.sum(xs * ys) - sx * sy
    vx = nb * F.sum(xs * xs) - sx * sx
    vy = nb * F.sum(ys * ys) - sy * sy
    r = F.try_divide(num.cast("double"), F.sqrt(vx.cast("double") * vy.cast("double")))
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    return n, F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _score_radiation() -> tuple[Column, Column]:
    # Radiation as whole hundredths of its twelve-month total: a fixed
    # positive multiple of the annual mean, so r is unchanged.
    hundredths = (annual_total("radiation_avg") * F.lit(100)).cast("decimal(38,0)")
    return _pearson_exact(F.col("points"), hundredths)


def score_correlations(enriched: DataFrame) -> DataFrame:
    """Pearson correlation of score with radiation and with price."""
    n_r, r_r = _score_radiation()
    n_p, r_p = _pearson("points", "price")
    one = enriched.agg(n_r.alias("n_r"), r_r.alias("r_r"), n_p.alias("n_p"), r_p.alias("r_p"))
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("points_radiation").alias("pair"), F.col("n_r").alias("n"), F.col("r_r").alias("r")),
                F.struct(F.lit("points_price").alias("pair"), F.col("n_p").alias("n"), F.col("r_p").alias("r")),
            )
        ).alias("row")
    ).select("row.pair", "row.n", "row.r")


def score_correlations_by_country(enriched: DataFrame) -> DataFrame:
    """Per country, correlation of score with radiation and with price."""
    n_r, r_r = _score_radiation()
    n_p, r_p = _pearson("points", "price")
    return enriched.groupBy("country").agg(
        n_r.alias("n_radiation"), r_r.alias("r_points_radiation"), n_p.alias("n_price"), r_p.alias("r_points_price")
    )


def country_radiation_vs_stations(
    enriched: DataFrame, codes: DataFrame, station_means: DataFrame
) -> DataFrame:
    """Each country's review-weighted radiation next to the plain mean of
    its own usable stations."""
    per_country = enriched.groupBy("country").agg(
        count_rows().alias("n_reviews"), mean_radiation().alias("review_radiation")
    )
    means = station_means.select(
        F.col("country_code").alias("iso_code"), F.col("radiation_mean").alias("station_radiation")
    )
    return (
        country_iso_codes(per_country, codes)
        .join(means, "iso_code", "left")
        .select(
            "country",
            "iso_code",
            "n_reviews",
            "review_radiation",
            "station_radiation",
            (F.col("review_radiation") - F.col("station_radiation")).alias("difference"),
        )
    )


def radiation_band_profile(enriched: DataFrame, width: float = 1.0) -> DataFrame:
    """Score and price per band of annual mean radiation.

    Band ``b`` holds reviews with ``b * width <= radiation_avg < (b + 1) *
    width``; ``band_start`` is ``b * width``. Per band: reviews, mean and
    sample standard deviation of score, priced reviews and mean price. Bands
    are in ascending order; reviews without radiation are left out.
    """
    band = F.floor(F.col("radiation_avg") / F.lit(width))
    out = (
        enriched.filter(F.col("radiation_avg").isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            count_rows().alias("n_reviews"),
            round2(F.avg("points")).alias("points_mean"),
            round2(F.stddev_samp("points")).alias("points_stddev"),
            F.count("price").alias("n_priced"),
            round2(F.avg("price")).alias("price_mean"),
        )
    )
    return out.orderBy("band").select(
        (F.col("band") * F.lit(width)).alias("band_start"),
        "n_reviews", "points_mean", "points_stddev", "n_priced", "price_mean",
    )
