"""Approximate aggregates for cheap answers at scale.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task builds a small sketch of its rows and only the sketches
are shuffled, so cost stays flat however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.stats import count_rows
from terroir.sources.schemas import REVIEW_COLUMNS


def approx_varieties_per_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact review count and estimated distinct varieties."""
    return clean.groupBy("country").agg(
        count_rows().alias("n_reviews"),
        F.approx_count_distinct("variety", rsd).cast("bigint").alias("n_varieties_approx"),
    )


def approx_price_quantiles_by_country(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country with a priced review: quartiles and median of price.

    Each quantile is an observed price whose rank is within ``n / accuracy``
    of the exact one.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.filter(F.col("price").isNotNull())
        .groupBy("country")
        .agg(F.count("price").alias("n_priced"), q.alias("_q"))
        .select(
            "country",
            "n_priced",
            F.col("_q")[0].alias("price_p25"),
            F.col("_q")[1].alias("price_p50"),
            F.col("_q")[2].alias("price_p75"),
        )
    )


def review_identity():
    """One value per distinct review. Null flags keep (null, 'x') and
    ('x', null) apart, since hashing skips nulls."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in REVIEW_COLUMNS])


def approx_distinct_reviews(valid: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact valid row count and the estimated number of distinct reviews,
    without shuffling the rows."""
    return valid.agg(
        count_rows().alias("n_valid_rows"),
        F.approx_count_distinct(review_identity(), rsd).cast("bigint").alias("n_reviews_approx"),
    )
