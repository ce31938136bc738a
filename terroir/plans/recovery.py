"""Radiation for the reviews that enrichment loses, borrowed from around them.

A review is lost when its region has no coordinates or no station. Its radiation
is then estimated by the enriched reviews of the smallest area around it that has
any. Areas are looked up once per region, so the reviews themselves are joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import annual_total
from terroir.plans.regions import attach_region, reviews_per_region

# Areas from the smallest to the largest, with the levels that name them.
AREAS = {
    "region_1": ["country", "province", "region_1"],
    "province": ["country", "province"],
    "country": ["country"],
}


def recover_lost_reviews(
    numbered: DataFrame, clean: DataFrame, dimension: DataFrame, region_radiation: DataFrame
) -> DataFrame:
    """``id, id_region, area, radiation_avg, n_lenders`` for each review whose
    region is not in ``region_radiation``.

    Levels compare in lower case; an area is skipped if the region lacks one of
    its levels. Without any lender, area and radiation are null.
    """
    radiation = region_radiation.select("id_region", annual_total("radiation_avg").alias("total"))
    lenders = (
        dimension.join(radiation, "id_region")
        .join(reviews_per_region(clean, dimension), "id_region")
        .withColumn("total", F.col("total") * F.col("n_reviews"))
    )
    found = dimension.join(radiation, "id_region", "left_anti").select(
        "id_region", *[F.lower(c).alias(c) for c in AREAS["region_1"]]
    )
    for area, levels in AREAS.items():
        # Null levels never match, so areas that a region doesn't name drop out here.
        means = lenders.groupBy(*[F.lower(c).alias(c) for c in levels]).agg(
            F.struct(
                F.lit(area).alias("area"),
                (F.sum("total").cast("double") / (F.lit(12.0) * F.sum("n_reviews"))).alias("radiation_avg"),
                F.sum("n_reviews").alias("n_lenders"),
            ).alias(f"_{area}")
        )
        found = found.join(means, levels, "left")
    loans = found.select("id_region", F.coalesce(*[f"_{area}" for area in AREAS]).alias("loan"))
    return (
        attach_region(numbered, dimension)
        .join(loans, "id_region")
        .select(
            "id",
            "id_region",
            "loan.area",
            "loan.radiation_avg",
            F.coalesce("loan.n_lenders", F.lit(0)).cast("bigint").alias("n_lenders"),
        )
    )
