"""Vintages read from review titles, and how each province fared in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.columns import utc_day
from terroir.operators.stats import count_rows
from terroir.sources.schemas import REVIEW_COLUMNS

FIRST_VINTAGE = 1900
#: Reviews that a vintage must exceed to be ranked.
MIN_REVIEWS = 20
# Four digits with no letter or digit beside them.
_YEAR = r"(?<![\p{L}\p{Nd}])([0-9]{4})(?![\p{L}\p{Nd}])"


def title_vintage(title: Column, winery: Column, received_at: Column) -> Column:
    """The first year in a title that can be a vintage: from 1900 to the year the review arrived in.

    A winery's name may hold a year of its own, so it is skipped where the
    title starts with it.
    """
    named = F.concat(F.trim(winery), F.lit(" "))
    rest = F.when(title.startswith(named), title.substr(F.char_length(named) + 1, F.char_length(title))).otherwise(title)
    years = F.transform(F.regexp_extract_all(rest, F.lit(_YEAR)), lambda y: y.cast("int"))
    latest = F.year(utc_day(received_at))
    return F.get(F.filter(years, lambda y: y.between(F.lit(FIRST_VINTAGE), latest)), F.lit(0))


def reviews_with_vintage(valid: DataFrame) -> DataFrame:
    """Distinct reviews with ``vintage``: one row for each that their titles give, a null one if they give none.

    ``valid`` holds conformed rows with ``title`` and ``received_at``.
    """
    vintage = title_vintage(F.col("title"), F.col("winery"), F.col("received_at"))
    found = valid.select(*REVIEW_COLUMNS, vintage.alias("vintage")).groupBy(*REVIEW_COLUMNS).agg(F.collect_set("vintage").alias("vintages"))
    return found.select(*REVIEW_COLUMNS, F.explode_outer("vintages").alias("vintage"))


def vintage_chart(dated: DataFrame) -> DataFrame:
    """Score and price per country, province and vintage, with the rank of each vintage within its province.

    Ranks go to vintages with more than 20 reviews, highest mean score first,
    earlier ones first among equals.
    """
    place = ["country", "province"]
    chart = dated.groupBy(*place, "vintage").agg(
        count_rows().alias("n_tested"), F.avg("points").alias("points_mean"), F.avg("price").alias("price_mean")
    )
    ranked = F.col("vintage").isNotNull() & (F.col("n_tested") > MIN_REVIEWS)
    order = Window.partitionBy(*place, ranked).orderBy(F.desc("points_mean"), "vintage")
    return chart.withColumn("vintage_rank", F.when(ranked, F.row_number().over(order)).cast("bigint"))
