"""Conforming, validating and deduplicating the two review exports.

Export ``a`` carries three columns that export ``b`` lacks (taster name,
taster handle, title); both are narrowed to the ten common review columns.
Score and price arrive as text and are typed with non-failing casts. A row is
valid when its country is present and shorter than 30 characters (longer
values are fragments of broken multi-line rows) and its score is positive.
Clean reviews are the distinct valid rows over both exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import conform_points, conform_price
from terroir.operators.stats import count_rows, count_where
from terroir.sources.schemas import REVIEW_COLUMNS

MAX_COUNTRY_CHARS = 30


def conform_reviews(raw: DataFrame, export: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One export narrowed to ``export, row_no`` and the ten review columns,
    plus any raw columns named in ``keep``.

    Strings stay verbatim; ``points`` is truncated toward zero to an int and
    ``price`` read as a double, each null when the text is not a number.
    """
    return raw.select(
        F.lit(export).alias("export"),
        F.col("row_no"),
        *[
            conform_points("points").alias("points")
            if c == "points"
            else conform_price("price").alias("price")
            if c == "price"
            else F.col(c)
            for c in REVIEW_COLUMNS
        ],
        *keep,
    )


def union_sources(conformed_a: DataFrame, conformed_b: DataFrame) -> DataFrame:
    """Both conformed exports appended by column name; nothing is dropped."""
    return conformed_a.unionByName(conformed_b)


def is_valid() -> Column:
    """Country present and under 30 characters, score present and positive."""
    return (
        F.col("country").isNotNull()
        & (F.char_length("country") < MAX_COUNTRY_CHARS)
        & F.col("points").isNotNull()
        & (F.col("points") > 0)
    )


def invalid_reason() -> Column:
    """The first validation rule a conformed row breaks, else null."""
    return (
        F.when(F.col("country").isNull(), F.lit("country_null"))
        .when(F.char_length("country") >= MAX_COUNTRY_CHARS, F.lit("country_too_long"))
        .when(F.col("points").isNull(), F.lit("points_missing"))
        .when(F.col("points") <= 0, F.lit("points_not_positive"))
    )


def filter_valid_reviews(pooled: DataFrame) -> DataFrame:
    """Valid conformed rows; duplicates stay."""
    return pooled.filter(is_valid())


def quarantine_invalid_reviews(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Raw rows failing validation, with the first broken rule and raw text."""

    def one(raw: DataFrame, export: str) -> DataFrame:
        return raw.select(
            F.lit(export).alias("export"),
            "row_no",
            "country",
            conform_points("points").alias("points"),
            F.col("points").alias("points_text"),
            F.col("price").alias("price_text"),
        )

    pooled = one(raw_a, "a").unionByName(one(raw_b, "b"))
    return pooled.select(
        "export", "row_no", invalid_reason().alias("reason"), "country", "points_text", "price_text"
    ).filter(F.col("reason").isNotNull())


def dedup_reviews(pooled: DataFrame) -> DataFrame:
    """Distinct ten-column tuples; nulls equal nulls, strings compared exactly.

    Spark aggregates partially before the shuffle, so many copies of one
    review collapse on the map side.
    """
    return pooled.select(*REVIEW_COLUMNS).distinct()


def pooled_reviews(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    return union_sources(conform_reviews(raw_a, "a"), conform_reviews(raw_b, "b"))


def clean_reviews(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Distinct valid reviews of both exports (the merge)."""
    return dedup_reviews(filter_valid_reviews(pooled_reviews(raw_a, raw_b)))


def review_copies(valid: DataFrame) -> DataFrame:
    """Per clean review: valid raw rows carrying it, in total and per export."""
    return valid.groupBy(*REVIEW_COLUMNS).agg(
        count_rows().alias("n_rows"),
        count_where(F.col("export") == "a").alias("n_rows_a"),
        count_where(F.col("export") == "b").alias("n_rows_b"),
    )


def source_overlap_counts(valid: DataFrame) -> DataFrame:
    """Clean reviews (and their raw rows) found in a only, b only, or both."""
    per_review = review_copies(valid).select(
        (F.col("n_rows_a") > 0).alias("in_a"),
        (F.col("n_rows_b") > 0).alias("in_b"),
        "n_rows",
    )
    return per_review.groupBy("in_a", "in_b").agg(
        count_rows().alias("n_reviews"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def repeated_reviews(valid: DataFrame) -> DataFrame:
    """Clean reviews carried by two or more valid raw rows, with copies per export."""
    return (
        review_copies(valid)
        .filter(F.col("n_rows") >= 2)
        .select(*REVIEW_COLUMNS, "n_rows_a", "n_rows_b")
    )
