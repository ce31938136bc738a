"""One best record from the differing copies of each review.

The exports carry most reviews several times, and the copies disagree: one
lacks the price, another has a broken country. Copies of a review share their
description and winery; every other column goes by majority among them.

Equal copies are counted first, on the map side, so a review delivered very
often is a group like any other. What is left moves to its review once and
votes there, in long form with one row per review, column and value. Only a
digest of the long description travels with the votes.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize_table
from terroir.operators.stats import count_rows
from terroir.plans.cleaning import MAX_COUNTRY_CHARS
from terroir.sources.schemas import REVIEW_COLUMNS

PLACE = ["country", "province", "region_1", "region_2"]
#: Columns decided by vote; the four levels of a place are one vote.
VOTED = ["place", "designation", "points", "price", "variety"]


def composed(text: Column) -> Column:
    """Text in composed Unicode form (NFC), as Spark has no function for it."""

    @F.arrow_udf("string")
    def nfc(values: pa.Array) -> pa.Array:
        return pa.array([v and normalize("NFC", v) for v in values.to_pylist()], pa.string())

    return nfc(text)


def _digest(*columns: Column) -> Column:
    """A SHA-256 of several values, nulls apart from texts."""
    return F.unhex(F.sha2(F.concat_ws(",", *(F.coalesce(F.sha2(c.cast("string"), 256), F.lit("-")) for c in columns)), 256))


def _rows(pooled: DataFrame) -> DataFrame:
    """Conformed rows with tidy wineries and ``review``, the digest of what makes them copies of one review."""
    tidy = pooled.withColumn("winery", composed(F.trim("winery")))
    same = _digest(F.col("description"), F.col("winery"))
    alone = _digest(*(F.col(c) for c in REVIEW_COLUMNS))
    return tidy.withColumn("review", F.when(F.col("description").isNotNull(), same).otherwise(alone))


def consolidate_reviews(pooled: DataFrame) -> DataFrame:
    """One row per review of the conformed rows of both exports, with ``n_rows``, the rows it was found in.

    Rows of one export with equal ``row_no`` count once. Rows with the same
    description and winery (composed, without spaces at its ends) are one
    review; rows without description only if they are equal throughout. Each
    other column takes its commonest value, nulls, scores of 0 or below and
    places with a broken country aside; then the value found in more rows of
    all, then the smaller. Reviews left without country or score are dropped.
    """
    rows = _rows(pooled)
    usable = F.col("country").isNotNull() & (F.char_length("country") < MAX_COUNTRY_CHARS)
    once = rows.select(
        "export",
        "row_no",
        "review",
        F.when(usable, F.struct(*PLACE)).alias("place"),
        "designation",
        F.when(F.col("points") > 0, F.col("points")).alias("points"),
        "price",
        "variety",
    ).distinct()

    # Equal rows of a review are counted as one before its rows meet.
    variants = materialize_table(once.groupBy("review", *VOTED).agg(count_rows().alias("n")), "review-variants")

    # In each vote only the column it is for is set, so that all columns share one table. The last one is for no column and counts rows.
    votes = F.array(
        *(
            F.when(F.col(c).isNotNull() if c else F.lit(True), F.struct(F.lit(k).alias("column"), *(F.when(F.lit(v == c), F.col(v)).alias(v) for v in VOTED)))
            for k, c in enumerate([*VOTED, None])
        )
    )
    cast = lambda rows: rows.select("review", "n", F.explode(votes).alias("vote")).where("vote is not null")
    # All steps up to the clear winners go by review, so nothing moves between them.
    counted = cast(variants.repartition("review")).groupBy("review", "vote").agg(F.sum("n").alias("n"))
    rivals = Window.partitionBy("review", "vote.column")
    leading = counted.withColumn("most", F.max("n").over(rivals)).where("n = most").withColumn("n_leading", F.count(F.lit(1)).over(rivals))
    winners = [F.max(F.when(F.col("vote.column") == k, F.col(f"vote.{c}"))).alias(c) for k, c in enumerate(VOTED)]
    n_rows = F.max(F.when(F.col("vote.column") == len(VOTED), F.col("n"))).alias("n_rows")
    clear = leading.where("n_leading = 1").groupBy("review").agg(*winners, n_rows)

    # Only votes that are tied look at how common their values are in all rows.
    of_all = cast(variants).groupBy(F.col("vote").alias("value")).agg(F.sum("n").alias("n_all"))
    ranked = leading.where("n_leading > 1").join(of_all, F.col("vote").eqNullSafe(F.col("value"))).groupBy("review", "vote.column").agg(
        F.min(F.struct(-F.col("n_all"), "vote")).alias("first")
    )
    settled = ranked.select("review", "first.vote").groupBy("review").agg(*winners)

    best = clear.alias("clear").join(settled.alias("settled"), "review", "left").select(
        "review", "n_rows", *(F.coalesce(f"clear.{c}", f"settled.{c}").alias(c) for c in VOTED)
    )
    texts = rows.groupBy("review").agg(*(F.first(c).alias(c) for c in ("description", "winery")))
    whole = best.where("place is not null and points is not null").join(texts, "review")
    return whole.select("*", "place.*").select(*REVIEW_COLUMNS, "n_rows")
