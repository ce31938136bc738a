"""Words that the descriptions of a grape variety use more than those of all wines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terroir.operators.stats import count_rows

# Letters with their accents, whether these are part of the letter or follow it.
WORD_PATTERN = r"[\p{L}\p{M}]+"


@F.pandas_udf(StringType())
def _composed_lower_case(texts: pd.Series) -> pd.Series:
    compose = lambda text: unicodedata.normalize("NFC", text)
    return texts.map(lambda text: compose(compose(text).lower()))


def variety_words(clean: DataFrame, min_reviews: int = 20) -> DataFrame:
    """``variety, word, n_tested, points_mean, share, lift, word_rank`` for each
    word held by more than ``min_reviews`` reviews of a variety.

    ``lift`` compares the share of the variety's reviews that hold the word with
    that of all reviews; ``word_rank`` 1 is the variety's most telling word. A
    review counts once for a word. Case and Unicode form don't matter. Only texts
    beyond ASCII pass through Python, as Spark can't compose accents.
    """
    reviews = clean.select("variety", "description", "points").dropna(subset=["variety", "description"])
    ascii_only = F.col("description").rlike(r"^\p{ASCII}*$")
    texts = reviews.where(ascii_only).withColumn("description", F.lower("description")).unionByName(
        reviews.where(~ascii_only).withColumn("description", _composed_lower_case("description"))
    )
    words = F.array_distinct(F.regexp_extract_all("description", F.lit(WORD_PATTERN), F.lit(0)))
    per_variety = (
        texts.select("variety", "points", F.explode(words).alias("word"))
        .groupBy("variety", "word")
        .agg(count_rows().alias("n_tested"), F.avg("points").alias("points_mean"))
    )
    per_word = per_variety.groupBy("word").agg(F.sum("n_tested").alias("n_word"))
    sizes = reviews.groupBy("variety").agg(count_rows().alias("n_variety"))
    total = reviews.agg(count_rows().alias("n")).scalar()
    # Within a variety, lifts order as these quotients do; equal lifts have equal quotients.
    by_lift = Window.partitionBy("variety").orderBy(F.desc(F.col("n_tested") / F.col("n_word")), "word")
    share = F.col("n_tested") / F.col("n_variety")
    return (
        per_variety.where(F.col("n_tested") > min_reviews)
        .join(per_word, "word")
        .join(sizes, "variety")
        .select(
            "variety",
            "word",
            "n_tested",
            "points_mean",
            share.alias("share"),
            (share / (F.col("n_word") / total)).alias("lift"),
            F.row_number().over(by_lift).cast("bigint").alias("word_rank"),
        )
    )
