"""Telling the province of a wine from its score, price, grape, winery and designation.

A naive Bayes classifier over hashed traits. The model is a table with a row
for each place and the traits found there, so neither learning nor predicting
needs all places in one process: reviews meet the places block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.folds import with_fold
from terroir.operators.numbering import dense_number, desc
from terroir.operators.stats import count_rows
from terroir.sources.schemas import REVIEW_COLUMNS

#: Features that the columns' values are hashed into.
FEATURES = 1 << 13
SMOOTHING = 0.05
PLACE = ["country", "province"]
#: Places that a task gets at most, and how many of them it compares at once with how many sets of traits.
BLOCK, PLACES_AT_ONCE, SETS_AT_ONCE = 4096, 256, 2048
#: Reviews that make a share of their own at least.
LEAST_SHARE = 20_000


def described_wine() -> Column:
    """What copies of a review share: its description, or all columns where it has none."""
    return F.when(F.col("description").isNotNull(), F.xxhash64("description")).otherwise(F.xxhash64(*REVIEW_COLUMNS))


def _traits() -> Column:
    """The values that tell where a wine comes from; prices go by bands that double every second step."""
    band = F.floor(F.log2(F.greatest("price", F.lit(1.0))) * 2)
    known = {"points": F.col("points"), "price": band, "variety": F.col("variety"), "winery": F.col("winery"), "designation": F.col("designation")}
    return F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in known.items())))


def _prepared(reviews: DataFrame) -> DataFrame:
    """``reviews`` with their ``place`` and ``traits``, the distinct hashed features in rising order."""
    named = reviews.withColumns({"_named": _traits(), "place": F.to_json(F.struct(*PLACE))})
    hashed = HashingTF(inputCol="_named", outputCol="_features", numFeatures=FEATURES, binary=True).transform(named)
    return hashed.withColumn("traits", F.unwrap_udt("_features")["indices"]).drop("_named", "_features")


def fit_provinces(reviews: DataFrame) -> DataFrame:
    """What reviews tell of each pair (country, province).

    One row per ``place`` with its ``n_reviews`` and ``traits``, each with the
    number ``n`` of reviews that have it; ``place_no`` counts from 0, most
    reviewed first.
    """
    seen = _prepared(reviews).select("place", "traits")
    counted = seen.select("place", F.explode("traits").alias("trait")).groupBy("place", "trait").agg(count_rows().alias("n"))
    traits = counted.groupBy("place").agg(F.collect_list(F.struct("trait", "n")).alias("traits"))
    places = seen.groupBy("place").agg(count_rows().alias("n_reviews")).join(traits, "place")
    return dense_number(places, [desc("n_reviews"), "place"], "place_no", start=0)


def _log_chances(places: pa.Table) -> np.ndarray:
    """Logarithms of each trait's chance, a column per place; the row after the last trait is 0."""
    traits = places["traits"].combine_chunks()
    place = np.repeat(np.arange(len(traits)), traits.value_lengths())
    trait, n = (x.to_numpy() for x in traits.flatten().flatten())
    total = np.log(np.bincount(place, n, len(traits)) + SMOOTHING * FEATURES)
    chances = np.tile(np.log(SMOOTHING) - total, (FEATURES + 1, 1))
    chances[trait, place] = np.log(n + SMOOTHING) - total[place]
    chances[FEATURES] = 0
    return chances


def _likeliest(asked: pa.Table, places: pa.Table, n_reviews: int, n_places: int) -> pa.Table:
    """The likeliest of ``places`` for each set of traits, with the logarithm of its chance."""
    lists = asked["traits"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    sets = np.full((len(sizes), max(sizes, default=0)), FEATURES)
    sets[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = lists.flatten()

    best, found = np.full(len(sets), -np.inf), np.zeros(len(sets), int)
    places = places.sort_by("place_no")
    for at in range(0, len(places), PLACES_AT_ONCE):
        some = places.slice(at, PLACES_AT_ONCE)
        chances, number = _log_chances(some), some["place_no"].to_numpy()
        common = np.log(some["n_reviews"].to_numpy() + SMOOTHING) - np.log(n_reviews + n_places * SMOOTHING)
        # Rarer places are compared only where one of them could still be the likeliest.
        at_most = chances.max(1)[sets].sum(1) + common.max()
        open_sets = np.flatnonzero(at_most + 1e-9 > best)
        for rows in np.split(open_sets, range(SETS_AT_ONCE, len(open_sets), SETS_AT_ONCE)):
            score = sum((chances[column] for column in sets[rows].T), np.zeros((len(rows), len(some)))) + common
            first = score.argmax(1)
            top = score[np.arange(len(rows)), first]
            better = top > best[rows]
            best[rows[better]], found[rows[better]] = top[better], number[first[better]]
    return pa.table({"traits": lists.cast(pa.list_(pa.int32())), "score": best, "place_no": found})


def predict_provinces(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """``reviews`` with ``predicted_country`` and ``predicted_province``, null if the model has no places."""
    prepared = _prepared(reviews)
    learned = model.agg(
        count_rows().alias("places"), F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("reviews"), F.coalesce(F.sum(F.size("traits")), F.lit(0)).alias("entries")
    ).first()
    n_places, n_reviews = learned.places, learned.reviews
    # Each share of the reviews gets a copy of the model, so shares grow with it.
    shares = 1 + reviews.count() // max(LEAST_SHARE, learned.entries // 4)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = prepared.select("traits").distinct().select(
        "traits", F.pmod(F.xxhash64("traits"), F.lit(shares)).cast("int").alias("share"), each(1 + n_places // BLOCK).alias("block")
    )
    known = model.select("place_no", "n_reviews", "traits", F.floor(F.col("place_no") / BLOCK).cast("int").alias("block"), each(shares).alias("share"))
    by_block = asked.groupBy("block", "share").cogroup(known.groupBy("block", "share")).applyInArrow(
        lambda sets, places: _likeliest(sets, places, n_reviews, n_places), "traits array<int>, score double, place_no long"
    )
    first = by_block.groupBy("traits").agg(F.max_by("place_no", F.struct("score", -F.col("place_no"))).alias("place_no"))
    named = first.join(model.select("place_no", F.col("place").alias("_predicted")), "place_no")
    found = prepared.join(named, "traits", "left").withColumn("_found", F.from_json("_predicted", "country string, province string"))
    return found.select(*reviews.columns, *(F.col(f"_found.{c}").alias(f"predicted_{c}") for c in PLACE))


def hold_out(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``held_out``, true for about a fifth; copies with one description are held out together."""
    folded = with_fold(reviews, described_wine(), name="_fold")
    return folded.withColumn("held_out", F.col("_fold") == 5).drop("_fold")


def share_right(predicted: DataFrame) -> DataFrame:
    """One row: held-out reviews, and the share of them whose pair was predicted."""
    right = F.col("country").eqNullSafe(F.col("predicted_country")) & F.col("province").eqNullSafe(F.col("predicted_province"))
    held_out = predicted.where("held_out")
    return held_out.agg(F.count(F.lit(1)).alias("n_held_out"), F.avg(right.cast("double")).alias("share_right"))
