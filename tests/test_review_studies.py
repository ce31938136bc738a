"""Studies of the reviews worked by hand, by brute force, or on reviews kept aside."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import functions as F

from terroir import jobs
from terroir.operators.folds import with_fold
from terroir.plans import province_model
from terroir.plans.consolidation import consolidate_reviews
from terroir.plans.province_model import fit_provinces, hold_out, predict_provinces
from terroir.plans.radiation_threshold import radiation_threshold
from terroir.plans.score_effects import adjusted_score_effects
from terroir.plans.tasters import taster_severity
from terroir.plans.variety_words import variety_words
from terroir.plans.vintages import reviews_with_vintage, vintage_chart
from terroir.sources.schemas import REVIEW_COLUMNS
from tests.conftest import data_dir

REVIEW = "country string, description string, designation string, points int, price double, province string, region_1 string, region_2 string, variety string, winery string"


def _review(**values):
    """A made-up review with some columns given."""
    usual = dict(country="US", description="A wine.", designation=None, points=90, price=None, province="P", region_1=None, region_2=None, variety="V", winery="W")
    return tuple((usual | values).values())


def _threshold_by_trying(x, y):
    """Least squares for every threshold between the lowest and the highest value."""
    errors = {}
    for t in sorted(set(x))[1:-1]:
        columns = np.stack([np.ones_like(x), x, np.maximum(x - t, 0)], 1)
        fit = np.linalg.lstsq(columns, y, rcond=None)[0]
        errors[t] = ((columns @ fit - y) ** 2).sum(), fit
    least = min(e for e, _ in errors.values())
    t = min(t for t, (e, _) in errors.items() if e <= least + 1e-9)
    line = np.polyfit(x, y, 1)
    return t, *errors[t], ((np.polyval(line, x) - y) ** 2).sum()


@pytest.mark.parametrize("seed", range(4))
def test_threshold_equals_trying_all(spark, seed):
    chance = np.random.default_rng(seed)
    totals = chance.integers(12_000, 24_000, 15) / 100
    x = chance.choice(totals, 200) / 12
    y = np.rint(90 - 2 * np.maximum(x - 15, 0) + chance.normal(0, 1, 200)) if seed else np.rint(np.round(x * 12) + 10.0)
    rows = [(float(a), int(b)) for a, b in zip(x, y)]
    found = radiation_threshold(spark.createDataFrame([*rows, (None, 99), (15.0, None)], "radiation_avg double, points int")).collect()
    t, error, (a, b, c), line_error = _threshold_by_trying(x, y)
    (row,) = found
    assert row["threshold"] == t and (row["n_below"], row["n_above"]) == ((x <= t).sum(), (x > t).sum())
    modelled = [a + b * z + c * max(z - t, 0) for z in (x.min(), t, x.max())]
    assert [row["score_at_min"], row["score_at_threshold"], row["score_at_max"]] == pytest.approx(modelled, rel=1e-7)
    assert row["error_share"] == pytest.approx(error / line_error, rel=1e-6)


def test_threshold_of_a_straight_line_and_of_few_values(spark):
    line = spark.createDataFrame([(k / 12, 60 + k) for k in (12, 24, 36, 48)], "radiation_avg double, points int")
    (row,) = radiation_threshold(line).collect()
    assert (row["threshold"], row["error_share"], row["n_below"]) == (2.0, None, 2)
    assert radiation_threshold(line.where("points < 90")).collect() == radiation_threshold(line.limit(0)).collect() == []


def test_tasters_are_compared_with_others_only(spark):
    scores = [("Ann", "US", "V", 90), ("Ann", "US", "V", 92), ("Ben", "US", "V", 84), ("Cas", "US", "V", 88), ("Ann", "US", None, 80), ("Ben", "US", None, 86), ("Dee", "Chile", "V", 95), (None, "US", "V", 100)]
    rows = [(*_review(country=c, variety=v, points=p), t) for t, c, v, p in scores]
    found = taster_severity(spark.createDataFrame([*rows, rows[0]], f"{REVIEW}, taster_name string")).collect()
    # Ann's peers: (84 + 88) / 2 for two wines, 86 for the third.
    assert {tuple(r) for r in found} == {
        ("Ann", 3, 3, 262 / 3, 86.0), ("Ben", 2, 2, 85.0, (90 + 80) / 2), ("Cas", 1, 1, 88.0, (90 + 92 + 84) / 3), ("Dee", 1, 0, None, None),
    }


def test_vintages_of_titles(spark):
    arrived = dt.datetime(2026, 3, 1)
    titles = {
        "Domaine 1900 2015 Reserve": ("Domaine 1900 ", 2015), "Old 1899 Block 1901": ("X", 1901), "Cuvée 2027 2026": (None, 2026), "No. 12345 A1999 1999b é2001": ("W", None),
        "1987": ("1987", 1987), "Cask 1000 (2010)": ("Cask", 2010), None: ("W", None),
    }
    rows = [(*_review(description=str(k), winery=w), title, arrived) for k, (title, (w, _)) in enumerate(titles.items())]
    # Two copies of one review: one title without a year, and two with different ones.
    rows += [(*_review(description="twice"), title, arrived) for title in ("W Brut", "W 2001", "W 2002", "W 2002 Brut")]
    dated = reviews_with_vintage(spark.createDataFrame(rows, f"{REVIEW}, title string, received_at timestamp"))
    found = {}
    for r in dated.collect():
        found.setdefault(r["description"], set()).add(r["vintage"])
    assert found == {str(k): {v} for k, (_, v) in enumerate(titles.values())} | {"twice": {2001, 2002}}


def test_vintages_are_ranked_within_their_province(spark):
    years = [(2001, 21, 90), (2000, 21, 90), (2002, 20, 99), (2003, 30, 95), (None, 40, 100)]
    rows = [(*_review(description=str(k), points=p), y) for y, n, p in years for k in range(n)]
    chart = vintage_chart(spark.createDataFrame(rows, f"{REVIEW}, vintage int")).collect()
    assert {r["vintage"]: r["vintage_rank"] for r in chart} == {2003: 1, 2000: 2, 2001: 3, 2002: None, None: None}


def test_copies_become_one_record(spark):
    # Copies of one review made up for the test: a broken country, a missing price, a decomposed winery.
    good = dict(winery="Château É", price=20.0, designation="Block 1")
    copies = [
        _review(**good), _review(**good | {"winery": " Château É ", "price": None}), _review(**good | {"country": "a fragment of a description of a wine", "points": None}),
        _review(**good | {"price": 21.0, "designation": "Block 2", "province": "Q"}), _review(**good | {"price": 21.0, "points": 0}),
    ]
    other = [_review(description="Another.", price=21.0), _review(description=None), _review(description=None), _review(description="Lost.", country=None)]
    rows = [("a", k, *r) for k, r in enumerate(copies + other)]
    random.Random(1).shuffle(rows)
    found = consolidate_reviews(spark.createDataFrame(rows + rows[:4], f"export string, row_no long, {REVIEW}")).collect()
    # 20.0 and 21.0 have two votes each; 21.0 is commoner in all rows.
    best = _review(**good | {"price": 21.0})
    assert sorted(map(tuple, found), key=str) == sorted([(*best, 5), (*other[0], 1), (*other[1], 2)], key=str)


def test_copies_move_once_to_their_review(spark):
    rows = spark.createDataFrame([("a", 1, *_review())], f"export string, row_no long, {REVIEW}")
    plan = consolidate_reviews(rows)._jdf.queryExecution().executedPlan().toString()
    # The votes (read for clear and for tied ones), the totals of all values, and the descriptions.
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 4 and sum("REPARTITION_BY_COL" in line for line in moves) == 2


def test_folds_are_even_and_keep_groups_together(spark):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id < 900 THEN 0 ELSE id DIV 2 END AS g")
    folded = with_fold(rows, F.col("g")).collect()
    sizes = [sum(r["fold"] == k for r in folded) for k in range(1, 6)]
    assert sizes[0] >= 900 and max(sizes[1:]) - min(sizes[1:]) <= 20
    assert len({(r["g"], r["fold"]) for r in folded}) == len({r["g"] for r in folded})


def test_provinces_of_held_out_reviews(spark):
    found = jobs.predict_region(spark, data_dir("sf0.01"))
    held_out = found.where("held_out").collect()
    pair = lambda r, c="": (r[f"{c}country"], r[f"{c}province"])
    learned = [pair(r) for r in found.where("not held_out").collect()]
    commonest = max(set(learned), key=learned.count)
    right = sum(pair(r) == pair(r, "predicted_") for r in held_out)
    assert right > 1.5 * sum(pair(r) == commonest for r in held_out)
    assert {pair(r, "predicted_") for r in found.collect()} <= set(learned)
    assert 0.1 < len(held_out) / (len(held_out) + len(learned)) < 0.3


def test_provinces_equal_those_of_a_dense_classifier(spark, monkeypatch):
    monkeypatch.setattr(province_model, "BLOCK", 20)
    reviews = hold_out(jobs.merge_reviews(spark, data_dir("sf0.001"))).localCheckpoint()
    learned = reviews.where("not held_out")
    found = predict_provinces(reviews, fit_provinces(learned)).drop("held_out")
    hashed = HashingTF(inputCol="named", outputCol="features", numFeatures=province_model.FEATURES, binary=True)
    steps = [StringIndexer(inputCol="place", outputCol="label"), hashed, NaiveBayes(smoothing=province_model.SMOOTHING)]
    named = lambda df: df.withColumns({"named": province_model._traits(), "place": F.to_json(F.struct("country", "province"))})
    model = Pipeline(stages=steps).fit(named(learned))
    labels = model.stages[0].labels
    rest = PipelineModel(model.stages[1:]).transform(named(reviews))
    expected = IndexToString(inputCol="prediction", outputCol="best", labels=labels).transform(rest)
    expected = expected.withColumn("best", F.from_json("best", "country string, province string")).select(*REVIEW_COLUMNS, "best.*")
    assert len(labels) > 40 and sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_ten_thousand_provinces(spark):
    # A table of all traits of all these places would take 655 MB.
    rows = spark.range(20_000).selectExpr("id % 10000 AS k").selectExpr(
        "'A' AS country", "concat('P', k) AS province", "90 AS points", "20D AS price", "'V' AS variety", "concat('W', k) AS winery", "concat('D', k) AS designation"
    )
    right = "country = predicted_country AND province = predicted_province"
    assert predict_provinces(rows, fit_provinces(rows)).where(right).count() > 19_900


def test_provinces_without_reviews(spark):
    none = spark.createDataFrame([], REVIEW)
    assert predict_provinces(hold_out(none), fit_provinces(none)).collect() == []


def test_score_effects_equal_least_squares_with_group_columns(spark):
    rng = random.Random(3)
    rows = []
    for country, variety, base in (("A", "x", 80), ("A", None, 85), (None, "x", 90), ("B", "y", 70)):
        for _ in range(1 if country == "B" else 25):
            sun, price = rng.uniform(10, 20), rng.uniform(5, 90)
            rows.append((country, variety, sun, price, int(base + sun / 2 + 2 * math.log(price) + rng.gauss(0, 2))))
    rows += [("A", "x", 12.0, None, 99), ("A", "x", 12.0, 0.0, 99)]
    schema = "country string, variety string, radiation_avg double, price double, points int"
    got = {r.measure: r for r in adjusted_score_effects(spark.createDataFrame(rows, schema)).collect()}

    used = [r for r in rows if r[3]]
    groups = sorted({r[:2] for r in used}, key=str)
    bases = np.array([[float(r[:2] == g) for g in groups] for r in used])
    measures = {"radiation": np.array([r[2] for r in used]), "price": np.log([r[3] for r in used])}
    points = np.array([r[4] for r in used], dtype=float)
    for name, other in (("radiation", "price"), ("price", "radiation")):
        rest = np.column_stack([bases, measures[other]])
        left = [v - rest @ np.linalg.lstsq(rest, v, rcond=None)[0] for v in (measures[name], points)]
        assert math.isclose(got[name].effect, left[0] @ left[1] / (left[0] @ left[0]), rel_tol=1e-8)
        assert math.isclose(got[name].r, np.corrcoef(*left)[0, 1], rel_tol=1e-8)
        assert (got[name].n_tested, got[name].n_groups) == (76, 4)


def test_score_effects_are_null_where_reviews_cannot_tell(spark):
    def effects(rows):
        df = spark.createDataFrame([("A", "x", *r) for r in rows], "country string, variety string, radiation_avg double, price double, points int")
        return {r.measure: (r.effect, r.r, r.n_tested) for r in adjusted_score_effects(df).collect()}

    assert effects([]) == {"radiation": (None, None, 0), "price": (None, None, 0)}
    same_price = effects([(10.0, 7.0, 80), (11.0, 7.0, 82), (12.0, 7.0, 81)])
    assert same_price["price"] == (None, None, 3)
    assert math.isclose(same_price["radiation"][0], 0.5) and math.isclose(same_price["radiation"][1], 0.5)
    as_one = effects([(math.log(p), p, 80 + i) for i, p in enumerate((3.0, 5.0, 9.0, 20.0))])
    assert as_one == {"radiation": (None, None, 4), "price": (None, None, 4)}
    flat = effects([(10.0, 7.0, 80), (11.0, 9.0, 80), (12.0, 8.0, 80)])
    assert flat["price"] == (0.0, None, 3)


def test_variety_words_ignore_case_form_and_repetition(spark):
    # Made-up texts: "rosé" composed, decomposed and in capitals.
    texts = ["Rosé, dry; dry", "rosé dry", "ROSÉ dry2"]
    rows = [_review(variety="V", description=t, points=p) for t, p in zip(texts, (80, 85, 90))]
    rows += [_review(variety="W", description="Dry wine"), _review(variety="W", description=None), _review(variety=None)]
    got = variety_words(spark.createDataFrame(rows, REVIEW), min_reviews=2).orderBy("word_rank").collect()
    assert [(r.variety, r.word, r.n_tested, r.points_mean, r.share, r.word_rank) for r in got] == [
        ("V", "rosé", 3, 85.0, 1.0, 1), ("V", "dry", 3, 85.0, 1.0, 2)
    ]
    assert math.isclose(got[0].lift, 4 / 3) and got[1].lift == 1.0
