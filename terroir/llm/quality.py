"""Quality rules: fixed limits, then robust outliers of text statistics.

Each language and source has its own idea of a normal text. For every such
group the minimum-covariance-determinant estimate finds the half or so of the
texts whose statistics lie closest together, and texts far from it, in the
Mahalanobis distance that it gives, are rejected. The estimate is found by
concentration steps from two starts: moments of the nearest texts give the
next distances, and the start that ends with the smaller determinant counts.

A group of few texts says little about itself. So its estimate is mixed with
that of its language, and this with that of all texts, the more the fewer
texts there are. The weight changes smoothly with their number.

Everything is a DataFrame expression or aggregation. A step is one
aggregation by group and rounded distance, so no group meets in one task and
no rows move.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Share of a group's texts that the estimate rests on. Junk up to nearly the rest of them doesn't widen it.
CORE = 0.5
STEPS = 4
#: With so many texts, the estimate of a group counts as much as that of the texts around it.
EVEN_GROUP = 100
#: A text is an outlier beyond the distance that a normal text exceeds with this chance.
CHANCE = 1e-7
#: Statistics closer together than this are not told apart.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.05, "lines": 0.05, "repeats": 0.08}
FEATURES = list(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _windows(words: Column) -> Column:
    """A hash of every run of three words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _in_repeated(windows: Column) -> Column:
    """How many words stand in a run of three that occurs more than once."""
    entries = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(
        entries,
        lambda e: F.filter(e, lambda x, k: (x["h"] == F.get(e, k + 1)["h"]) | (x["h"] == F.get(e, k - 1)["h"])),
    )
    places = F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.size(F.array_distinct(F.flatten(places)))
    )


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, and ``base_failed``.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in a run of three that occurs more than once).
    Null and empty texts have zeros and fail. Existing columns of these names
    are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    by_words = _let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.char_length(F.array_join(w, "")).alias("characters"),
            _windows(w).alias("windows"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", by_words)
        .withColumns(
            {
                "n_words": F.col("_words.n").cast("bigint"),
                "word_chars": F.col("_words.characters").cast("bigint"),
                "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
                "n_repeat_words": _in_repeated(F.col("_words.windows")).cast("bigint"),
            }
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .drop("_words")
    )


def _features() -> dict[str, Column]:
    """Statistics whose spread depends little on the length of the text, in steps of 1/1024.

    The steps make sums exact, so results don't depend on the order of rows.
    """
    words = F.col("n_words") + 30
    values = {
        "word_length": F.log((F.col("word_chars") + 150) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }
    return {name: F.round(value * 1024) / 1024 for name, value in values.items()}


def _chi_square_above(x: float) -> float:
    """Chance that the squared distance of a normal text in four dimensions exceeds ``x``."""
    return exp(-x / 2) * (1 + x / 2)


def _distance_limit(chance: float) -> float:
    x = -2 * log(chance)
    for _ in range(50):
        x = -2 * log(chance / (1 + x / 2))
    return x


def _distance(features: dict[str, Column], model: str = "model") -> Column:
    """Squared Mahalanobis distance of a row's features under the model beside it."""
    total = F.lit(0.0)
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = features[name] - F.col(f"{model}.mean")[i]
        for j in range(i):
            rest = rest - F.col(f"{model}.factor")[_PAIRS.index((i, j))] * solved[j]
        solved.append(rest / F.col(f"{model}.factor")[_PAIRS.index((i, i))])
        total = total + solved[-1] * solved[-1]
    return total


def _factored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with a ``model`` in place of ``mean`` and ``covariance``: the mean, a Cholesky factor and its log determinant."""
    kept = [c for c in estimates.columns if c not in ("mean", "covariance")]
    step, factor = estimates, {}
    for i, j in _PAIRS:
        value = F.col("covariance")[_PAIRS.index((i, j))]
        for k in range(j):
            value = value - F.col(factor[i, k]) * F.col(factor[j, k])
        factor[i, j] = f"_l{i}{j}"
        # The least spread keeps the diagonal above zero but for rounding.
        step = step.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(factor[j, j]))
    spread = sum((F.log(factor[i, i]) for i in range(len(FEATURES))), F.lit(0.0))
    return step.select(*kept, F.struct("mean", F.array(*factor.values()).alias("factor"), spread.alias("spread")).alias("model"))


def _model(moments: DataFrame) -> DataFrame:
    """Models from sums in ``n``, ``sums`` and ``products``."""
    core = _chi_square_limit_share()
    means = moments.withColumn("mean", F.transform("sums", lambda s: s / F.col("n")))
    covariance = []
    for k, (i, j) in enumerate(_PAIRS):
        value = (F.col("products")[k] / F.col("n") - F.col("mean")[i] * F.col("mean")[j]) * core
        covariance.append(F.greatest(value, F.lit(0.0)) + LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else value)
    return _factored(means.select("pool", "start", "mean", F.array(*covariance).alias("covariance")))


def _mixed(few: str, many: str, count: Column) -> tuple[Column, Column]:
    """Mean and covariance of two estimates together; ``count`` texts stand behind the first, many behind the second."""
    share = count / (count + EVEN_GROUP)
    apart = [F.col(f"{few}.mean")[i] - F.col(f"{many}.mean")[i] for i in range(len(FEATURES))]
    mean = F.array(*(F.col(f"{many}.mean")[i] + share * apart[i] for i in range(len(FEATURES))))
    covariance = [
        share * F.col(f"{few}.covariance")[k] + (1 - share) * F.col(f"{many}.covariance")[k] + share * (1 - share) * apart[i] * apart[j]
        for k, (i, j) in enumerate(_PAIRS)
    ]
    return mean, F.array(*covariance)


def _chi_square_limit_share() -> float:
    """What makes the covariance of the nearest ``CORE`` of normal texts that of all of them."""
    x = _distance_limit(1 - CORE)
    return CORE / (1 - exp(-x / 2) * (1 + x / 2 + x * x / 8))


def _sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(f) for f in FEATURES)).alias("sums"),
        F.array(*(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in _PAIRS)).alias("products"),
    ]


def fit_normal_texts(statistics: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """For each language and source (null is a value), its ``model`` of normal texts.

    ``statistics`` comes from :func:`text_statistics`; texts that fail the
    fixed limits don't count.
    """
    rows = statistics.where("not base_failed").select(
        F.col(language).alias("language"), F.col(source).alias("origin"), *(c.alias(n) for n, c in _features().items())
    )
    # Each text counts for its group, its language and all texts.
    pools = [F.to_json(F.struct(*(F.coalesce(F.to_json(F.struct(c)), F.lit("")).alias(c) for c in level))) for level in (["language", "origin"], ["language"])]
    pools.append(F.lit(""))
    groups = rows.groupBy("language", "origin").agg(F.count(F.lit(1)).alias("n"))
    groups = materialize_table(groups.withColumn("pools", F.array(*pools)), "text-groups")
    rows = materialize_table(rows.select(F.explode(F.array(*pools)).alias("pool"), *FEATURES), "text-features")

    quartiles = rows.groupBy("pool").agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES))
    spread = lambda i: F.greatest((F.col(FEATURES[i])[2] - F.col(FEATURES[i])[0]) / 1.35, F.lit(LEAST_SPREAD[FEATURES[i]]))
    middle = quartiles.select(
        "pool",
        F.lit(0).alias("start"),
        F.struct(
            F.array(*(F.col(f)[1] for f in FEATURES)).alias("mean"),
            F.array(*(spread(i) if i == j else F.lit(0.0) for i, j in _PAIRS)).alias("factor"),
            F.lit(0.0).alias("spread"),
        ).alias("model"),
    )
    whole = _model(rows.groupBy("pool").agg(*_sums()).withColumn("start", F.lit(1)))
    models = materialize_table(middle.unionByName(whole), "text-models")
    nearest = Window.partitionBy("pool", "start").orderBy("ring").rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(STEPS):
        # Distances are told apart in rings a twelfth of a doubling wide, nearest first.
        ring = F.floor(F.log2(_distance({f: F.col(f) for f in FEATURES}) + 1e-3) * 12).alias("ring")
        rings = rows.join(models, "pool").select("pool", "start", ring, *FEATURES).groupBy("pool", "start", "ring").agg(*_sums())
        total = lambda name, k: F.sum(F.col(name)[k]).over(nearest)
        core = rings.select(
            "pool", "start", "ring",
            F.sum("n").over(nearest).alias("n"),
            F.sum("n").over(Window.partitionBy("pool", "start")).alias("all"),
            F.array(*(total("sums", k) for k in range(len(FEATURES)))).alias("sums"),
            F.array(*(total("products", k) for k in range(len(_PAIRS)))).alias("products"),
        ).where(F.col("n") >= CORE * F.col("all"))
        first = core.groupBy("pool", "start").agg(F.min_by(F.struct("n", "sums", "products"), "ring").alias("m"))
        models = materialize_table(_model(first.select("pool", "start", "m.*")), "text-models")
    best = models.groupBy("pool").agg(F.min_by("model", F.struct("model.spread", "start")).alias("model"))
    row_of = lambda i, k: F.col("model.factor")[_PAIRS.index((i, k))]
    covariance = F.array(*(sum((row_of(i, k) * row_of(j, k) for k in range(j + 1)), F.lit(0.0)) for i, j in _PAIRS))
    best = materialize_table(best.select("pool", F.struct("model.mean", covariance.alias("covariance")).alias("estimate")), "text-models")

    placed = groups.withColumn("n_language", F.sum("n").over(Window.partitionBy("language")))
    for k, level in enumerate(("own", "of_language", "of_all")):
        placed = placed.join(best.select(F.col("pool").alias("_pool"), F.col("estimate").alias(level)), F.col("pools")[k] == F.col("_pool")).drop("_pool")
    for few, many, count in (("of_language", "of_all", "n_language"), ("own", "of_language", "n")):
        mean, covariance = _mixed(few, many, F.col(count))
        placed = placed.withColumn(few, F.struct(mean.alias("mean"), covariance.alias("covariance")))
    models = _factored(placed.select(F.col("language").alias("_language"), F.col("origin").alias("_origin"), "own.*"))
    return materialize_table(models, "text-models")


def judge_texts(statistics: DataFrame, models: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``statistics`` with ``kept``: false for texts that fail the fixed limits or are outliers of their group.

    An existing column ``kept`` is replaced; all others stay as they are.
    """
    same = F.col(language).eqNullSafe(F.col("_language")) & F.col(source).eqNullSafe(F.col("_origin"))
    judged = statistics.drop("kept").join(models.withColumnRenamed("model", "_normal"), same, "left")
    outlier = F.coalesce(_distance(_features(), "_normal"), F.lit(0.0)) > _distance_limit(CHANCE)
    columns = [c for c in statistics.columns if c != "kept"]
    return judged.select(*columns, (~F.col("base_failed") & ~outlier).alias("kept"))
