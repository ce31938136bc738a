"""The radiation beyond which scores change course: two straight lines that meet.

For a given threshold ``t`` the model is linear in the radiation ``x`` and in
``h = max(x - t, 0)``, so its best fit and its error follow from a few sums,
and the sums over the reviews beyond ``t`` are totals less running totals.
Every possible threshold is therefore judged exactly after one pass over the
reviews, on a table with one row per distinct radiation value.

Radiation is counted in hundredths of its twelve-month total, a whole number,
so the sums and the moments taken from them are exact whatever their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import annual_total
from terroir.operators.materialize import materialize
from terroir.operators.numbering import running_totals
from terroir.operators.stats import count_rows

_WHOLE = "decimal(38,0)"
#: Errors that differ by less than this share of the scores' whole spread are ties.
TIE = 1e-12


def _whole(c: Column) -> Column:
    return c.cast(_WHOLE)


def radiation_threshold(enriched: DataFrame) -> DataFrame:
    """One row with the best threshold of ``radiation_avg`` for ``points``, the modelled scores and the model's error.

    The threshold is a value of the reviews, neither the lowest nor the
    highest; ties go to the lowest. ``error_share`` compares the error with
    that of one straight line. There is no row with fewer than three distinct
    values. Reviews without radiation or score are left out.
    """
    usable = enriched.where(F.col("radiation_avg").isNotNull() & F.col("points").isNotNull())
    x, y = (annual_total("radiation_avg") * 100).cast("bigint"), F.col("points").cast("bigint")
    values = materialize(
        usable.groupBy(x.alias("x"))
        .agg(F.min("radiation_avg").alias("radiation"), count_rows().alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
        .select("radiation", *(_whole(F.col(c)).alias(c) for c in ("x", "n", "y", "yy")))
        .withColumns({"sx": _whole(F.col("n") * F.col("x")), "xy": _whole(F.col("x") * F.col("y"))})
        .withColumn("xx", _whole(F.col("sx") * F.col("x")))
    )
    sums = ["n", "sx", "xx", "y", "xy"]
    total = values.agg(
        *(_whole(F.sum(c)).alias(c) for c in [*sums, "yy"]), F.min("x").alias("low"), F.max("x").alias("high"),
        F.min("radiation").alias("radiation_min"), F.max("radiation").alias("radiation_max"),
    )
    all_of = {c: F.col(f"total.{c}") for c in total.columns}
    beyond = {c: _whole(all_of[c] - F.col(f"cum_{c}")) for c in sums}
    rows = running_totals(values, ["x"], sums).withColumn("total", total.select(F.struct("*")).scalar())
    rows = rows.where((F.col("x") > all_of["low"]) & (F.col("x") < all_of["high"]))

    # Sums of h and its products over all reviews.
    t = F.col("x")
    hinge = {
        "h": beyond["sx"] - t * beyond["n"],
        "hx": beyond["xx"] - t * beyond["sx"],
        "hy": beyond["xy"] - t * beyond["y"],
        "hh": beyond["xx"] - 2 * t * beyond["sx"] + t * t * beyond["n"],
    }
    rows = rows.withColumns({c: _whole(value) for c, value in hinge.items()})
    n = all_of["n"]

    def moment(product: Column, a: Column, b: Column) -> Column:
        """``n`` times the sum of products less the product of the sums: exact, then a double."""
        return (_whole(n * product) - _whole(a * b)).cast("double")

    sx, sy, sh = all_of["sx"], all_of["y"], F.col("h")
    rows = rows.withColumns({
        "m_xx": moment(all_of["xx"], sx, sx), "m_xy": moment(all_of["xy"], sx, sy), "m_yy": moment(all_of["yy"], sy, sy),
        "m_hx": moment(F.col("hx"), sh, sx), "m_hy": moment(F.col("hy"), sh, sy), "m_hh": moment(F.col("hh"), sh, sh),
    })
    # What h adds once the straight line is taken out of it and of the scores.
    left_over = F.col("m_hh") - F.col("m_hx") * F.col("m_hx") / F.col("m_xx")
    shared = F.col("m_hy") - F.col("m_hx") * F.col("m_xy") / F.col("m_xx")
    rows = rows.withColumn("bend", shared / left_over).withColumn("slope", (F.col("m_xy") - F.col("bend") * F.col("m_hx")) / F.col("m_xx"))
    rows = rows.withColumn("line_error", F.greatest(F.lit(0.0), F.col("m_yy") - F.col("m_xy") * F.col("m_xy") / F.col("m_xx")))
    rows = rows.withColumn("error", F.greatest(F.lit(0.0), F.col("line_error") - F.col("bend") * shared))
    rows = materialize(rows)

    spread = F.col("m_yy") * TIE
    least = rows.agg(F.min("error")).scalar()
    best = rows.where(F.col("error") <= least + spread).orderBy("x").limit(1)

    def score(at: Column) -> Column:
        mean = lambda s: s.cast("double") / n.cast("double")
        hinge_at = F.greatest(F.lit(0), at - t).cast("double")
        return mean(sy) + F.col("slope") * (at.cast("double") - mean(sx)) + F.col("bend") * (hinge_at - mean(sh))

    return best.select(
        F.col("radiation").alias("threshold"),
        all_of["radiation_min"].alias("radiation_min"),
        all_of["radiation_max"].alias("radiation_max"),
        score(all_of["low"]).alias("score_at_min"),
        score(t).alias("score_at_threshold"),
        score(all_of["high"]).alias("score_at_max"),
        F.col("cum_n").cast("bigint").alias("n_below"),
        (n - F.col("cum_n")).cast("bigint").alias("n_above"),
        F.when(F.col("line_error") > spread, F.col("error") / F.col("line_error")).alias("error_share"),
    )
