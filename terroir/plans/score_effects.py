"""What radiation and price each do to the score, with the other held equal.

Least squares with a base score for every country and variety. Base scores drop
out when each group's values are taken from the group's means, so the sums of
squares and products within groups are all that is needed: one aggregation over
the reviews and one over the groups, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.stats import count_rows

# What is left of a sum of squares counts as nothing below this share of it.
ROUNDING = 1e-10


def _left_over(square: Column, product: Column, other: Column) -> Column:
    """The part of a sum of squares that another measure doesn't explain; null if none is left."""
    explained = F.when(other > 0, product * product / other).otherwise(0.0)
    return F.when(square - explained > ROUNDING * square, square - explained)


def adjusted_score_effects(enriched: DataFrame) -> DataFrame:
    """``measure, effect, r, n_tested, n_groups`` for radiation and for the
    logarithm of the price.

    ``effect`` is the change in points for one more unit of the measure, ``r`` its
    partial correlation with points. Both are null where the reviews can't tell,
    as when a measure never varies within a group or both vary as one.
    """
    values = enriched.where(F.col("price") > 0).select(
        "country", "variety", F.col("radiation_avg").alias("radiation"), F.log("price").alias("price"),
        F.col("points").cast("double").alias("points"),
    )
    pairs = [("radiation", "radiation"), ("price", "price"), ("points", "points"),
             ("radiation", "price"), ("radiation", "points"), ("price", "points")]
    groups = values.groupBy("country", "variety").agg(
        count_rows().alias("n"), *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs]
    )
    sums = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tested"),
        count_rows().alias("n_groups"),
        *[F.sum(F.col("n") * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs],
    )

    def measured(name: str, other: str) -> Column:
        both, squares = F.col("radiation_price"), F.col(f"{other}_{other}")
        own = _left_over(F.col(f"{name}_{name}"), both, squares)
        score = _left_over(F.col("points_points"), F.col(f"{other}_points"), squares)
        shared = F.col(f"{name}_points") - F.when(squares > 0, both * F.col(f"{other}_points") / squares).otherwise(0.0)
        r = shared / F.sqrt(own * score)
        return F.struct(
            F.lit(name).alias("measure"),
            (shared / own).alias("effect"),
            F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
        )

    rows = F.explode(F.array(measured("radiation", "price"), measured("price", "radiation"))).alias("row")
    return sums.select(rows, "n_tested", "n_groups").select("row.*", "n_tested", "n_groups")
