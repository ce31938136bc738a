"""How strict each taster is, measured against others who tasted the same kind of wine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.stats import count_rows
from terroir.sources.schemas import REVIEW_COLUMNS


def taster_severity(valid: DataFrame) -> DataFrame:
    """Each taster's mean score beside that of their peers.

    ``valid`` holds conformed rows with ``taster_name``. A review's peers are
    the reviews of its country and variety by other tasters. ``n_tested``
    counts a taster's reviews, ``n_compared`` those with peers, over which
    ``points_mean`` and ``peers_mean`` are taken; both are null without any.

    All reviews that a taster gave to one kind of wine have the same peers,
    whose mean is what remains of the kind's sum without the taster's own. So
    reviews are never joined with each other: they are reduced to one row per
    kind and taster, and only these meet.
    """
    kind = ["country", "variety"]
    reviews = valid.where(F.col("taster_name").isNotNull()).select(*REVIEW_COLUMNS, "taster_name").distinct()
    own = reviews.groupBy(*kind, "taster_name").agg(count_rows().alias("n"), F.sum("points").alias("s"))
    of_kind = Window.partitionBy(*kind)
    peers = own.withColumns({"n_peers": F.sum("n").over(of_kind) - F.col("n"), "s_peers": F.sum("s").over(of_kind) - F.col("s")})
    compared = F.col("n_peers") > 0
    return (
        peers.groupBy("taster_name")
        .agg(
            F.sum("n").alias("n_tested"),
            F.sum(F.when(compared, F.col("n")).otherwise(0)).alias("n_compared"),
            F.sum(F.when(compared, F.col("s"))).alias("points"),
            F.sum(F.when(compared, F.col("n") * F.col("s_peers") / F.col("n_peers"))).alias("peers"),
        )
        .select(
            "taster_name",
            "n_tested",
            "n_compared",
            F.try_divide("points", "n_compared").alias("points_mean"),
            F.try_divide("peers", "n_compared").alias("peers_mean"),
        )
    )
