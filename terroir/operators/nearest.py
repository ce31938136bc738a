"""Exact nearest-neighbour matching of points to sites by descent through a grid.

Every point gets the site at the least distance, with no distance cap; exact
ties go to the lower site id. No all-pairs product is formed. Square cells of
edge ``top / 4**k`` form the levels ``k`` of a tree over the sites, and only
cells with sites in them exist:

1. Each point starts at the few cells of level 0, which hold all sites.
2. From level to level its cells are replaced by their children. The box
   around a cell's sites gives the least and greatest distance a site in it can
   have. Cells that begin beyond the greatest distance of another are dropped,
   as that one holds a nearer site.
3. The last level is the first whose cells hold at most ``CELL_SITES`` sites.
   The point meets only the sites of the cells it has left there.

The levels follow the densest place, so a crowd of sites is split as finely as
it needs while lone sites stay alone in their cells all the way down.

Before any shuffle, sites are reduced to one per coordinate pair (the lowest
id, the only one that can win a tie there) and points to their distinct
coordinate pairs, so a pile of copies at one place costs one search. Cells are
written once; where their table is small, Spark broadcasts it and the points
are shuffled once for all levels.

``metric="planar"`` uses the Euclidean distance in degrees of (lat, lon), with
no wrap at +-180. ``metric="haversine"`` matches on 3-D unit vectors, where
chord length orders points exactly as great-circle distance does, and
reports the great-circle distance in km on a sphere of radius 6371 km.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize, materialize_table
from terroir.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0

# The last level's cells hold at most this many sites, unless they lie closer than its edge.
CELL_SITES = 16
MAX_LEVELS = 18

# Room for rounding when distances to boxes are compared.
RELATIVE_SLACK, ABSOLUTE_SLACK = 1e-9, 1e-12


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees, with no wrap at +-180 degrees.

    Squares are plain products, which IEEE arithmetic rounds the same way in
    every engine, so equal inputs give bit-identical distances and ties.
    """
    dlat, dlon = lat1 - lat2, lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def _finite(c: str) -> Column:
    return F.abs(c) < F.lit(float("inf"))  # NaN compares as the largest number


def _cells(coords: list[str], edge: Column | float) -> list[Column]:
    """Cell of each coordinate; edges are powers of two, so the division is exact."""
    return [F.floor(F.col(c) / edge).alias(f"_c{i}") for i, c in enumerate(coords)]


def _cell_tree(sites: DataFrame, coords: list[str], top: float) -> tuple[DataFrame, int]:
    """Every occupied cell of every level with the box around its sites, and
    the level to stop at."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVELS))).alias("_level")
    boxes = [f(c).alias(f"_{name}{i}") for i, c in enumerate(coords) for name, f in (("lo", F.min), ("hi", F.max))]
    cells = (
        sites.select(*coords, levels)
        .select("_level", *coords, *_cells(coords, F.lit(top) / F.pow(F.lit(4.0), F.col("_level"))))
        .groupBy("_level", *[f"_c{i}" for i in range(len(coords))])
        .agg(F.count(F.lit(1)).alias("_n"), *boxes)
    )
    tree = materialize_table(cells, "site_cells")
    crowded = tree.where(F.col("_n") > CELL_SITES).agg(F.max("_level")).first()[0]
    return tree, min(MAX_LEVELS, 0 if crowded is None else crowded + 1)


def _descend(points: DataFrame, tree: DataFrame, last: int, dims: int) -> DataFrame:
    """Each point with the cells of level ``last`` that may hold its nearest site."""
    place = ["_plat", "_plon", *[f"_p{i}" for i in range(dims)]]
    parents = [f"_u{i}" for i in range(dims)]
    cells = [f"_c{i}" for i in range(dims)]
    # Level 0 has one cell on either side of zero in each dimension.
    corners = F.array(*[F.array(*map(F.lit, c)) for c in itertools.product((-1, 0), repeat=dims)])
    found = points.select(*place, F.explode(corners).alias("_at")).select(
        *place, *[F.col("_at")[i].cast("bigint").alias(u) for i, u in enumerate(parents)]
    )
    zero = F.lit(0.0)
    for level in range(last + 1):
        up = 4 if level else 1
        nodes = tree.where(F.col("_level") == level).select(
            *[F.floor(F.col(c) / up).alias(u) for c, u in zip(cells, parents)],
            *cells,
            *[f"_{name}{i}" for i in range(dims) for name in ("lo", "hi")],
        )
        least, most = F.lit(0.0), F.lit(0.0)
        for i in range(dims):
            below, above = F.col(f"_lo{i}") - F.col(f"_p{i}"), F.col(f"_p{i}") - F.col(f"_hi{i}")
            gap, reach = F.greatest(below, above, zero), F.greatest(F.abs(below), F.abs(above))
            least, most = least + gap * gap, most + reach * reach
        met = found.join(nodes, parents).select(*place, *cells, F.sqrt(least).alias("_least"), F.sqrt(most).alias("_most"))
        bound = F.min("_most").over(Window.partitionBy("_plat", "_plon"))
        found = (
            met.withColumn("_bound", bound * (1 + RELATIVE_SLACK) + ABSOLUTE_SLACK)
            .where(F.col("_least") <= F.col("_bound"))
            .select(*place, *[F.col(c).alias(u) for c, u in zip(cells, parents)])
        )
    return found.select(*place, *[F.col(u).alias(c) for c, u in zip(cells, parents)])


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_id: str = "point_id",
    site_id: str = "site_id",
    metric: str = "planar",
) -> DataFrame:
    """For each row of ``points`` (``point_id, lat, lon``) the nearest row of
    ``sites`` (``site_id, lat, lon``): ``point_id, site_id, distance``.

    Rows with a null or infinite coordinate, or NaN, are left out on either side. With no sites
    the result is empty.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    if metric not in ("planar", "haversine"):
        raise ValueError(f"metric must be 'planar' or 'haversine', not {metric!r}")
    dims = 2 if metric == "planar" else 3

    def coords(lat: Column, lon: Column) -> list[Column]:
        return [lat, lon] if metric == "planar" else _unit_vector(lat, lon)

    # Sites at the same coordinates tie on every distance, so only the lowest
    # id among them can win: one row per coordinate pair, reduced map-side.
    site_rows = (
        sites.select(
            F.col(site_id).alias("_sid"),
            F.col("lat").alias("_slat"),
            F.col("lon").alias("_slon"),
        )
        .filter(_finite("_slat") & _finite("_slon"))
        .groupBy("_slat", "_slon")
        .agg(F.min("_sid").alias("_sid"))
    )
    site_coords, point_coords = [f"_s{i}" for i in range(dims)], [f"_p{i}" for i in range(dims)]
    site_rows = materialize(
        site_rows.select("*", *[c.alias(n) for n, c in zip(site_coords, coords(F.col("_slat"), F.col("_slon")))])
    )
    extent = site_rows.agg(F.max(F.greatest(*[F.abs(c) for c in site_coords]))).first()[0]
    if extent is None:
        return spark.createDataFrame(
            [], f"{point_id} {points.schema[point_id].dataType.simpleString()}, "
            f"{site_id} {sites.schema[site_id].dataType.simpleString()}, distance double"
        )

    # Points are matched once per distinct coordinate pair and the matches
    # joined back, so many points at one place cost one search.
    located = (
        points.select(
            F.col(point_id).alias("_id"),
            F.col("lat").alias("_plat"),
            F.col("lon").alias("_plon"),
        )
        .filter(_finite("_plat") & _finite("_plon"))
    )
    places = located.select("_plat", "_plon").distinct()
    places = places.select("*", *[c.alias(n) for n, c in zip(point_coords, coords(F.col("_plat"), F.col("_plon")))])
    # A power of two above every coordinate of a site.
    top = 2.0 ** math.frexp(extent or 1.0)[1]
    tree, last = _cell_tree(site_rows, site_coords, top)
    left = _descend(places, tree, last, dims)

    if metric == "planar":
        distance = planar_distance(F.col("_plat"), F.col("_plon"), F.col("_slat"), F.col("_slon"))
    else:
        distance = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_slat"), F.col("_slon"))
    site_cells = site_rows.select("*", *_cells(site_coords, top / 4.0**last))
    matched = (
        left.join(site_cells, [f"_c{i}" for i in range(dims)])
        .groupBy("_plat", "_plon")
        .agg(F.min(F.struct(distance.alias("d"), F.col("_sid").alias("s"))).alias("_best"))
        .select("_plat", "_plon", F.col("_best.s").alias(site_id), F.col("_best.d").alias("distance"))
    )
    return located.join(materialize(matched), ["_plat", "_plon"]).select(
        F.col("_id").alias(point_id), site_id, "distance"
    )
