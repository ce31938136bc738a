"""Rebuilding every table from the raw exports, and the report suites.

A full refresh runs six stages in order, each reading the previous stages'
written outputs rather than recomputing them:

1. ``clean_reviews``: distinct valid reviews of both exports.
2. ``region_dimension``: numbered regions of the clean reviews.
3. ``region_coordinates``: regions with coordinates from the response log.
4. ``stations``: the deduplicated station table.
5. ``region_radiation``: each geocoded region's nearest usable station.
6. ``enriched_reviews``: clean reviews with review id, region id and
   radiation, written sorted by id.

Each stage writes to ``<out_root>/<stage>/run=<run_id>``, so no output
overwrites another stage's input and earlier runs stay intact. When a stage
has finished, a row is appended to ``<out_root>/_completed``. Restarting a run
with the same ``run_id`` skips the stages it already completed, so a run
stopped part-way and started again gives the rows of an uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.operators.stats import count_rows
from terroir.plans import cleaning, enrich, radiation_reports, ranked_reports, regions, stations
from terroir.sources import tables

STAGES = [
    "clean_reviews",
    "region_dimension",
    "region_coordinates",
    "stations",
    "region_radiation",
    "enriched_reviews",
]

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def _completed(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{out_root}/_completed")
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def stage_path(out_root: str, stage: str, run_id: str) -> str:
    return f"{out_root}/{stage}/run={run_id}"


def latest_output(spark: SparkSession, out_root: str, stage: str) -> DataFrame:
    """The output of ``stage`` from the most recently completed run."""
    row = (
        _completed(spark, out_root)
        .filter(F.col("stage") == stage)
        .orderBy(F.col("finished_at").desc())
        .limit(1)
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"no completed {stage} under {out_root}")
    return spark.read.parquet(stage_path(out_root, stage, row["run_id"]))


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    run_id: str | None = None,
    metric: str = "planar",
) -> DataFrame:
    """Rebuild all tables from ``tables_dir`` under ``out_root``; return the
    enriched reviews (inner join, id order)."""
    run_id = run_id or uuid.uuid4().hex[:12]
    done = {
        r["stage"]
        for r in _completed(spark, out_root).filter(F.col("run_id") == run_id).select("stage").collect()
    }

    def read(stage: str) -> DataFrame:
        return spark.read.parquet(stage_path(out_root, stage, run_id))

    def build_clean() -> DataFrame:
        raw_a = tables.read_export(spark, tables_dir, "a")
        raw_b = tables.read_export(spark, tables_dir, "b")
        return cleaning.clean_reviews(raw_a, raw_b)

    def build_coordinates() -> DataFrame:
        gaz = regions.geocode_lookup(tables.read_responses(spark, tables_dir))
        return regions.geocode_regions(read("region_dimension"), gaz)

    def build_enriched() -> DataFrame:
        numbered = enrich.number_clean_reviews(read("clean_reviews"))
        out = enrich.enrich_reviews(numbered, read("region_dimension"), read("region_radiation"))
        return out.orderBy("id")

    builders: dict[str, Callable[[], DataFrame]] = {
        "clean_reviews": build_clean,
        "region_dimension": lambda: regions.build_region_dimension(read("clean_reviews")),
        "region_coordinates": build_coordinates,
        "stations": lambda: stations.load_stations(tables.read_stations(spark, tables_dir)),
        "region_radiation": lambda: enrich.nearest_station(read("region_coordinates"), read("stations"), metric),
        "enriched_reviews": build_enriched,
    }
    for stage in STAGES:
        if stage in done:
            continue
        builders[stage]().write.mode("overwrite").parquet(stage_path(out_root, stage, run_id))
        entry = spark.createDataFrame([(run_id, stage)], "run_id string, stage string").withColumn(
            "finished_at", F.current_timestamp()
        )
        entry.write.mode("append").parquet(f"{out_root}/_completed")
    return read("enriched_reviews")


RANKED_REPORTS = [
    "best_varieties",
    "country_variety_diversity",
    "best_countries",
    "best_varieties_in_top_countries",
    "most_tested_pairs",
    "best_countries_for_top_varieties",
]

RADIATION_REPORTS = [
    "price_by_points",
    "radiation_by_points",
    "variety_radiation_profile",
    "winery_region_profile",
    "lowest_score_groups",
    "highest_score_reviews",
    "country_radiation",
]


def _summary(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(count_rows().alias("n_rows")).select(
            F.lit(i).cast("int").alias("seq"), F.lit(name).alias("report"), "n_rows",
            F.lit(f"{out_dir}/{name}").alias("path"),
        )
        for i, name in enumerate(names, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_report_suite(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the six ranked reports in dependency order (best_countries
    before best_varieties_in_top_countries, best_varieties before
    best_countries_for_top_varieties); return one summary row per report."""
    spark = clean.sparkSession

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    varieties = save("best_varieties", ranked_reports.best_varieties(clean))
    save("country_variety_diversity", ranked_reports.country_variety_diversity(clean))
    countries = save("best_countries", ranked_reports.best_countries(clean))
    save("best_varieties_in_top_countries", ranked_reports.best_varieties_in_top_countries(clean, countries))
    save("most_tested_pairs", ranked_reports.most_tested_pairs(clean))
    save("best_countries_for_top_varieties", ranked_reports.best_countries_for_top_varieties(clean, varieties))
    return _summary(spark, out_dir, RANKED_REPORTS)


def radiation_report_suite(enriched: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven radiation and price reports; return one summary row
    per report."""
    spark = enriched.sparkSession
    for name in RADIATION_REPORTS:
        getattr(radiation_reports, name)(enriched).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return _summary(spark, out_dir, RADIATION_REPORTS)
