"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``:
``review_export_a``, ``review_export_b``, ``radiation_stations``,
``geocode_responses`` and ``country_codes``. Jobs that write tables put
them in a fresh folder under the session's ``spark.checkpoint.dir`` unless an
output folder is given.

Clean reviews, used by several steps of most jobs, are written once per job
as a Parquet table in the shared folder, so the raw exports are scanned and
deduplicated once, each later read takes only the columns it needs, and a
lost executor does not force a recomputation from the raw files. Numbered
tables (regions, stations) and the per-level results of station matching are
checkpointed by the operators that build them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.materialize import materialize, materialize_table
from terroir.operators.stats import count_rows, count_where
from terroir.plans import (
    approx,
    cleaning,
    clustering,
    consolidation,
    enrich,
    export,
    incremental,
    incremental_enrichment,
    province_model,
    radiation_reports,
    ranked_reports,
    recovery,
    refresh,
    regions,
    score_effects,
    stations,
    tasters,
    variety_words as words,
    vintages,
)
from terroir.plans import radiation_threshold as thresholds
from terroir.plans.io import write_and_read, write_sorted, write_table
from terroir.session import ensure_checkpoint_dir, new_output_dir
from terroir.sources import tables, views
from terroir.sources.schemas import REVIEW_COLUMNS
from terroir.streaming import geocode as geocode_stream
from terroir.streaming import reviews as reviews_stream
from terroir.streaming.sources import read_snapshot


class Inputs:
    """Raw tables of one tables folder and the intermediates derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, metric: str = "planar"):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.metric = metric

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @property
    def raw_a(self) -> DataFrame:
        return tables.read_export(self.spark, self.tables_dir, "a")

    @property
    def raw_b(self) -> DataFrame:
        return tables.read_export(self.spark, self.tables_dir, "b")

    @property
    def pooled(self) -> DataFrame:
        return cleaning.pooled_reviews(self.raw_a, self.raw_b)

    @property
    def valid(self) -> DataFrame:
        return cleaning.filter_valid_reviews(self.pooled)

    @property
    def clean_once(self) -> DataFrame:
        """Clean reviews as a lazy plan, for jobs that read them once."""
        return cleaning.dedup_reviews(self.valid)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean reviews written once as a Parquet table, for jobs that read
        them repeatedly; each read takes only the columns it needs."""
        return materialize_table(self.clean_once, "clean_reviews")

    @cached_property
    def dimension(self) -> DataFrame:
        # Repeated reviews add no regions, so the levels are taken before removing them.
        return regions.build_region_dimension(self.valid)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return regions.geocode_lookup(self.raw("geocode_responses"))

    @cached_property
    def coordinates(self) -> DataFrame:
        return regions.geocode_regions(self.dimension, self.gazetteer)

    @cached_property
    def stations(self) -> DataFrame:
        return stations.load_stations(self.raw("radiation_stations"))

    @cached_property
    def region_radiation(self) -> DataFrame:
        return enrich.nearest_station(self.coordinates, self.stations, self.metric)

    @property
    def codes(self) -> DataFrame:
        return tables.read_country_codes(self.spark, self.tables_dir)

    @cached_property
    def report_reviews(self) -> DataFrame:
        """Clean reviews without the long text columns, checkpointed once.

        Reviews are deduplicated on all ten columns first; the reports then
        read only these eight, so long descriptions are neither stored again
        nor read back.
        """
        return materialize(self.clean_once.select(*REPORT_COLUMNS))

    @property
    def enriched(self) -> DataFrame:
        """Enriched reviews (inner) as the reports read them: radiation and
        the review columns the reports use, without the review, region and
        station ids, which no report reads and which each cost a global sort."""
        reviews = self.report_reviews
        by_region = enrich.radiation_by_region(
            reviews, self.gazetteer, stations.station_rows(self.raw("radiation_stations")), self.metric
        )
        return enrich.enrich_by_region(reviews, by_region)

    @property
    def enriched_with_ids(self) -> DataFrame:
        """Enriched reviews (inner) with region ids, without the review id."""
        return enrich.enrich_reviews(self.clean, self.dimension, self.region_radiation)

    @cached_property
    def numbered(self) -> DataFrame:
        return enrich.number_clean_reviews(self.clean_once)


# Review columns the radiation reports read: all but the two long texts.
REPORT_COLUMNS = [c for c in REVIEW_COLUMNS if c not in ("description", "designation")]

STATION_OUTPUT = [
    "station_id", "country_code", "place", "lat", "lon",
    *[f"rad_{m:02d}" for m in range(1, 13)],
    "radiation_avg", "usable", "n_files",
]


# Cleaning -----------------------------------------------------------------

def conform_reviews(spark: SparkSession, tables_dir: str, export: str = "a") -> DataFrame:
    """One export narrowed to the ten review columns with typed score and price."""
    raw = tables.read_export(spark, tables_dir, export)
    return cleaning.conform_reviews(raw, export)


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both conformed exports, every row kept, with its export."""
    return Inputs(spark, tables_dir).pooled


def filter_valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows of both exports that pass validation."""
    return Inputs(spark, tables_dir).valid


def quarantine_invalid_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows failing validation, written to their own table."""
    inp = Inputs(spark, tables_dir)
    bad = cleaning.quarantine_invalid_reviews(inp.raw_a, inp.raw_b)
    return write_and_read(bad, out_dir or new_output_dir(spark, "quarantine"))


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ten-column tuples of both conformed exports, invalid rows included."""
    return cleaning.dedup_reviews(Inputs(spark, tables_dir).pooled)


def merge_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid reviews of both exports, written with the region
    dimension and the raw, valid and distinct row counts."""
    out = out_dir or new_output_dir(spark, "merge")
    inp = Inputs(spark, tables_dir)
    clean = write_and_read(cleaning.dedup_reviews(inp.valid), f"{out}/clean_reviews")
    dim = regions.build_region_dimension(clean)
    write_table(dim, f"{out}/region_dimension")
    pooled = inp.pooled.agg(count_rows().alias("raw"), count_where(cleaning.is_valid()).alias("valid"))
    stages = F.create_map(F.lit("raw"), "raw", F.lit("valid"), "valid")
    counts = pooled.select(F.explode(stages).alias("stage", "n_rows")).unionByName(
        clean.agg(count_rows().alias("n_rows")).select(F.lit("distinct").alias("stage"), "n_rows")
    )
    write_table(counts.coalesce(1), f"{out}/merge_counts")
    return clean


def source_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews found in export a only, b only, or both."""
    return cleaning.source_overlap_counts(Inputs(spark, tables_dir).valid)


def repeated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews delivered more than once, with copies per export."""
    return cleaning.repeated_reviews(Inputs(spark, tables_dir).valid)


def consolidate_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The differing copies of each review merged into one best record, written as a table."""
    merged = consolidation.consolidate_reviews(Inputs(spark, tables_dir).pooled)
    return write_and_read(merged, out_dir or new_output_dir(spark, "consolidated_reviews"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage from the raw exports to enriched reviews."""
    inp = Inputs(spark, tables_dir)
    stages = [
        ("raw_a", inp.raw_a),
        ("raw_b", inp.raw_b),
        ("union", inp.pooled),
        ("valid", inp.valid),
        ("clean", inp.clean),
        ("regions", inp.dimension),
        ("geocoded_regions", inp.coordinates.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())),
        ("stations", inp.stations),
        ("usable_stations", stations.usable_stations(inp.stations)),
        ("matched_regions", inp.region_radiation),
        ("enriched", inp.enriched_with_ids),
    ]
    parts = [
        df.agg(count_rows().alias("n_rows")).select(
            F.lit(i).cast("int").alias("seq"), F.lit(name).alias("stage"), "n_rows"
        )
        for i, (name, df) in enumerate(stages, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Regions and geocoding ----------------------------------------------------

def build_region_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The region dimension of the clean reviews, written as a table."""
    dim = Inputs(spark, tables_dir).dimension
    return write_and_read(dim, out_dir or new_output_dir(spark, "region_dimension"))


def attach_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean review with its region id (null-safe on four levels)."""
    inp = Inputs(spark, tables_dir)
    return regions.attach_region(inp.clean, inp.dimension)


def region_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dash labels shared by several regions and the rows a label join would add."""
    inp = Inputs(spark, tables_dir)
    return regions.region_key_collisions(inp.clean, inp.dimension)


def place_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct geocoder query strings with the regions and reviews each serves."""
    inp = Inputs(spark, tables_dir)
    return regions.place_keys(inp.clean, inp.dimension)


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match coordinates of every stored geocoder response."""
    return regions.extract_response_coordinates(tables.read_responses(spark, tables_dir))


def geocode_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gazetteer built from the response log, written as a table."""
    gaz = regions.geocode_lookup(tables.read_responses(spark, tables_dir))
    return write_and_read(gaz, out_dir or new_output_dir(spark, "gazetteer"))


def geocode_regions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every region with its place key and coordinates, written as a table."""
    coords = Inputs(spark, tables_dir).coordinates
    return write_and_read(coords, out_dir or new_output_dir(spark, "region_coordinates"))


def geocode_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions left without coordinates, why, and their reviews."""
    inp = Inputs(spark, tables_dir)
    return regions.geocode_misses(inp.coordinates, inp.gazetteer, inp.clean, inp.dimension)


# Stations -----------------------------------------------------------------

def load_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The deduplicated station table, written as a table."""
    st = Inputs(spark, tables_dir).stations.select(*STATION_OUTPUT)
    return write_and_read(st, out_dir or new_output_dir(spark, "stations"))


def station_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inconsistencies in the station deliveries, written next to the stations."""
    out = out_dir or new_output_dir(spark, "stations")
    st = Inputs(spark, tables_dir).stations
    write_table(st.select(*STATION_OUTPUT), f"{out}/stations")
    return write_and_read(stations.station_quality(st), f"{out}/station_issues")


def station_annual_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean radiation of every delivered station row."""
    return stations.station_annual_mean(tables.read_stations(spark, tables_dir))


def country_station_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean annual radiation of each country's usable stations."""
    return stations.country_station_mean(Inputs(spark, tables_dir).stations)


def station_monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in long form: one row per station and month."""
    return stations.station_monthly_long(Inputs(spark, tables_dir).stations)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review countries with their code, usable stations and review share."""
    inp = Inputs(spark, tables_dir)
    return stations.station_coverage(inp.clean_once, inp.codes, inp.stations)


# Matching and enrichment --------------------------------------------------

def nearest_station(
    spark: SparkSession, tables_dir: str, metric: str = "planar", out_dir: str | None = None
) -> DataFrame:
    """Each geocoded region's nearest usable station, written as a table."""
    rr = Inputs(spark, tables_dir, metric).region_radiation
    return write_and_read(rr, out_dir or new_output_dir(spark, "region_radiation"))


def nearest_station_haversine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geocoded region's nearest usable station by great-circle distance in km."""
    return nearest_station(spark, tables_dir, metric="haversine")


def number_clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews with a dense id in the total order of their columns."""
    return Inputs(spark, tables_dir).numbered


def enrich_reviews(
    spark: SparkSession, tables_dir: str, how: str = "inner", out_dir: str | None = None
) -> DataFrame:
    """Clean reviews with id, region id and radiation; written sorted by id,
    with review counts before and after."""
    out = out_dir or new_output_dir(spark, "enriched")
    inp = Inputs(spark, tables_dir)
    # Number the written clean table rather than deduplicating the exports again.
    numbered = enrich.number_clean_reviews(inp.clean)
    enriched = enrich.enrich_reviews(numbered, inp.dimension, inp.region_radiation, how)
    result = write_sorted(enriched, f"{out}/enriched_reviews", ["id"])
    counts = (
        inp.clean.agg(count_rows().alias("n_rows")).select(F.lit("before").alias("stage"), "n_rows")
        .unionByName(result.agg(count_rows().alias("n_rows")).select(F.lit("after").alias("stage"), "n_rows"))
    )
    write_table(counts.coalesce(1), f"{out}/enrich_counts")
    return result


def enrichment_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, clean reviews lost by enrichment and why."""
    inp = Inputs(spark, tables_dir)
    return enrich.enrichment_loss(inp.clean, inp.dimension, inp.coordinates, inp.region_radiation)


def region_radiation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of station matching per region."""
    inp = Inputs(spark, tables_dir)
    return enrich.region_radiation_profile(
        inp.region_radiation, inp.dimension, inp.stations, inp.codes, inp.clean
    )


# Ranked reports -----------------------------------------------------------

def best_varieties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Varieties with more than 20 reviews ranked by mean score."""
    return ranked_reports.best_varieties(Inputs(spark, tables_dir).clean_once)


def country_variety_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by the number of varieties they cover."""
    return ranked_reports.country_variety_diversity(Inputs(spark, tables_dir).clean_once)


def best_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by mean score, ranks kept after the threshold."""
    return ranked_reports.best_countries(Inputs(spark, tables_dir).clean_once)


def best_varieties_in_top_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Best (country, variety) pairs within the top countries."""
    clean = Inputs(spark, tables_dir).clean
    return ranked_reports.best_varieties_in_top_countries(clean, ranked_reports.best_countries(clean), n)


def most_tested_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(country, variety) pairs ranked by number of reviews."""
    return ranked_reports.most_tested_pairs(Inputs(spark, tables_dir).clean_once)


def best_countries_for_top_varieties(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Best (country, variety) pairs among the top varieties."""
    clean = Inputs(spark, tables_dir).clean
    return ranked_reports.best_countries_for_top_varieties(clean, ranked_reports.best_varieties(clean), n)


def country_ranking_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country ranked by mean score."""
    return ranked_reports.country_ranking_all(Inputs(spark, tables_dir).clean_once)


def country_variety_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (country, variety) pair with its unrounded mean score."""
    return ranked_reports.country_variety_profile(Inputs(spark, tables_dir).clean_once)


def best_country_for_variety(spark: SparkSession, tables_dir: str, variety: str = "Pinot Noir") -> DataFrame:
    """Countries ranked by mean score for one variety."""
    return ranked_reports.best_country_for_variety(Inputs(spark, tables_dir).clean_once, variety)


def province_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and price profile per country and province."""
    return ranked_reports.province_price_profile(Inputs(spark, tables_dir).clean_once)


def reviews_in_top_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Clean reviews of the countries with the most reviews."""
    return ranked_reports.reviews_in_top_countries(Inputs(spark, tables_dir).clean, n)


def most_expensive_reviews(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The highest-priced clean reviews."""
    return ranked_reports.most_expensive_reviews(Inputs(spark, tables_dir).numbered, n)


def price_extreme_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews at the global minimum or maximum price."""
    return ranked_reports.price_extreme_reviews(Inputs(spark, tables_dir).numbered)


# Radiation reports --------------------------------------------------------

def price_by_points(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Price distribution and mean radiation per score."""
    return radiation_reports.price_by_points(Inputs(spark, tables_dir).enriched, limit)


def radiation_by_points(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Radiation distribution per score."""
    return radiation_reports.radiation_by_points(Inputs(spark, tables_dir).enriched, limit)


def variety_radiation_profile(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Radiation, score and price profile per variety."""
    return radiation_reports.variety_radiation_profile(Inputs(spark, tables_dir).enriched, limit)


def winery_region_profile(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Radiation, score and price profile per region, variety and winery."""
    return radiation_reports.winery_region_profile(Inputs(spark, tables_dir).enriched, limit)


def lowest_score_groups(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Priced reviews at the lowest score, per region and variety."""
    return radiation_reports.lowest_score_groups(Inputs(spark, tables_dir).enriched, limit)


def highest_score_reviews(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Priced reviews at the highest score, cheapest first."""
    return radiation_reports.highest_score_reviews(Inputs(spark, tables_dir).enriched, limit)


def country_radiation(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Review-weighted mean radiation per country."""
    return radiation_reports.country_radiation(Inputs(spark, tables_dir).enriched, limit)


def score_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of score with radiation and with price."""
    return radiation_reports.score_correlations(Inputs(spark, tables_dir).enriched)


def score_correlations_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country correlation of score with radiation and with price."""
    return radiation_reports.score_correlations_by_country(Inputs(spark, tables_dir).enriched)


def country_radiation_vs_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-weighted radiation per country against its own stations' mean."""
    inp = Inputs(spark, tables_dir)
    return radiation_reports.country_radiation_vs_stations(
        inp.enriched, inp.codes, stations.country_station_mean(stations.station_rows(inp.raw("radiation_stations")))
    )



# Clustering and approximate aggregates ------------------------------------

def kmeans_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Two score clusters of the clean reviews; the model is saved."""
    clean = Inputs(spark, tables_dir).clean_once
    return clustering.kmeans_scores(clean, model_path or new_output_dir(spark, "score_clusters"))


def kmeans_score_price_radiation(
    spark: SparkSession, tables_dir: str, k: int = 4, model_path: str | None = None
) -> DataFrame:
    """Clusters of enriched reviews by score, price and radiation."""
    enriched = Inputs(spark, tables_dir).enriched
    return clustering.kmeans_score_price_radiation(
        enriched, k=k, model_path=model_path or new_output_dir(spark, "wine_clusters")
    )


def predict_region(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The country and province that each clean review seems to come from, learned from four fifths of them.

    The model, the predictions and the share of held-out reviews predicted
    right are written.
    """
    out = out_dir or new_output_dir(spark, "province_model")
    reviews = materialize_table(province_model.hold_out(Inputs(spark, tables_dir).numbered), "numbered_reviews")
    model = write_and_read(province_model.fit_provinces(reviews.where("not held_out")), f"{out}/model")
    predicted = province_model.predict_provinces(reviews, model)
    found = write_and_read(
        predicted.select("id", "country", "province", "predicted_country", "predicted_province", "held_out"), f"{out}/predictions"
    )
    write_table(province_model.share_right(found), f"{out}/share_right")
    return found


def approx_varieties_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct varieties per country."""
    return approx.approx_varieties_per_country(Inputs(spark, tables_dir).clean_once)


def approx_price_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price quartiles per country."""
    return approx.approx_price_quantiles_by_country(Inputs(spark, tables_dir).clean_once)


def approx_distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct valid reviews, without deduplicating."""
    return approx.approx_distinct_reviews(Inputs(spark, tables_dir).valid)


# Export, incremental and streaming ----------------------------------------

def export_reviews_csv(
    spark: SparkSession, tables_dir: str, path: str | None = None, single_file: bool = False
) -> DataFrame:
    """Clean reviews written as headed CSV and read back."""
    clean = Inputs(spark, tables_dir).clean_once
    return export.export_reviews_csv(clean, path or new_output_dir(spark, "reviews_csv"), single_file)


def incremental_review_upsert(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_days: int | None = None
) -> DataFrame:
    """Fold pending arrival days into the persisted clean review table."""
    inp = Inputs(spark, tables_dir)
    return incremental.upsert_reviews(
        spark, inp.raw_a, inp.raw_b, state_dir or new_output_dir(spark, "review_upsert"), max_days
    )


def incremental_region_dimension(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_days: int | None = None
) -> DataFrame:
    """Extend the persisted region dimension with regions of pending days."""
    inp = Inputs(spark, tables_dir)
    return incremental.extend_region_dimension(
        spark, inp.raw_a, inp.raw_b, state_dir or new_output_dir(spark, "region_dimension_log"), max_days
    )


def incremental_refresh(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_days: int | None = None
) -> DataFrame:
    """Bring the persisted enriched reviews up to date with pending days of
    reviews and geocoder responses."""
    inp = Inputs(spark, tables_dir)
    return incremental_enrichment.refresh_enriched(
        spark,
        inp.raw_a,
        inp.raw_b,
        inp.raw("geocode_responses"),
        stations.station_rows(inp.raw("radiation_stations")),
        state_dir or new_output_dir(spark, "enriched_log"),
        max_days,
    )


def review_region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which each region's reviews arrived, and the new ones among them."""
    inp = Inputs(spark, tables_dir)
    rows = [cleaning.conform_reviews(raw, e, keep=("received_at",)) for e, raw in (("a", inp.raw_a), ("b", inp.raw_b))]
    valid = cleaning.filter_valid_reviews(rows[0].unionByName(rows[1]))
    return regions.region_history(valid, incremental_region_dimension(spark, tables_dir))


def stream_merge_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream both exports into distinct valid reviews with first arrival;
    the compacted table is written next to the stream's changelog."""
    out = out_dir or new_output_dir(spark, "stream_merge")
    reviews_stream.start_merge(spark, tables_dir, out).awaitTermination()
    return write_and_read(reviews_stream.read_merged(spark, out), f"{out}/table")


def _stream_enrich(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    reviews_stream.start_enrich(spark, tables_dir, inp.dimension, inp.region_radiation, out).awaitTermination()
    return reviews_stream.read_enriched(spark, out)


def stream_enrich_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream clean reviews through region and radiation lookups."""
    return _stream_enrich(spark, tables_dir, out_dir or new_output_dir(spark, "stream_enrich"))


def stream_arrivals_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw and valid rows per export and arrival day, kept current by stream."""
    out = out_dir or new_output_dir(spark, "stream_arrivals")
    reviews_stream.start_arrivals(spark, tables_dir, out).awaitTermination()
    return read_snapshot(spark, f"{out}/table")


def stream_country_radiation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-country mean radiation kept current from the enriched review stream."""
    out = out_dir or new_output_dir(spark, "stream_country_radiation")
    _stream_enrich(spark, tables_dir, f"{out}/enriched")
    source = reviews_stream.enriched_stream_source(spark, f"{out}/enriched")
    reviews_stream.start_country_radiation(spark, source, f"{out}/by_country").awaitTermination()
    return read_snapshot(spark, f"{out}/by_country/table")


def stream_geocode_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gazetteer maintained by upserting streamed geocoder responses;
    the compacted table is written next to the stream's changelog."""
    out = out_dir or new_output_dir(spark, "stream_gazetteer")
    geocode_stream.start_gazetteer(spark, tables_dir, out).awaitTermination()
    return write_and_read(geocode_stream.read_gazetteer(spark, out), f"{out}/table")


# Whole runs ---------------------------------------------------------------

def full_refresh(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Rebuild every table from the raw tables; return the enriched reviews."""
    return refresh.full_refresh(spark, tables_dir, out_root or new_output_dir(spark, "refresh"), run_id)


def ranked_report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six ranked reports; one summary row per report."""
    clean = Inputs(spark, tables_dir).clean
    return refresh.ranked_report_suite(clean, out_dir or new_output_dir(spark, "ranked_reports"))


def radiation_report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven radiation and price reports; one summary row per report."""
    enriched = materialize_table(Inputs(spark, tables_dir).enriched, "enriched_reviews")
    return refresh.radiation_report_suite(enriched, out_dir or new_output_dir(spark, "radiation_reports"))


# Further reports ----------------------------------------------------------

def _valid_rows_of_a(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Valid conformed rows of export a with further columns that only it has."""
    raw = tables.read_export(spark, tables_dir, "a")
    return cleaning.filter_valid_reviews(cleaning.conform_reviews(raw, "a", keep=keep))


def taster_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taster's mean score beside what others gave to the same kinds of wine."""
    return tasters.taster_severity(_valid_rows_of_a(spark, tables_dir, "taster_name"))


def vintage_chart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score and price per province and vintage; the reviews are written with their vintages."""
    out = out_dir or new_output_dir(spark, "vintages")
    dated = vintages.reviews_with_vintage(_valid_rows_of_a(spark, tables_dir, "title", "received_at"))
    return vintages.vintage_chart(write_and_read(dated, f"{out}/reviews_with_vintage"))


def radiation_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The radiation beyond which scores change course, by two lines that meet there."""
    return thresholds.radiation_threshold(Inputs(spark, tables_dir).enriched)


def adjusted_score_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What radiation and price each do to the score among wines of one
    country and variety, with the other held equal."""
    return score_effects.adjusted_score_effects(Inputs(spark, tables_dir).enriched)


def recover_lost_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiation for the reviews that enrichment loses, borrowed from the
    smallest area around them that has any."""
    inp = Inputs(spark, tables_dir)
    numbered = enrich.number_clean_reviews(inp.clean)
    return recovery.recover_lost_reviews(numbered, inp.clean, inp.dimension, inp.region_radiation)


def variety_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that describe each grape variety more than other wines, and how
    reviews with them score."""
    return words.variety_words(Inputs(spark, tables_dir).clean)


def radiation_band_profile(spark: SparkSession, tables_dir: str, width: float = 1.0) -> DataFrame:
    """Score and price of enriched reviews per band of annual mean radiation."""
    return radiation_reports.radiation_band_profile(Inputs(spark, tables_dir).enriched, width)


def station_match_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions matched to a different station by great-circle than by planar distance."""
    inp = Inputs(spark, tables_dir)
    return enrich.station_match_changes(inp.coordinates, materialize(inp.stations))


def sql_views(spark: SparkSession, tables_dir: str, statement: str | None = None) -> DataFrame:
    """Run Spark SQL over the raw tables and the derived ``clean_reviews``,
    ``region_dimension`` and ``enriched_reviews`` views. By default the
    statement counts the rows of each view."""
    inp = Inputs(spark, tables_dir)
    derived = {
        "clean_reviews": inp.clean,
        "region_dimension": inp.dimension,
        "enriched_reviews": inp.enriched_with_ids,
    }
    names = views.register_views(spark, tables_dir, derived)
    if statement is None:
        statement = " UNION ALL ".join(f"SELECT '{n}' AS view, COUNT(*) AS n_rows FROM {n}" for n in names)
    return spark.sql(statement)
