"""DuckDB SQL that states what each job returns, for testing the Spark jobs.

Each constant is one self-contained statement over the raw tables registered
as views under their names (``review_export_a``, ``review_export_b``,
``radiation_stations``, ``geocode_responses``, ``country_codes``). The SQL is
written for clarity, not speed: station matching, for instance, is a
brute-force scan over all stations.

Rounded columns go through the value's shortest decimal text, as Spark's
cast from double to decimal does (``CAST(CAST(x AS VARCHAR) AS DECIMAL)``).
"""

from __future__ import annotations

from terroir.functions.columns import PLACE_FOLD_FROM, PLACE_FOLD_TO

REVIEW_COLS = "country, description, designation, points, price, province, region_1, region_2, variety, winery"
LEVELS = "country, province, region_1, region_2"
MONTH_COLS = ", ".join(f"rad_{m:02d}" for m in range(1, 13))


def _mean_radiation(col: str = "radiation_avg") -> str:
    total = f"CAST(ROUND({col} * 12.0, 2) AS DECIMAL(18,2))"
    return f"(CAST(SUM({total}) AS DOUBLE) / (12.0 * COUNT({total})))"


def _r(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10,2))"


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


def _same(a: str, b: str, cols: str) -> str:
    return " AND ".join(f"{a}.{c.strip()} IS NOT DISTINCT FROM {b}.{c.strip()}" for c in cols.split(","))


_CONFORM = """
    SELECT '{e}' AS export, row_no, country, description, designation,
           TRY_CAST(TRUNC(TRY_CAST(points AS DOUBLE)) AS INTEGER) AS points,
           TRY_CAST(price AS DOUBLE) AS price,
           province, region_1, region_2, variety, winery, received_at,
           points AS points_text, price AS price_text
    FROM review_export_{e}"""

_PLACE = (
    "translate(CASE WHEN country IS NULL THEN '' "
    "ELSE concat_ws(',', coalesce(region_2, region_1, province), country) END, "
    f"'{PLACE_FOLD_FROM}', '{PLACE_FOLD_TO.replace(chr(39), chr(39) * 2)}')"
)

_LON_RE = r"""'search_results[\s\S]*?"lon": "([^"]*)"'"""
_LAT_RE = r"""'search_results[\s\S]*?"lat": "([^"]*)"'"""
_HAS_LON = r"""regexp_matches({b}, 'search_results[\s\S]*?"lon": "')"""


def _lat(b: str) -> str:
    return (
        f"CASE WHEN {_HAS_LON.format(b=b)} "
        f"THEN TRY_CAST(regexp_extract({b}, {_LAT_RE}, 1) AS DOUBLE) END"
    )


def _lon(b: str) -> str:
    return (
        f"CASE WHEN {_HAS_LON.format(b=b)} "
        f"THEN TRY_CAST(regexp_extract({b}, {_LON_RE}, 1) AS DOUBLE) END"
    )


_VALID = "country IS NOT NULL AND length(country) < 30 AND points IS NOT NULL AND points > 0"

# Shared building blocks, each a named common table expression.
CTES = {
    "conformed": f"conformed AS ({_CONFORM.format(e='a')}\n    UNION ALL{_CONFORM.format(e='b')})",
    "valid": f"valid AS (SELECT * FROM conformed WHERE {_VALID})",
    "clean": f"clean AS (SELECT DISTINCT {REVIEW_COLS} FROM valid)",
    "dim": f"""dim AS (
    SELECT ROW_NUMBER() OVER (ORDER BY {_asc(LEVELS)}) AS id_region, {LEVELS},
           concat_ws('-', {LEVELS}) AS region_label
    FROM (SELECT DISTINCT {LEVELS} FROM clean))""",
    "gazetteer": f"""gazetteer AS (
    SELECT g.place, g.n_requests, g.n_failed, r.requested_at AS last_success_at,
           {_lat('r.body')} AS lat, {_lon('r.body')} AS lon
    FROM (SELECT place, COUNT(*) AS n_requests,
                 COUNT(*) FILTER (WHERE http_status <> 200) AS n_failed
          FROM geocode_responses GROUP BY place) g
    LEFT JOIN (SELECT place, requested_at, body,
                      ROW_NUMBER() OVER (PARTITION BY place
                                         ORDER BY requested_at DESC, body ASC NULLS LAST) AS rn
               FROM geocode_responses WHERE http_status = 200) r
      ON r.place = g.place AND r.rn = 1)""",
    "coords": f"""coords AS (
    SELECT p.id_region, p.place, g.lat, g.lon
    FROM (SELECT id_region, {_PLACE} AS place FROM dim) p
    LEFT JOIN gazetteer g ON g.place = p.place)""",
    "stations": f"""stations AS (
    SELECT ROW_NUMBER() OVER (ORDER BY {_asc('country_code, place, lat, lon, ' + MONTH_COLS)}) AS station_id,
           country_code, place, lat, lon, {MONTH_COLS},
           CAST({' + '.join(f'rad_{m:02d}' for m in range(1, 13))} AS DOUBLE) / 12 AS radiation_avg,
           {' AND '.join(f'(rad_{m:02d} IS NOT NULL AND rad_{m:02d} BETWEEN 0 AND 45)' for m in range(1, 13))} AS usable,
           n_files, n_raw
    FROM (SELECT country_code, place, lat, lon, {MONTH_COLS},
                 COUNT(DISTINCT source_file) AS n_files, COUNT(*) AS n_raw
          FROM radiation_stations GROUP BY ALL))""",
    "nearest": """nearest AS (
    SELECT id_region, station_id, distance, radiation_avg FROM (
        SELECT c.id_region, s.station_id, s.radiation_avg,
               sqrt((c.lat - s.lat) * (c.lat - s.lat) + (c.lon - s.lon) * (c.lon - s.lon)) AS distance,
               ROW_NUMBER() OVER (PARTITION BY c.id_region
                                  ORDER BY sqrt((c.lat - s.lat) * (c.lat - s.lat) + (c.lon - s.lon) * (c.lon - s.lon)), s.station_id) AS rn
        FROM coords c JOIN stations s ON s.usable
        WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL)
    WHERE rn = 1)""",
    "attached": f"""attached AS (
    SELECT c.*, d.id_region FROM clean c JOIN dim d ON {_same('c', 'd', LEVELS)})""",
    "enriched": f"""enriched AS (
    SELECT a.id_region, n.radiation_avg, {', '.join('a.' + c.strip() for c in REVIEW_COLS.split(','))}
    FROM attached a JOIN nearest n ON n.id_region = a.id_region)""",
    "numbered": f"""numbered AS (
    SELECT ROW_NUMBER() OVER (ORDER BY {_asc(REVIEW_COLS)}) AS id, * FROM clean)""",
    "per_region": f"""per_region AS (
    SELECT d.id_region, COUNT(c.country) AS n_reviews
    FROM dim d JOIN clean c ON {_same('c', 'd', LEVELS)} GROUP BY d.id_region)""",
    "station_means": f"""station_means AS (
    SELECT country_code, COUNT(*) AS n_stations, {_mean_radiation()} AS radiation_mean,
           MIN(radiation_avg) AS radiation_min, MAX(radiation_avg) AS radiation_max
    FROM stations WHERE usable GROUP BY country_code)""",
}

_NEEDS = {
    "conformed": [],
    "valid": ["conformed"],
    "clean": ["valid"],
    "dim": ["clean"],
    "gazetteer": [],
    "coords": ["dim", "gazetteer"],
    "stations": [],
    "nearest": ["coords", "stations"],
    "attached": ["clean", "dim"],
    "enriched": ["attached", "nearest"],
    "numbered": ["clean"],
    "per_region": ["dim"],
    "station_means": ["stations"],
}


def with_ctes(*names: str) -> str:
    """A ``WITH`` clause holding the named blocks and all they depend on."""
    order: list[str] = []

    def add(n: str) -> None:
        for dep in _NEEDS[n]:
            add(dep)
        if n not in order:
            order.append(n)

    for n in names:
        add(n)
    return "WITH " + ",\n".join(CTES[n] for n in order) + "\n"


def _score_price_stats() -> str:
    return (
        f"{_r('AVG(points)')} AS points_mean, {_r('STDDEV_SAMP(points)')} AS points_stddev, "
        f"{_r('AVG(price)')} AS price_mean, MIN(price) AS price_min, MAX(price) AS price_max, "
        f"{_r('STDDEV_SAMP(price)')} AS price_stddev, COUNT(*) AS n_tested"
    )


def _price_stats() -> str:
    return (
        f"{_r('AVG(price)')} AS price_mean, MIN(price) AS price_min, MAX(price) AS price_max, "
        f"{_r('STDDEV_SAMP(price)')} AS price_stddev"
    )


# Cleaning -------------------------------------------------------------------

CONFORMED_EXPORT_A_SQL = with_ctes("conformed") + f"SELECT export, row_no, {REVIEW_COLS} FROM conformed WHERE export = 'a'"
UNION_SOURCES_SQL = with_ctes("conformed") + f"SELECT export, row_no, {REVIEW_COLS} FROM conformed"
VALID_ROWS_SQL = with_ctes("valid") + f"SELECT export, row_no, {REVIEW_COLS} FROM valid"
QUARANTINED_ROWS_SQL = with_ctes("conformed") + """SELECT export, row_no,
    CASE WHEN country IS NULL THEN 'country_null'
         WHEN length(country) >= 30 THEN 'country_too_long'
         WHEN points IS NULL THEN 'points_missing'
         ELSE 'points_not_positive' END AS reason,
    country, points_text, price_text
FROM conformed WHERE NOT (""" + _VALID + ")"
DISTINCT_CONFORMED_SQL = with_ctes("conformed") + f"SELECT DISTINCT {REVIEW_COLS} FROM conformed"
CLEAN_REVIEWS_SQL = with_ctes("clean") + f"SELECT {REVIEW_COLS} FROM clean"
SOURCE_OVERLAP_SQL = with_ctes("valid") + f"""SELECT in_a, in_b, COUNT(*) AS n_reviews, SUM(n) AS n_rows FROM (
    SELECT bool_or(export = 'a') AS in_a, bool_or(export = 'b') AS in_b, COUNT(*) AS n
    FROM valid GROUP BY {REVIEW_COLS}) GROUP BY in_a, in_b"""
REPEATED_REVIEWS_SQL = with_ctes("valid") + f"""SELECT {REVIEW_COLS},
    COUNT(*) FILTER (WHERE export = 'a') AS n_rows_a, COUNT(*) FILTER (WHERE export = 'b') AS n_rows_b
FROM valid GROUP BY {REVIEW_COLS} HAVING COUNT(*) >= 2"""
STAGE_COUNTS_SQL = with_ctes("conformed", "clean", "dim", "coords", "stations", "nearest", "enriched") + """
SELECT CAST(seq AS INTEGER) AS seq, stage, n_rows FROM (
          SELECT 1 AS seq, 'raw_a' AS stage, (SELECT COUNT(*) FROM review_export_a) AS n_rows
UNION ALL SELECT 2, 'raw_b', (SELECT COUNT(*) FROM review_export_b)
UNION ALL SELECT 3, 'union', (SELECT COUNT(*) FROM conformed)
UNION ALL SELECT 4, 'valid', (SELECT COUNT(*) FROM valid)
UNION ALL SELECT 5, 'clean', (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 6, 'regions', (SELECT COUNT(*) FROM dim)
UNION ALL SELECT 7, 'geocoded_regions', (SELECT COUNT(*) FROM coords WHERE lat IS NOT NULL AND lon IS NOT NULL)
UNION ALL SELECT 8, 'stations', (SELECT COUNT(*) FROM stations)
UNION ALL SELECT 9, 'usable_stations', (SELECT COUNT(*) FROM stations WHERE usable)
UNION ALL SELECT 10, 'matched_regions', (SELECT COUNT(*) FROM nearest)
UNION ALL SELECT 11, 'enriched', (SELECT COUNT(*) FROM enriched))"""

# Regions and geocoding --------------------------------------------------------

REGION_DIMENSION_SQL = with_ctes("dim") + f"SELECT id_region, {LEVELS}, region_label FROM dim"
ATTACHED_REVIEWS_SQL = with_ctes("attached") + f"SELECT {REVIEW_COLS}, id_region FROM attached"
REGION_KEY_COLLISIONS_SQL = with_ctes("per_region") + """SELECT region_label, n_regions, n_reviews,
    n_reviews * (n_regions - 1) AS extra_rows FROM (
    SELECT d.region_label, COUNT(*) AS n_regions, CAST(COALESCE(SUM(p.n_reviews), 0) AS BIGINT) AS n_reviews
    FROM dim d LEFT JOIN per_region p USING (id_region)
    GROUP BY d.region_label HAVING COUNT(*) >= 2)"""
PLACE_KEYS_SQL = with_ctes("coords", "per_region") + """SELECT c.place, COUNT(*) AS n_regions,
    CAST(COALESCE(SUM(p.n_reviews), 0) AS BIGINT) AS n_reviews
FROM coords c LEFT JOIN per_region p USING (id_region) GROUP BY c.place"""
RESPONSE_COORDINATES_SQL = f"""SELECT place, requested_at, http_status, {_lat('body')} AS lat, {_lon('body')} AS lon
FROM geocode_responses"""
GAZETTEER_SQL = with_ctes("gazetteer") + """SELECT place, n_requests, n_failed, last_success_at, lat, lon,
    (lat IS NOT NULL AND lon IS NOT NULL) AS found FROM gazetteer"""
REGION_COORDINATES_SQL = with_ctes("coords") + "SELECT id_region, place, lat, lon FROM coords"
GEOCODE_MISSES_SQL = with_ctes("coords", "per_region") + """SELECT c.id_region, c.place,
    CASE WHEN g.place IS NULL THEN 'never_requested'
         WHEN g.last_success_at IS NULL THEN 'no_success'
         ELSE 'no_result' END AS reason,
    COALESCE(p.n_reviews, 0) AS n_reviews
FROM coords c LEFT JOIN gazetteer g ON g.place = c.place LEFT JOIN per_region p ON p.id_region = c.id_region
WHERE c.lat IS NULL OR c.lon IS NULL"""

# Stations ----------------------------------------------------------------------

STATIONS_SQL = with_ctes("stations") + f"""SELECT station_id, country_code, place, lat, lon, {MONTH_COLS},
    radiation_avg, usable, n_files FROM stations"""
STATION_MONTHLY_SQL = with_ctes("stations") + f"""SELECT station_id, CAST(substr(month_name, 5) AS INTEGER) AS month, radiation
FROM stations UNPIVOT INCLUDE NULLS (radiation FOR month_name IN ({MONTH_COLS}))"""
STATION_ISSUES_SQL = with_ctes("stations") + f"""
SELECT station_id, 'repeated_delivery' AS issue, CAST(NULL AS INTEGER) AS month, n_raw AS n FROM stations WHERE n_raw > 1
UNION ALL
SELECT s.station_id, 'shared_coordinates', NULL, p.n FROM stations s
JOIN (SELECT lat, lon, COUNT(*) AS n FROM stations GROUP BY lat, lon HAVING COUNT(*) > 1) p
  ON p.lat = s.lat AND p.lon = s.lon
UNION ALL
SELECT station_id, CASE WHEN radiation IS NULL THEN 'missing_month' ELSE 'out_of_range' END,
       CAST(substr(month_name, 5) AS INTEGER), NULL
FROM stations UNPIVOT INCLUDE NULLS (radiation FOR month_name IN ({MONTH_COLS}))
WHERE radiation IS NULL OR radiation < 0 OR radiation > 45"""
STATION_ROW_MEANS_SQL = f"""SELECT country_code, place, source_file,
    CAST({' + '.join(f'rad_{m:02d}' for m in range(1, 13))} AS DOUBLE) / 12 AS radiation_avg
FROM radiation_stations"""
COUNTRY_STATION_MEANS_SQL = with_ctes("station_means") + "SELECT * FROM station_means"
STATION_COVERAGE_SQL = with_ctes("clean", "stations") + """SELECT r.country, k.iso_code, r.n_reviews,
    COALESCE(u.n, 0) AS n_stations, COALESCE(u.n, 0) > 0 AS covered,
    r.n_reviews / (SELECT COUNT(*) FROM clean) AS share
FROM (SELECT country, COUNT(*) AS n_reviews FROM clean GROUP BY country) r
LEFT JOIN country_codes k ON k.country_name = r.country
LEFT JOIN (SELECT country_code, COUNT(*) AS n FROM stations WHERE usable GROUP BY country_code) u
  ON u.country_code = k.iso_code"""

# Matching and enrichment ----------------------------------------------------------

REGION_RADIATION_SQL = with_ctes("nearest") + "SELECT id_region, station_id, distance, radiation_avg FROM nearest"
NUMBERED_REVIEWS_SQL = with_ctes("numbered") + f"SELECT id, {REVIEW_COLS} FROM numbered"
ENRICHED_REVIEWS_SQL = with_ctes("numbered", "dim", "nearest") + f"""SELECT u.id, d.id_region, n.radiation_avg,
    {', '.join('u.' + c.strip() for c in REVIEW_COLS.split(','))}
FROM numbered u JOIN dim d ON {_same('u', 'd', LEVELS)} JOIN nearest n ON n.id_region = d.id_region"""
STREAM_ENRICHED_SQL = with_ctes("enriched") + f"SELECT id_region, radiation_avg, {REVIEW_COLS} FROM enriched"
ENRICHMENT_LOSS_SQL = with_ctes("attached", "coords", "nearest") + """SELECT country, n_reviews, n_enriched,
    n_no_coordinates, n_no_station, (n_reviews - n_enriched) / n_reviews AS share_lost FROM (
    SELECT a.country, COUNT(*) AS n_reviews,
           COUNT(*) FILTER (WHERE n.id_region IS NOT NULL) AS n_enriched,
           COUNT(*) FILTER (WHERE c.lat IS NULL OR c.lon IS NULL) AS n_no_coordinates,
           COUNT(*) FILTER (WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND n.id_region IS NULL) AS n_no_station
    FROM attached a JOIN coords c USING (id_region) LEFT JOIN nearest n USING (id_region)
    GROUP BY a.country)"""
REGION_RADIATION_PROFILE_SQL = with_ctes("nearest", "per_region") + f"""SELECT n.id_region, {', '.join('d.' + c.strip() for c in LEVELS.split(','))},
    n.station_id, s.country_code AS station_country_code, n.distance, n.radiation_avg,
    (k.iso_code IS NULL OR k.iso_code <> s.country_code) AS cross_border,
    COALESCE(p.n_reviews, 0) AS n_reviews
FROM nearest n JOIN dim d USING (id_region) JOIN stations s USING (station_id)
LEFT JOIN country_codes k ON k.country_name = d.country
LEFT JOIN per_region p ON p.id_region = n.id_region"""

# Ranked reports ------------------------------------------------------------------

BEST_VARIETIES_SQL = with_ctes("clean") + f"""SELECT *, ROW_NUMBER() OVER (ORDER BY points_mean DESC, variety ASC NULLS FIRST) AS row_num
FROM (SELECT variety, {_score_price_stats()} FROM clean GROUP BY variety) WHERE n_tested > 20"""
COUNTRY_VARIETY_DIVERSITY_SQL = with_ctes("clean") + f"""SELECT *, ROW_NUMBER() OVER (ORDER BY n_varieties DESC, country ASC NULLS FIRST) AS row_num
FROM (SELECT country, {_score_price_stats()}, COUNT(DISTINCT variety) AS n_varieties FROM clean GROUP BY country)"""
_COUNTRY_RANKING = f"""SELECT *, ROW_NUMBER() OVER (ORDER BY points_mean DESC, country ASC NULLS FIRST) AS row_num
FROM (SELECT country, {_score_price_stats()} FROM clean GROUP BY country)"""
BEST_COUNTRIES_SQL = with_ctes("clean") + f"SELECT * FROM ({_COUNTRY_RANKING}) WHERE n_tested > 20"
COUNTRY_RANKING_ALL_SQL = with_ctes("clean") + _COUNTRY_RANKING
_PAIR_RANKING = """SELECT *, ROW_NUMBER() OVER (ORDER BY points_mean DESC, country ASC NULLS FIRST, variety ASC NULLS FIRST) AS row_num
FROM (SELECT country, variety, {stats} FROM clean WHERE {key} IN (SELECT {key} FROM ({top}) ORDER BY row_num LIMIT {n})
      GROUP BY country, variety) WHERE n_tested > 20"""
BEST_VARIETIES_IN_TOP_COUNTRIES_SQL = with_ctes("clean") + _PAIR_RANKING.format(
    stats=_score_price_stats(), key="country", n=10, top=f"SELECT * FROM ({_COUNTRY_RANKING}) WHERE n_tested > 20"
)
BEST_COUNTRIES_FOR_TOP_VARIETIES_SQL = with_ctes("clean") + _PAIR_RANKING.format(
    stats=_score_price_stats(), key="variety", n=20,
    top=f"""SELECT *, ROW_NUMBER() OVER (ORDER BY points_mean DESC, variety ASC NULLS FIRST) AS row_num
FROM (SELECT variety, {_score_price_stats()} FROM clean GROUP BY variety) WHERE n_tested > 20""",
)
MOST_TESTED_PAIRS_SQL = with_ctes("clean") + f"""SELECT *, ROW_NUMBER() OVER (ORDER BY n_tested DESC, country ASC NULLS FIRST, variety ASC NULLS FIRST) AS row_num
FROM (SELECT country, variety, {_price_stats()}, COUNT(*) AS n_tested FROM clean GROUP BY country, variety)"""
COUNTRY_VARIETY_PROFILE_SQL = with_ctes("clean") + f"""SELECT country, variety, AVG(points) AS points_mean,
    {_r('STDDEV_SAMP(points)')} AS points_stddev, {_price_stats()}, COUNT(*) AS n_tested
FROM clean GROUP BY country, variety"""
PINOT_NOIR_COUNTRIES_SQL = with_ctes("clean") + f"""SELECT *, ROW_NUMBER() OVER (ORDER BY points_mean DESC, country ASC NULLS FIRST) AS row_num
FROM (SELECT country, {_score_price_stats()} FROM clean WHERE variety = 'Pinot Noir' GROUP BY country)
WHERE n_tested > 20"""
PROVINCE_PRICE_PROFILE_SQL = with_ctes("clean") + f"""SELECT country, province, COUNT(*) AS n_rows, COUNT(price) AS n_priced,
    {_r('AVG(points)')} AS points_mean, {_r('AVG(price)')} AS price_mean, {_r('STDDEV_SAMP(price)')} AS price_stddev,
    MIN(price) AS price_min, MAX(price) AS price_max
FROM clean GROUP BY country, province"""
REVIEWS_IN_TOP_COUNTRIES_SQL = with_ctes("clean") + f"""SELECT CAST(t.country_rank AS INTEGER) AS country_rank, c.*
FROM clean c JOIN (
    SELECT country, ROW_NUMBER() OVER (ORDER BY n DESC, country ASC) AS country_rank
    FROM (SELECT country, COUNT(*) AS n FROM clean GROUP BY country)
    ORDER BY country_rank LIMIT 10) t ON t.country = c.country"""
MOST_EXPENSIVE_REVIEWS_SQL = with_ctes("numbered") + """SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, id ASC) AS INTEGER) AS rank,
    id, price, points, country, variety, winery
FROM numbered WHERE price IS NOT NULL ORDER BY price DESC, id ASC LIMIT 100"""
PRICE_EXTREME_REVIEWS_SQL = with_ctes("numbered") + """SELECT id, 'min' AS extreme, price, points, country, variety, winery
FROM numbered WHERE price = (SELECT MIN(price) FROM numbered)
UNION ALL
SELECT id, 'max', price, points, country, variety, winery
FROM numbered WHERE price = (SELECT MAX(price) FROM numbered)"""

# Radiation reports -------------------------------------------------------------------

PRICE_BY_POINTS_SQL = with_ctes("enriched") + f"""SELECT points, COUNT(country) AS n_tested,
    {_r(_mean_radiation())} AS radiation, {_r('AVG(price)')} AS avg_price, {_r('STDDEV_SAMP(price)')} AS stddev_price,
    MAX(price) AS max_price, MIN(price) AS min_price
FROM enriched GROUP BY points"""
RADIATION_BY_POINTS_SQL = with_ctes("enriched") + f"""SELECT points, COUNT(country) AS n_tested,
    {_r('MAX(radiation_avg)')} AS max_radiation, {_r('MIN(radiation_avg)')} AS min_radiation,
    {_r('STDDEV_SAMP(radiation_avg)')} AS stddev_radiation, {_r(_mean_radiation())} AS avg_radiation
FROM enriched GROUP BY points"""
_PROFILE_TAIL = f"""{_r('MAX(radiation_avg)')} AS max_radiation, {_r('MIN(radiation_avg)')} AS min_radiation,
    {_r('STDDEV_SAMP(radiation_avg)')} AS stddev_radiation, MAX(price) AS max_price, MIN(price) AS min_price,
    MAX(points) AS max_points, MIN(points) AS min_points, {_r('STDDEV_SAMP(points)')} AS stddev_points,
    {_r('STDDEV_SAMP(price)')} AS stddev_price"""
VARIETY_RADIATION_PROFILE_SQL = with_ctes("enriched") + f"""SELECT variety, {_r(_mean_radiation())} AS radiation,
    COUNT(country) AS n_tested, {_r('AVG(points)')} AS avg_points, {_PROFILE_TAIL}
FROM enriched GROUP BY variety"""
WINERY_REGION_PROFILE_SQL = with_ctes("enriched") + f"""SELECT country, province, region_1, region_2, variety, winery,
    {_r(_mean_radiation())} AS radiation, COUNT(country) AS n_tested, {_PROFILE_TAIL}
FROM enriched GROUP BY country, province, region_1, region_2, variety, winery"""
LOWEST_SCORE_GROUPS_SQL = with_ctes("enriched") + f"""SELECT country, province, {_r(_mean_radiation())} AS radiation,
    variety, COUNT(*) AS n_tested
FROM enriched WHERE points = (SELECT MIN(points) FROM enriched) AND price IS NOT NULL
GROUP BY country, province, region_1, region_2, variety"""
HIGHEST_SCORE_REVIEWS_SQL = with_ctes("enriched") + f"""SELECT country, points, province, price, {_r('radiation_avg')} AS radiation
FROM enriched WHERE points = (SELECT MAX(points) FROM enriched) AND price IS NOT NULL"""
COUNTRY_RADIATION_SQL = with_ctes("enriched") + f"""SELECT country, {_r(_mean_radiation())} AS radiation,
    COUNT(country) AS n_tested FROM enriched GROUP BY country"""


def _pearson(x: str, y: str) -> tuple[str, str]:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    n = f"COUNT(*) FILTER (WHERE {both})"
    vx = f"VAR_POP({x}) FILTER (WHERE {both})"
    vy = f"VAR_POP({y}) FILTER (WHERE {both})"
    r = f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN CORR({y}, {x}) FILTER (WHERE {both}) END"
    return n, r


def _pearson_exact(x: str, y: str) -> tuple[str, str]:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CAST({x} AS HUGEINT)", f"CAST({y} AS HUGEINT)"
    n = f"COUNT(*) FILTER (WHERE {both})"
    sx, sy = f"SUM({xs}) FILTER (WHERE {both})", f"SUM({ys}) FILTER (WHERE {both})"
    nb = f"CAST({n} AS HUGEINT)"
    num = f"({nb} * SUM({xs} * {ys}) FILTER (WHERE {both}) - {sx} * {sy})"
    vx = f"({nb} * SUM({xs} * {xs}) FILTER (WHERE {both}) - {sx} * {sx})"
    vy = f"({nb} * SUM({ys} * {ys}) FILTER (WHERE {both}) - {sy} * {sy})"
    r = f"CAST({num} AS DOUBLE) / sqrt(CAST({vx} AS DOUBLE) * CAST({vy} AS DOUBLE))"
    return n, f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN greatest(-1.0, least(1.0, {r})) END"


_RADIATION_HUNDREDTHS = "CAST(CAST(ROUND(radiation_avg * 12.0, 2) AS DECIMAL(18,2)) * 100 AS HUGEINT)"
_NR, _RR = _pearson_exact("points", _RADIATION_HUNDREDTHS)
_NP, _RP = _pearson("points", "price")
SCORE_CORRELATIONS_SQL = with_ctes("enriched") + f"""SELECT 'points_radiation' AS pair, {_NR} AS n, {_RR} AS r FROM enriched
UNION ALL SELECT 'points_price', {_NP}, {_RP} FROM enriched"""
SCORE_CORRELATIONS_BY_COUNTRY_SQL = with_ctes("enriched") + f"""SELECT country, {_NR} AS n_radiation,
    {_RR} AS r_points_radiation, {_NP} AS n_price, {_RP} AS r_points_price
FROM enriched GROUP BY country"""
COUNTRY_RADIATION_VS_STATIONS_SQL = with_ctes("enriched", "station_means") + f"""SELECT e.country, k.iso_code,
    e.n_reviews, e.review_radiation, m.radiation_mean AS station_radiation,
    e.review_radiation - m.radiation_mean AS difference
FROM (SELECT country, COUNT(*) AS n_reviews, {_mean_radiation()} AS review_radiation FROM enriched GROUP BY country) e
LEFT JOIN country_codes k ON k.country_name = e.country
LEFT JOIN station_means m ON m.country_code = k.iso_code"""

# Clustering, incremental and streaming --------------------------------------------

SCORE_TWO_MEANS_SQL = with_ctes("clean") + """, hist AS (SELECT points AS v, COUNT(*) AS n, SUM(points) AS s FROM clean GROUP BY points),
cum AS (SELECT v, SUM(n) OVER (ORDER BY v) AS cn, SUM(s) OVER (ORDER BY v) AS cs FROM hist),
tot AS (SELECT SUM(n) AS tn, SUM(s) AS ts FROM hist),
best AS (SELECT v, cn, cs FROM cum, tot WHERE cn < tn
         ORDER BY CAST(cs AS DOUBLE) * cs / cn + CAST(ts - cs AS DOUBLE) * (ts - cs) / (tn - cn) DESC, v ASC LIMIT 1)
SELECT 0 AS cluster, CAST(cs AS DOUBLE) / cn AS centre, CAST(cn AS BIGINT) AS size FROM best
UNION ALL SELECT 1, CAST(ts - cs AS DOUBLE) / (tn - cn), CAST(tn - cn AS BIGINT) FROM best, tot
UNION ALL SELECT 0, CAST(ts AS DOUBLE) / tn, CAST(tn AS BIGINT) FROM tot WHERE tn > 0 AND NOT EXISTS (SELECT 1 FROM best)"""
UPSERTED_REVIEWS_SQL = with_ctes("valid") + f"""SELECT {REVIEW_COLS}, MIN(received_at) AS first_received, COUNT(*) AS n_copies
FROM valid GROUP BY {REVIEW_COLS}"""
STREAM_MERGED_REVIEWS_SQL = with_ctes("valid") + f"""SELECT {REVIEW_COLS}, MIN(received_at) AS first_received
FROM valid GROUP BY {REVIEW_COLS}"""
INCREMENTAL_REGIONS_SQL = with_ctes("valid") + f"""SELECT ROW_NUMBER() OVER (ORDER BY first_day, {_asc(LEVELS)}) AS id_region,
    {LEVELS}, first_day
FROM (SELECT {LEVELS}, MIN(CAST(timezone('UTC', received_at) AS DATE)) AS first_day FROM valid GROUP BY {LEVELS})"""
ARRIVALS_BY_DAY_SQL = with_ctes("conformed") + f"""SELECT export, CAST(timezone('UTC', received_at) AS DATE) AS day,
    COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {_VALID}) AS n_valid
FROM conformed GROUP BY ALL"""

RADIATION_BANDS_SQL = with_ctes("enriched") + f"""SELECT band * 1.0 AS band_start, COUNT(*) AS n_reviews,
    {_r('AVG(points)')} AS points_mean, {_r('STDDEV_SAMP(points)')} AS points_stddev,
    COUNT(price) AS n_priced, {_r('AVG(price)')} AS price_mean
FROM (SELECT *, FLOOR(radiation_avg / 1.0) AS band FROM enriched WHERE radiation_avg IS NOT NULL)
GROUP BY band"""
_HAVERSINE = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2))))"""
STATION_MATCH_CHANGES_SQL = with_ctes("nearest") + f""", great_circle AS (
    SELECT id_region, station_id, distance, radiation_avg FROM (
        SELECT c.id_region, s.station_id, s.radiation_avg, {_HAVERSINE} AS distance,
               ROW_NUMBER() OVER (PARTITION BY c.id_region ORDER BY {_HAVERSINE}, s.station_id) AS rn
        FROM coords c JOIN stations s ON s.usable
        WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL)
    WHERE rn = 1)
SELECT p.id_region, p.station_id AS planar_station_id, p.distance AS planar_distance,
       p.radiation_avg AS planar_radiation, g.station_id AS haversine_station_id,
       g.distance AS haversine_km, g.radiation_avg AS haversine_radiation,
       g.radiation_avg - p.radiation_avg AS radiation_difference
FROM nearest p JOIN great_circle g USING (id_region)
WHERE p.station_id <> g.station_id"""

# Tasters, vintages and consolidated copies ------------------------------------

TASTER_SEVERITY_SQL = f"""WITH r AS (
    SELECT DISTINCT {REVIEW_COLS}, taster_name FROM (
        {_CONFORM.format(e='a').replace('received_at,', 'received_at, taster_name,')})
    WHERE {_VALID} AND taster_name IS NOT NULL),
compared AS (
    SELECT *, (SELECT AVG(p.points) FROM r p WHERE p.taster_name <> r.taster_name
               AND p.country = r.country AND p.variety IS NOT DISTINCT FROM r.variety) AS peers
    FROM r)
SELECT taster_name, COUNT(*) AS n_tested, COUNT(peers) AS n_compared,
    AVG(points) FILTER (WHERE peers IS NOT NULL) AS points_mean, AVG(peers) AS peers_mean
FROM compared GROUP BY taster_name"""

# A year is a whole word of letters and digits; the winery's name is skipped where the title starts with it.
VINTAGE_CHART_SQL = f"""WITH titled AS (
    SELECT {REVIEW_COLS}, year(received_at) AS latest,
           CASE WHEN starts_with(title, trim(winery, ' ') || ' ') THEN title[length(trim(winery, ' ')) + 2:] ELSE title END AS rest
    FROM ({_CONFORM.format(e='a').replace('received_at,', 'received_at, title,')}) WHERE {_VALID}),
dated AS (
    SELECT {REVIEW_COLS}, list_filter(string_split_regex(rest, '[^\\p{{L}}\\p{{Nd}}]+'),
        lambda w: regexp_full_match(w, '[0-9]{{4}}') AND TRY_CAST(w AS INTEGER) BETWEEN 1900 AND latest)[1]::INTEGER AS vintage
    FROM titled),
counted AS (
    SELECT DISTINCT {REVIEW_COLS}, vintage FROM dated
    QUALIFY vintage IS NOT NULL OR MAX(vintage) OVER (PARTITION BY {REVIEW_COLS}) IS NULL),
chart AS (
    SELECT country, province, vintage, COUNT(*) AS n_tested, AVG(points) AS points_mean, AVG(price) AS price_mean
    FROM counted GROUP BY ALL)
SELECT c.*, r.vintage_rank FROM chart c LEFT JOIN (
    SELECT country, province, vintage,
           ROW_NUMBER() OVER (PARTITION BY country, province ORDER BY points_mean DESC, vintage) AS vintage_rank
    FROM chart WHERE vintage IS NOT NULL AND n_tested > 20) r
  ON {_same('c', 'r', 'country, province, vintage')}"""

_VOTED = {
    "place": f"CASE WHEN length(country) < 30 THEN struct_pack({', '.join(f'{c} := {c}' for c in LEVELS.split(', '))}) END",
    "designation": "designation",
    "points": "CASE WHEN points > 0 THEN points END",
    "price": "price",
    "variety": "variety",
}


def _majority(name: str, value: str) -> str:
    order = _asc(", ".join(f"v.{c}" for c in LEVELS.split(", "))) if name == "place" else "v ASC"
    return f"""{name}_votes AS (SELECT review, {value} AS v, COUNT(*) AS n FROM copies WHERE ({value}) IS NOT NULL GROUP BY ALL),
{name}_all AS (SELECT v, SUM(n) AS n_all FROM {name}_votes GROUP BY v),
{name}_best AS (
    SELECT review, v AS {name} FROM {name}_votes JOIN {name}_all a USING (v)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY review ORDER BY n DESC, n_all DESC, {order}) = 1)"""


CONSOLIDATED_REVIEWS_SQL = with_ctes("conformed") + f""",
tidy AS (SELECT DISTINCT export, row_no, {REVIEW_COLS.replace('winery', "nfc_normalize(trim(winery, ' ')) AS winery")} FROM conformed),
copies AS (
    SELECT *, CASE WHEN description IS NULL THEN DENSE_RANK() OVER (ORDER BY {_asc(REVIEW_COLS)})
                   ELSE -DENSE_RANK() OVER (ORDER BY {_asc('description, winery')}) END AS review FROM tidy),
{', '.join(_majority(name, value) for name, value in _VOTED.items())}
SELECT place.country, c.description, designation, points, price, place.province, place.region_1, place.region_2, variety, c.winery, c.n_rows
FROM (SELECT review, ANY_VALUE(description) AS description, ANY_VALUE(winery) AS winery, COUNT(*) AS n_rows FROM copies GROUP BY review) c
JOIN place_best USING (review) JOIN points_best USING (review)
LEFT JOIN designation_best USING (review) LEFT JOIN price_best USING (review) LEFT JOIN variety_best USING (review)"""

# Each lost review meets every area that has lenders; the smallest named one wins.
RECOVERED_REVIEWS_SQL = with_ctes("numbered", "dim", "nearest", "enriched") + f""", lenders AS (
    SELECT lower(country) AS c, lower(province) AS p, lower(region_1) AS r, radiation_avg FROM enriched),
lost AS (
    SELECT u.id, d.id_region, lower(u.country) AS c, lower(u.province) AS p, lower(u.region_1) AS r
    FROM numbered u JOIN dim d ON {_same('u', 'd', LEVELS)}
    WHERE d.id_region NOT IN (SELECT id_region FROM nearest)),
areas AS (
    SELECT 1 AS size, 'region_1' AS area, c, p, r, {_mean_radiation()} AS radiation_avg, COUNT(*) AS n FROM lenders GROUP BY c, p, r
    UNION ALL SELECT 2, 'province', c, p, NULL, {_mean_radiation()}, COUNT(*) FROM lenders GROUP BY c, p
    UNION ALL SELECT 3, 'country', c, NULL, NULL, {_mean_radiation()}, COUNT(*) FROM lenders GROUP BY c)
SELECT l.id, l.id_region, arg_min(a.area, a.size) AS area, arg_min(a.radiation_avg, a.size) AS radiation_avg,
       COALESCE(arg_min(a.n, a.size), 0) AS n_lenders
FROM lost l LEFT JOIN areas a ON l.c = a.c AND (a.size = 3 OR l.p = a.p) AND (a.size > 1 OR l.r = a.r)
GROUP BY l.id, l.id_region"""

VARIETY_WORDS_SQL = with_ctes("clean") + r""", described AS (
    SELECT variety, points, list_distinct(regexp_extract_all(lower(nfc_normalize(description)), '[\p{L}\p{M}]+')) AS words
    FROM clean WHERE variety IS NOT NULL AND description IS NOT NULL),
held AS (SELECT variety, points, unnest(words) AS word FROM described),
counted AS (
    SELECT variety, word, COUNT(*) AS n_tested, AVG(points) AS points_mean, SUM(COUNT(*)) OVER (PARTITION BY word) AS n_word
    FROM held GROUP BY variety, word)
SELECT variety, word, n_tested, points_mean, n_tested / n_variety AS share,
       (n_tested / n_variety) / (n_word / (SELECT COUNT(*) FROM described)) AS lift,
       ROW_NUMBER() OVER (PARTITION BY variety ORDER BY n_tested / n_word DESC, word) AS word_rank
FROM counted JOIN (SELECT variety, COUNT(*) AS n_variety FROM described GROUP BY variety) USING (variety)
WHERE n_tested > 20"""

BY_JOB = {
    "conform_reviews": CONFORMED_EXPORT_A_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "filter_valid_reviews": VALID_ROWS_SQL,
    "quarantine_invalid_reviews": QUARANTINED_ROWS_SQL,
    "dedup_reviews": DISTINCT_CONFORMED_SQL,
    "merge_reviews": CLEAN_REVIEWS_SQL,
    "source_overlap_counts": SOURCE_OVERLAP_SQL,
    "repeated_reviews": REPEATED_REVIEWS_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "build_region_dimension": REGION_DIMENSION_SQL,
    "attach_region": ATTACHED_REVIEWS_SQL,
    "region_key_collisions": REGION_KEY_COLLISIONS_SQL,
    "place_keys": PLACE_KEYS_SQL,
    "extract_coordinates": RESPONSE_COORDINATES_SQL,
    "geocode_lookup": GAZETTEER_SQL,
    "geocode_regions": REGION_COORDINATES_SQL,
    "geocode_misses": GEOCODE_MISSES_SQL,
    "load_stations": STATIONS_SQL,
    "station_quality": STATION_ISSUES_SQL,
    "station_annual_mean": STATION_ROW_MEANS_SQL,
    "country_station_mean": COUNTRY_STATION_MEANS_SQL,
    "station_monthly_long": STATION_MONTHLY_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "nearest_station": REGION_RADIATION_SQL,
    "number_clean_reviews": NUMBERED_REVIEWS_SQL,
    "enrich_reviews": ENRICHED_REVIEWS_SQL,
    "full_refresh": ENRICHED_REVIEWS_SQL,
    "enrichment_loss": ENRICHMENT_LOSS_SQL,
    "region_radiation_profile": REGION_RADIATION_PROFILE_SQL,
    "best_varieties": BEST_VARIETIES_SQL,
    "country_variety_diversity": COUNTRY_VARIETY_DIVERSITY_SQL,
    "best_countries": BEST_COUNTRIES_SQL,
    "best_varieties_in_top_countries": BEST_VARIETIES_IN_TOP_COUNTRIES_SQL,
    "most_tested_pairs": MOST_TESTED_PAIRS_SQL,
    "best_countries_for_top_varieties": BEST_COUNTRIES_FOR_TOP_VARIETIES_SQL,
    "country_ranking_all": COUNTRY_RANKING_ALL_SQL,
    "country_variety_profile": COUNTRY_VARIETY_PROFILE_SQL,
    "best_country_for_variety": PINOT_NOIR_COUNTRIES_SQL,
    "province_price_profile": PROVINCE_PRICE_PROFILE_SQL,
    "reviews_in_top_countries": REVIEWS_IN_TOP_COUNTRIES_SQL,
    "most_expensive_reviews": MOST_EXPENSIVE_REVIEWS_SQL,
    "price_extreme_reviews": PRICE_EXTREME_REVIEWS_SQL,
    "price_by_points": PRICE_BY_POINTS_SQL,
    "radiation_by_points": RADIATION_BY_POINTS_SQL,
    "variety_radiation_profile": VARIETY_RADIATION_PROFILE_SQL,
    "winery_region_profile": WINERY_REGION_PROFILE_SQL,
    "lowest_score_groups": LOWEST_SCORE_GROUPS_SQL,
    "highest_score_reviews": HIGHEST_SCORE_REVIEWS_SQL,
    "country_radiation": COUNTRY_RADIATION_SQL,
    "score_correlations": SCORE_CORRELATIONS_SQL,
    "score_correlations_by_country": SCORE_CORRELATIONS_BY_COUNTRY_SQL,
    "country_radiation_vs_stations": COUNTRY_RADIATION_VS_STATIONS_SQL,
    "kmeans_scores": SCORE_TWO_MEANS_SQL,
    "export_reviews_csv": CLEAN_REVIEWS_SQL,
    "incremental_review_upsert": UPSERTED_REVIEWS_SQL,
    "incremental_region_dimension": INCREMENTAL_REGIONS_SQL,
    "stream_merge_reviews": STREAM_MERGED_REVIEWS_SQL,
    "stream_enrich_reviews": STREAM_ENRICHED_SQL,
    "stream_arrivals_by_day": ARRIVALS_BY_DAY_SQL,
    "stream_country_radiation": COUNTRY_RADIATION_SQL,
    "stream_geocode_lookup": GAZETTEER_SQL,
    "radiation_band_profile": RADIATION_BANDS_SQL,
    "station_match_changes": STATION_MATCH_CHANGES_SQL,
    "taster_severity": TASTER_SEVERITY_SQL,
    "vintage_chart": VINTAGE_CHART_SQL,
    "consolidate_reviews": CONSOLIDATED_REVIEWS_SQL,
    "recover_lost_reviews": RECOVERED_REVIEWS_SQL,
    "variety_words": VARIETY_WORDS_SQL,
}
