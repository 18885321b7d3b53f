"""From raw station readings to the country × year × pollutant panel.

The readings table is the only large input.  Every job here scans it with
column pruning and pushed-down filters, tags readings with their station's
country through a join whose small side Spark may broadcast after measuring
it, and reduces with partial aggregation, so a hot station or country never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.columns import (PANEL_UNIT, POLLUTANT_CODES, decimal_rounding_sql, is_number,
                                      round_half_away)
from airlens.operators.clean import clip_with_profile, filter_valid_readings, latest_per_key
from airlens.operators.quantiles import grouped_stats
from airlens.sources.archive import DEFAULT_MONTHS, DEFAULT_YEARS, first_files, read_reading_archive
from airlens.sources.sinks import publish, write_table
from airlens.sources.stages import broadcast_if_small, table_home
from airlens.sources.tables import (COUNTRIES, POLLUTANTS, READINGS, STATIONS, fresh_dir, load, path_exists,
                                    table_path)

PANEL_KEYS = ["year", "country_code", "parameter"]
PANEL_INPUTS = (READINGS, STATIONS, COUNTRIES)
PANEL_COLUMNS = ["year", "country_code", "country_name", "parameter", "average", "median", "min", "max",
                 "std", "measurement_count", "unit"]


def latest_listings(listings: DataFrame) -> DataFrame:
    """Each station's listing with the latest fetched_at (ties: highest page_no)."""
    return latest_per_key(listings, ["station_id"], ["fetched_at", "page_no"], ["country", "sensors", "coordinates"])


def station_countries(listings: DataFrame) -> DataFrame:
    """station_id → upper-cased ISO2 code of its latest listing; stations without a code are left out."""
    latest = latest_per_key(listings.select("station_id", "fetched_at", "page_no", F.col("country.code").alias("_code")),
                            ["station_id"], ["fetched_at", "page_no"], ["_code"])
    return (
        latest.select("station_id", F.upper(F.col("_code")).alias("country_code"))
        .where(F.col("country_code").isNotNull())
    )


# Station tables up to this many rows are broadcast to the readings (a counted bound).
BROADCAST_STATIONS = 5_000_000


def station_side(listings: DataFrame) -> DataFrame:
    """The station → country table, broadcast when its counted size allows, else joined by shuffle."""
    return broadcast_if_small(station_countries(listings), BROADCAST_STATIONS)


def tag_valid_readings(readings: DataFrame, listings: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Plausible readings of the six pollutants with their station's country."""
    r = filter_valid_readings(
        readings.select("location_id", "year", "month", "parameter", "value", "unit")
    )
    stations = stations if stations is not None else station_side(listings)
    return r.join(stations, r.location_id == F.col("station_id")).select(
        "location_id", "country_code", "year", "month", "parameter", "value", "unit"
    )


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings of the six pollutants with plausible values, tagged with their station's country."""
    return tag_valid_readings(load(spark, root, READINGS), load(spark, root, STATIONS))


def _rounded_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        *[c for c in stats.columns if c not in ("n", "mean", "median", "min", "max", "std")],
        round_half_away("mean", 2).alias("average"), round_half_away("median", 2).alias("median"),
        round_half_away("min", 2).alias("min"), round_half_away("max", 2).alias("max"),
        round_half_away("std", 2).alias("std"), F.col("n").alias("measurement_count"),
    )


def country_panel(valid: DataFrame, countries: DataFrame, clip_k: float = 3.0) -> DataFrame:
    """Pool readings per (country, year, pollutant), clip at k σ once, and summarise the kept values."""
    kept, widest = clip_with_profile(valid.select(*PANEL_KEYS, "value"), PANEL_KEYS, "value", clip_k)
    stats = _rounded_stats(grouped_stats(kept, PANEL_KEYS, "value", distinct_bound=widest, count_first=True))
    names = countries.select(F.col("code_iso2").alias("country_code"), F.col("name").alias("country_name"))
    return stats.join(names, "country_code", "left").select(
        *[c if c != "unit" else F.lit(PANEL_UNIT).alias("unit") for c in PANEL_COLUMNS]
    ).withColumn("year", F.col("year").cast("int"))


def annual_country_stats(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The central panel: clipped statistics of readings per country, year and pollutant.

    The panel is written as a table at `output` (by default the job's folder in the work
    folder), replacing an earlier one, and read back.
    """
    def build(path):
        panel = country_panel(valid_readings(spark, root), load(spark, root, COUNTRIES))
        return write_table(panel, path) if path else panel

    return publish(build, output, table_home(spark, "annual_country_stats", root, PANEL_INPUTS))


STATION_KEYS = ["year", "location_id", "parameter"]


def station_annual_stats(spark: SparkSession, root: str, clip_k: float = 3.0) -> DataFrame:
    """Per station, year and pollutant: statistics of the readings after a 3-sigma clip within the station.

    The station-grain variant of the panel: each station is clipped on its own values
    instead of being pooled with its country's other stations.
    """
    stations = station_side(load(spark, root, STATIONS))
    valid = tag_valid_readings(load(spark, root, READINGS), load(spark, root, STATIONS), stations)
    kept, widest = clip_with_profile(valid.select(*STATION_KEYS, "value"), STATION_KEYS, "value", clip_k)
    stats = _rounded_stats(grouped_stats(kept, STATION_KEYS, "value", distinct_bound=widest))
    return stats.join(stations.withColumnRenamed("station_id", "location_id"), "location_id").select(
        F.col("year").cast("int").alias("year"), "location_id", "country_code", "parameter", "average", "median",
        "min", "max", "std", "measurement_count")


def country_mean_of_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per country, year and pollutant: the unweighted mean of its stations' clipped annual averages.

    Every station counts once, however many readings it has, unlike the pooled panel.
    """
    st = station_annual_stats(spark, root)
    return st.groupBy("year", "country_code", "parameter").agg(
        F.avg("average").alias("mean_of_stations"), F.count("*").alias("n_stations"),
        F.sum("measurement_count").alias("measurement_count"))


def clipping_impact(spark: SparkSession, root: str, clip_k: float = 3.0) -> DataFrame:
    """Per country, year and pollutant: readings dropped by the plausibility filter and by the clip."""
    readings = load(spark, root, READINGS).select("location_id", "year", "parameter", "value")
    wanted = readings.withColumn("parameter", F.lower("parameter")).where(
        F.col("parameter").isin(list(POLLUTANT_CODES)))
    tagged = wanted.join(station_side(load(spark, root, STATIONS)), F.col("location_id") == F.col("station_id"))
    plausible = is_number("value") & F.col("value").between(0, 5000)
    counts = tagged.groupBy("year", "country_code", "parameter").agg(
        F.count("*").alias("n_raw"), F.count_if(~F.coalesce(plausible, F.lit(False))).alias("n_implausible"))
    kept = annual_kept_counts(tagged.where(plausible), clip_k)
    j = counts.join(kept, PANEL_KEYS, "left").withColumn("n_kept", F.coalesce("n_kept", F.lit(0)))
    valid = F.col("n_raw") - F.col("n_implausible")
    return j.select(
        F.col("year").cast("int").alias("year"), "country_code", "parameter", "n_raw", "n_implausible",
        (valid - F.col("n_kept")).alias("n_clipped"), F.col("n_kept").cast("long").alias("n_kept"),
        F.when(valid > 0, 100 * (valid - F.col("n_kept")) / valid).alias("pct_clipped"))


def annual_kept_counts(valid: DataFrame, clip_k: float) -> DataFrame:
    kept, _ = clip_with_profile(valid.select(*PANEL_KEYS, "value"), PANEL_KEYS, "value", clip_k)
    return kept.groupBy(*PANEL_KEYS).agg(F.count("*").alias("n_kept"))


def read_panel(spark: SparkSession, root: str, panel_path: str | None = None) -> DataFrame:
    """The panel from a written table when given, else root's panel table (built once, then reused)."""
    if panel_path:
        return spark.read.parquet(panel_path)
    return annual_country_stats(spark, root)


def reading_archive_sample(spark: SparkSession, root: str, years: Sequence[int] = DEFAULT_YEARS,
                           months: Sequence[int] = DEFAULT_MONTHS, files_per_month: int = 5,
                           readings: DataFrame | None = None) -> DataFrame:
    """The archive sample: wanted months of wanted years, first files per station and month."""
    df = readings if readings is not None else read_reading_archive(spark, table_path(root, READINGS), years, months)
    if readings is not None:
        df = df.where(F.col("year").isin(list(years)) & F.col("month").isin(list(months)))
    return first_files(df, files_per_month).select(*df.columns)


def flatten_station_catalog(listings: DataFrame, parameters: Sequence[str] = POLLUTANT_CODES) -> DataFrame:
    """Each station's latest listing → country and the sorted set of wanted pollutants it measures."""
    wanted = F.array(*[F.lit(p) for p in parameters])
    latest = latest_listings(listings).where(F.col("country").isNotNull() & F.col("country.code").isNotNull())
    names = F.transform("sensors", lambda s: F.lower(s["parameter"]["name"]))
    params = F.array_sort(F.array_distinct(F.array_intersect(F.coalesce(names, F.array().cast("array<string>")), wanted)))
    return (
        latest.select("station_id", F.upper(F.col("country.code")).alias("country_code"),
                      F.col("country.name").alias("country_name"), params.alias("parameters"))
        .where(F.size("parameters") > 0)
        .withColumn("n_parameters", F.size("parameters"))
    )


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Flattened station catalog: each station's country and the wanted pollutants it measures."""
    return flatten_station_catalog(load(spark, root, STATIONS))


def top_stations(catalog: DataFrame, n: int = 10) -> DataFrame:
    """Per country the n stations with most parameters (ties: smaller id).

    The row_number ≤ n filter lets Spark apply a partial per-partition limit
    before the shuffle, so a country with very many stations stays cheap.
    """
    w = Window.partitionBy("country_code").orderBy(F.desc("n_parameters"), "station_id")
    return (
        catalog.select("station_id", "country_code", "n_parameters")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def top_stations_per_country(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten stations per country measuring the most wanted pollutants."""
    return top_stations(station_catalog(spark, root), n)


def snapshot_panel(listings: DataFrame, countries: DataFrame, year: int = 2023) -> DataFrame:
    """Fallback panel from each sensor's latest catalog value, pooled per country and pollutant."""
    latest = latest_listings(listings).where(F.col("country.code").isNotNull())
    sensors = latest.select(F.upper(F.col("country.code")).alias("country_code"),
                            F.explode("sensors").alias("s"))
    values = sensors.select(
        "country_code", F.lower(F.col("s.parameter.name")).alias("parameter"),
        F.col("s.latest.value").alias("value"),
    ).where(F.col("parameter").isin(list(POLLUTANT_CODES)) & is_number("value")
            & F.col("value").between(0, 5000))
    stats = _rounded_stats(grouped_stats(values, ["country_code", "parameter"], "value"))
    names = countries.select(F.col("code_iso2").alias("country_code"), F.col("name").alias("country_name"))
    return stats.join(names, "country_code", "left").select(
        F.lit(year).cast("int").alias("year"),
        *[F.col(c) if c != "unit" else F.lit(PANEL_UNIT).alias("unit") for c in PANEL_COLUMNS[1:]],
    )


def latest_snapshot_stats(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Fallback panel from each sensor's latest catalog value, per country and pollutant."""
    return snapshot_panel(load(spark, root, STATIONS), load(spark, root, COUNTRIES), year)


def air_quality_extract_job(spark: SparkSession, root: str, output: str | None = None, stations_per_country: int = 10,
                            years: Sequence[int] = DEFAULT_YEARS, months: Sequence[int] = DEFAULT_MONTHS,
                            files_per_month: int = 5, min_rows: int = 20, snapshot_year: int = 2023) -> DataFrame:
    """The whole extraction: catalog → station sample → archive sample → validation → clipped panel.

    Falls back to the catalog snapshot when the archive gives fewer than
    `min_rows` panel rows.  The chosen panel is written to `output/panel`; when a
    completed panel is already there (a restart), it is returned as it is.  Without
    `output`, the job's folder for these inputs in the work folder is used.
    """
    output = output or table_home(spark, "air_quality_extract_job", root, PANEL_INPUTS) or fresh_dir(
        spark, "air-quality-extract")
    final_path = f"{output.rstrip('/')}/panel"
    if path_exists(spark, final_path):
        return spark.read.parquet(final_path)
    listings = load(spark, root, STATIONS)
    countries = load(spark, root, COUNTRIES)
    chosen = top_stations(flatten_station_catalog(listings), stations_per_country).select(
        F.col("station_id").alias("location_id"))
    archive = read_reading_archive(spark, table_path(root, READINGS), years, months)
    sample = first_files(archive.join(chosen, "location_id", "left_semi"), files_per_month)
    panel = write_table(country_panel(tag_valid_readings(sample, listings), countries),
                        f"{output.rstrip('/')}/archive_panel")
    if panel.count() < min_rows:
        panel = snapshot_panel(listings, countries, snapshot_year)
    return write_table(panel, final_path)


def station_month_stats(valid: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Station-month statistics per pollutant (no clipping) with annual-limit flags."""
    keys = ["location_id", "parameter", "year", "month"]
    s = grouped_stats(valid.select(*keys, "value"), keys, "value")
    limits = pollutants.select(F.col("code").alias("parameter"), "annual_limit")
    s = s.join(limits, "parameter", "left").withColumn("mean", round_half_away("mean", 2))
    return s.select(
        "location_id", "parameter", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"), F.col("n").alias("n_readings"),
        round_half_away("mean", 2).alias("mean"), round_half_away("median", 2).alias("median"),
        round_half_away("min", 2).alias("min"), round_half_away("max", 2).alias("max"), round_half_away("std", 2).alias("std"),
        F.when(F.col("annual_limit").isNotNull(), F.col("mean") > F.col("annual_limit")).alias("exceeds"),
        round_half_away(F.try_divide(F.col("mean"), F.col("annual_limit")), 2).alias("ratio"),
    )


def monthly_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Station-month statistics per pollutant, the finest stored grain, with limit flags."""
    return station_month_stats(valid_readings(spark, root), load(spark, root, POLLUTANTS))


# Reference SQL (DuckDB dialect) over the landed tables, registered as views under
# their table names.  Tests compare the DataFrame jobs above with these.

STATION_COUNTRY_SQL = """
SELECT station_id, upper(country.code) AS country_code
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page_no DESC) AS rn
      FROM station_listings)
WHERE rn = 1 AND country.code IS NOT NULL
"""

VALID_READINGS_SQL = f"""
SELECT r.location_id, s.country_code, r.year, r.month, lower(r.parameter) AS parameter, r.value, r.unit
FROM air_readings r JOIN ({STATION_COUNTRY_SQL}) s ON r.location_id = s.station_id
WHERE lower(r.parameter) IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')
  AND r.value IS NOT NULL AND NOT isnan(r.value) AND r.value BETWEEN 0 AND 5000
"""

ANNUAL_COUNTRY_STATS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
g AS (SELECT year, country_code, parameter, avg(value) AS m, stddev_pop(value) AS s
      FROM v GROUP BY year, country_code, parameter),
k AS (SELECT v.* FROM v JOIN g USING (year, country_code, parameter)
      WHERE g.s = 0 OR abs(v.value - g.m) <= 3 * g.s)
SELECT k.year, k.country_code, c.name AS country_name, k.parameter,
       round(avg(value), 2) AS average, round(median(value), 2) AS median,
       round(min(value), 2) AS min, round(max(value), 2) AS max, round(stddev_pop(value), 2) AS std,
       count(*) AS measurement_count, 'µg/m³' AS unit
FROM k LEFT JOIN countries c ON c.code_iso2 = k.country_code
GROUP BY k.year, k.country_code, c.name, k.parameter
"""

STATION_CATALOG_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page_no DESC) AS rn
           FROM station_listings),
p AS (SELECT station_id, upper(country.code) AS country_code, country.name AS country_name,
             list_sort(list_distinct(list_filter([lower(s.parameter.name) FOR s IN coalesce(sensors, [])],
                 lambda x: x IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')))) AS parameters
      FROM l WHERE rn = 1 AND country IS NOT NULL AND country.code IS NOT NULL)
SELECT station_id, country_code, country_name, parameters, len(parameters) AS n_parameters
FROM p WHERE len(parameters) > 0
"""

TOP_STATIONS_PER_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT station_id, country_code, n_parameters,
         row_number() OVER (PARTITION BY country_code ORDER BY n_parameters DESC, station_id) AS rank
  FROM ({STATION_CATALOG_SQL})) WHERE rank <= 10
"""

READING_ARCHIVE_SAMPLE_SQL = """
WITH f AS (SELECT location_id, year, month, file_key,
                  dense_rank() OVER (PARTITION BY location_id, year, month ORDER BY file_key) AS fr
           FROM air_readings WHERE year BETWEEN 2018 AND 2023 AND month IN (1, 4, 7, 10))
SELECT r.* FROM air_readings r
WHERE r.year BETWEEN 2018 AND 2023 AND r.month IN (1, 4, 7, 10)
  AND EXISTS (SELECT 1 FROM f WHERE f.location_id = r.location_id AND f.year = r.year AND f.month = r.month
              AND f.file_key = r.file_key AND f.fr <= 5)
"""

LATEST_SNAPSHOT_STATS_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page_no DESC) AS rn
           FROM station_listings),
s AS (SELECT upper(country.code) AS country_code, unnest(sensors) AS s FROM l
      WHERE rn = 1 AND country.code IS NOT NULL),
v AS (SELECT country_code, lower(s.parameter.name) AS parameter, s.latest.value AS value FROM s)
SELECT 2023 AS year, v.country_code, c.name AS country_name, v.parameter,
       round(avg(value), 2) AS average, round(median(value), 2) AS median, round(min(value), 2) AS min,
       round(max(value), 2) AS max, round(stddev_pop(value), 2) AS std, count(*) AS measurement_count,
       'µg/m³' AS unit
FROM v LEFT JOIN countries c ON c.code_iso2 = v.country_code
WHERE v.parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co') AND value IS NOT NULL AND NOT isnan(value)
  AND value BETWEEN 0 AND 5000
GROUP BY v.country_code, c.name, v.parameter
"""

AIR_QUALITY_EXTRACT_JOB_SQL = f"""
WITH top AS ({TOP_STATIONS_PER_COUNTRY_SQL}),
arch AS (SELECT * FROM air_readings WHERE location_id IN (SELECT station_id FROM top)
         AND year BETWEEN 2018 AND 2023 AND month IN (1, 4, 7, 10)),
f AS (SELECT location_id, year, month, file_key,
             dense_rank() OVER (PARTITION BY location_id, year, month ORDER BY file_key) AS fr FROM arch),
sample AS (SELECT a.* FROM arch a WHERE EXISTS (SELECT 1 FROM f WHERE f.location_id = a.location_id
           AND f.year = a.year AND f.month = a.month AND f.file_key = a.file_key AND f.fr <= 5)),
v AS (SELECT r.location_id, s.country_code, r.year, r.month, lower(r.parameter) AS parameter, r.value
      FROM sample r JOIN ({STATION_COUNTRY_SQL}) s ON r.location_id = s.station_id
      WHERE lower(r.parameter) IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')
        AND r.value IS NOT NULL AND NOT isnan(r.value) AND r.value BETWEEN 0 AND 5000),
g AS (SELECT year, country_code, parameter, avg(value) AS m, stddev_pop(value) AS s
      FROM v GROUP BY year, country_code, parameter),
k AS (SELECT v.* FROM v JOIN g USING (year, country_code, parameter) WHERE g.s = 0 OR abs(v.value - g.m) <= 3 * g.s),
p AS (SELECT k.year, k.country_code, c.name AS country_name, k.parameter,
             round(avg(value), 2) AS average, round(median(value), 2) AS median,
             round(min(value), 2) AS min, round(max(value), 2) AS max, round(stddev_pop(value), 2) AS std,
             count(*) AS measurement_count, 'µg/m³' AS unit
      FROM k LEFT JOIN countries c ON c.code_iso2 = k.country_code
      GROUP BY k.year, k.country_code, c.name, k.parameter),
snap AS ({LATEST_SNAPSHOT_STATS_SQL})
SELECT * FROM p WHERE (SELECT count(*) FROM p) >= 20
UNION ALL
SELECT * FROM snap WHERE (SELECT count(*) FROM p) < 20
"""

STATION_ANNUAL_STATS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
g AS (SELECT year, location_id, parameter, avg(value) AS m, stddev_pop(value) AS s
      FROM v GROUP BY year, location_id, parameter),
k AS (SELECT v.* FROM v JOIN g USING (year, location_id, parameter) WHERE g.s = 0 OR abs(v.value - g.m) <= 3 * g.s)
SELECT year, location_id, any_value(country_code) AS country_code, parameter,
       round(avg(value), 2) AS average, round(median(value), 2) AS median, round(min(value), 2) AS min,
       round(max(value), 2) AS max, round(stddev_pop(value), 2) AS std, count(*) AS measurement_count
FROM k GROUP BY year, location_id, parameter
"""

COUNTRY_MEAN_OF_STATIONS_SQL = f"""
SELECT year, country_code, parameter, avg(average) AS mean_of_stations, count(*) AS n_stations,
       sum(measurement_count) AS measurement_count
FROM ({STATION_ANNUAL_STATS_SQL}) GROUP BY year, country_code, parameter
"""

CLIPPING_IMPACT_SQL = f"""
WITH w AS (SELECT r.year, s.country_code, lower(r.parameter) AS parameter, r.value
           FROM air_readings r JOIN ({STATION_COUNTRY_SQL}) s ON r.location_id = s.station_id
           WHERE lower(r.parameter) IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')),
c AS (SELECT year, country_code, parameter, count(*) AS n_raw,
             count(*) FILTER (WHERE NOT coalesce(value IS NOT NULL AND NOT isnan(value)
                                                 AND value BETWEEN 0 AND 5000, false)) AS n_implausible
      FROM w GROUP BY year, country_code, parameter),
v AS (SELECT * FROM w WHERE value IS NOT NULL AND NOT isnan(value) AND value BETWEEN 0 AND 5000),
g AS (SELECT year, country_code, parameter, avg(value) AS m, stddev_pop(value) AS s
      FROM v GROUP BY year, country_code, parameter),
k AS (SELECT v.year, v.country_code, v.parameter, count(*) AS n_kept FROM v JOIN g USING (year, country_code, parameter)
      WHERE g.s = 0 OR abs(v.value - g.m) <= 3 * g.s GROUP BY v.year, v.country_code, v.parameter)
SELECT c.year, c.country_code, c.parameter, c.n_raw, c.n_implausible,
       c.n_raw - c.n_implausible - coalesce(k.n_kept, 0) AS n_clipped, coalesce(k.n_kept, 0) AS n_kept,
       CASE WHEN c.n_raw - c.n_implausible > 0
            THEN 100.0 * (c.n_raw - c.n_implausible - coalesce(k.n_kept, 0)) / (c.n_raw - c.n_implausible) END
         AS pct_clipped
FROM c LEFT JOIN k USING (year, country_code, parameter)
"""

MONTHLY_STATION_STATS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
s AS (SELECT location_id, parameter, year, month, count(*) AS n_readings, round(avg(value), 2) AS mean,
             round(median(value), 2) AS median, round(min(value), 2) AS min, round(max(value), 2) AS max,
             round(stddev_pop(value), 2) AS std
      FROM v GROUP BY location_id, parameter, year, month)
SELECT s.*, CASE WHEN p.annual_limit IS NOT NULL THEN s.mean > p.annual_limit END AS exceeds,
       round(s.mean / p.annual_limit, 2) AS ratio
FROM s LEFT JOIN pollutants p ON p.code = s.parameter
"""


# Numeric rounding as in the SQL store: ties on the decimal value, away from zero.
STATION_COUNTRY_SQL = decimal_rounding_sql(STATION_COUNTRY_SQL)
VALID_READINGS_SQL = decimal_rounding_sql(VALID_READINGS_SQL)
ANNUAL_COUNTRY_STATS_SQL = decimal_rounding_sql(ANNUAL_COUNTRY_STATS_SQL)
STATION_CATALOG_SQL = decimal_rounding_sql(STATION_CATALOG_SQL)
TOP_STATIONS_PER_COUNTRY_SQL = decimal_rounding_sql(TOP_STATIONS_PER_COUNTRY_SQL)
READING_ARCHIVE_SAMPLE_SQL = decimal_rounding_sql(READING_ARCHIVE_SAMPLE_SQL)
LATEST_SNAPSHOT_STATS_SQL = decimal_rounding_sql(LATEST_SNAPSHOT_STATS_SQL)
MONTHLY_STATION_STATS_SQL = decimal_rounding_sql(MONTHLY_STATION_STATS_SQL)
STATION_ANNUAL_STATS_SQL = decimal_rounding_sql(STATION_ANNUAL_STATS_SQL)
COUNTRY_MEAN_OF_STATIONS_SQL = decimal_rounding_sql(COUNTRY_MEAN_OF_STATIONS_SQL)
