"""The indicator store's load rules and the integrity checks of the stored tables.

Loads are table transforms: an upsert is a full outer join of the target with
the winning revision per key (chosen by one max_by aggregate, so arrival order
never matters), written as a new snapshot beside the old one, never over the
path being read.  Integrity rules are conditional counts and anti joins, one
aggregate per rule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.columns import decimal_rounding_sql, round_half_away
from airlens.plans import dimensions as dims
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, read_panel
from airlens.sources.sinks import publish, write_table
from airlens.sources.stages import table_home
from airlens.sources.tables import (CITIES, COUNTRIES, INDICATOR_CATALOG, INDICATOR_REVISIONS, INDICATOR_VALUES,
                                    POLLUTANTS, READINGS, STATIONS, load)

KEY = ["economy", "year", "indicator_code"]
STORE_COLUMNS = ["economy", "year", "indicator_code", "indicator_name", "value", "is_estimate", "updated_at"]
REVISION_YEARS = (2000, 2030)
UPSERT_INPUTS = (INDICATOR_VALUES, INDICATOR_REVISIONS, COUNTRIES)
CHECKED_TABLES = (READINGS, STATIONS, CITIES, INDICATOR_REVISIONS, COUNTRIES, INDICATOR_CATALOG)


def indicator_target(spark: SparkSession, root: str) -> DataFrame:
    """The stored indicator table before any revision: long values of known countries, never revised."""
    iso3 = load(spark, root, COUNTRIES).select(F.col("code_iso3").alias("economy"))
    long = dims.indicator_long(spark, root).join(iso3, "economy", "left_semi")
    return long.select("economy", "year", "indicator_code", "indicator_name", "value",
                       F.lit(None).cast("boolean").alias("is_estimate"),
                       F.lit(None).cast("timestamp").alias("updated_at"))


def eligible_revisions(revisions: DataFrame, countries: DataFrame) -> DataFrame:
    """Revisions of known countries (code trimmed and upper-cased) in the accepted years; repeats do not matter to pick_revision."""
    iso3 = countries.select(F.col("code_iso3").alias("economy"))
    r = revisions.withColumn("economy", F.upper(F.trim("economy")))
    return r.join(iso3, "economy", "left_semi").where(F.col("year").between(*REVISION_YEARS))


def pick_revision(revisions: DataFrame, latest: bool = True) -> DataFrame:
    """One revision per key: the latest by (published_at, revision_id), or the earliest (lowest id on ties)."""
    order = F.struct("published_at", "revision_id")
    row = F.struct("value", "is_estimate", "published_at", "revision_id")
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return revisions.groupBy(*KEY).agg(pick.alias("_r")).select(*KEY, "_r.*")


def upsert(target: DataFrame, winners: DataFrame) -> DataFrame:
    """New keys inserted; existing keys take the revision's value, estimate flag and time; names kept."""
    t = target.alias("t")
    u = winners.alias("u")
    j = t.join(u, KEY, "full_outer")
    has_u = F.col("u.revision_id").isNotNull()
    return j.select(*KEY, F.col("t.indicator_name").alias("indicator_name"),
                    F.when(has_u, F.col("u.value")).otherwise(F.col("t.value")).alias("value"),
                    F.when(has_u, F.col("u.is_estimate")).otherwise(F.col("t.is_estimate")).alias("is_estimate"),
                    F.when(has_u, F.col("u.published_at")).otherwise(F.col("t.updated_at")).alias("updated_at"))


def insert_if_absent(target: DataFrame, first: DataFrame) -> DataFrame:
    """Target rows unchanged; keys absent from it added from their earliest revision."""
    added = first.join(target.select(*KEY), KEY, "left_anti").select(
        *KEY, F.lit(None).cast("string").alias("indicator_name"), "value", "is_estimate",
        F.col("published_at").alias("updated_at"))
    return target.select(*STORE_COLUMNS).unionByName(added.select(*STORE_COLUMNS))


def indicator_revision_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply indicator revisions as upserts, written as a new snapshot of the indicator table.

    The snapshot goes to `output`, by default a new folder under the job's folder in the work
    folder; the table it was computed from is never overwritten.
    """
    revs = eligible_revisions(load(spark, root, INDICATOR_REVISIONS), load(spark, root, COUNTRIES))
    result = upsert(indicator_target(spark, root), pick_revision(revs, latest=True)).select(*STORE_COLUMNS)
    home = table_home(spark, "indicator_revision_upsert", root, UPSERT_INPUTS)
    output = output or (f"{home}/snapshot-{uuid.uuid4().hex[:12]}" if home else None)
    return write_table(result, output) if output else result


def indicator_insert_if_absent(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load indicator revisions where existing rows win: only keys not yet present are added."""
    revs = eligible_revisions(load(spark, root, INDICATOR_REVISIONS), load(spark, root, COUNTRIES))
    result = insert_if_absent(indicator_target(spark, root), pick_revision(revs, latest=False))
    return write_table(result, output) if output else result


def resolve_indicator_keys(spark: SparkSession, root: str) -> DataFrame:
    """Swap natural codes in revisions for dimension keys; rows with unknown codes vanish."""
    c = load(spark, root, COUNTRIES).select(F.col("code_iso3").alias("_iso3"), F.col("code_iso2").alias("country_code"),
                                            "region_code")
    cat = load(spark, root, INDICATOR_CATALOG).select("indicator_code", "theme")
    r = load(spark, root, INDICATOR_REVISIONS).withColumn("_iso3", F.upper(F.trim("economy")))
    return r.join(c, "_iso3").join(cat, "indicator_code").select(
        "revision_id", "country_code", "region_code", "indicator_code", "theme", "year", "value", "is_estimate",
        "published_at")


# --- integrity checks ---------------------------------------------------------------------------------------

def panel_exceedance_flags(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with a flag for exceeding the annual limit and the ratio to it."""
    lim = load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"), "annual_limit")
    j = read_panel(spark, root).join(lim, "parameter", "left")
    has = F.col("annual_limit").isNotNull()
    return j.select("year", "country_code", "parameter", "average",
                    F.when(has, F.col("average") > F.col("annual_limit")).alias("exceeds"),
                    F.when(has, round_half_away(F.col("average") / F.col("annual_limit"), 2)).alias("ratio"))


def _rule(name: str, offending: DataFrame, key: Column, count: Column | None = None) -> DataFrame:
    agg = offending.agg((count if count is not None else F.count("*")).cast("long").alias("violations"),
                        F.min(key).cast("string").alias("sample_key"))
    return agg.select(F.lit(name).alias("rule"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
                      "sample_key")


def constraint_violations(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Report of rows breaking the store's declared constraints, per table and rule (zero counts included).

    The report is written at `output` (by default the job's folder in the work folder).
    """
    readings = load(spark, root, READINGS)
    stations = load(spark, root, STATIONS)
    cities = load(spark, root, CITIES)
    revs = load(spark, root, INDICATOR_REVISIONS)
    iso3 = load(spark, root, COUNTRIES).select(F.col("code_iso3").alias("_e"))
    codes = load(spark, root, INDICATOR_CATALOG).select("indicator_code")
    station_ids = stations.select(F.col("station_id").alias("location_id")).distinct()
    dup_stations = stations.groupBy("station_id").agg(F.count("*").alias("_c")).where(F.col("_c") > 1)
    dup_cities = cities.groupBy("city", "iso2").agg(F.count("*").alias("_c")).where(F.col("_c") > 1)
    rules = [
        _rule("readings_month", readings.where(~F.col("month").between(1, 12)), F.col("location_id")),
        _rule("readings_unknown_station", readings.join(station_ids, "location_id", "left_anti"), F.col("location_id")),
        _rule("station_duplicate_id", dup_stations, F.col("station_id"), F.sum(F.col("_c") - 1)),
        _rule("city_duplicate_pair", dup_cities, F.concat_ws("|", "city", "iso2"), F.sum(F.col("_c") - 1)),
        _rule("revision_year", revs.where(~F.col("year").between(*REVISION_YEARS)), F.col("revision_id")),
        _rule("revision_unknown_economy",
              revs.withColumn("_e", F.upper(F.trim("economy"))).join(iso3, "_e", "left_anti"), F.col("revision_id")),
        _rule("revision_unknown_indicator", revs.join(codes, "indicator_code", "left_anti"), F.col("revision_id")),
        _rule("revision_null_value", revs.where(F.col("value").isNull()), F.col("revision_id")),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return publish(lambda path: write_table(out, path) if path else out, output,
                   table_home(spark, "constraint_violations", root, CHECKED_TABLES))


def prune_orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Drop readings whose station is not in the catalog, as a cascading delete would."""
    ids = load(spark, root, STATIONS).select(F.col("station_id").alias("location_id"))
    return load(spark, root, READINGS).join(ids, "location_id", "left_semi")


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys each side loses in the country joins, and catalog codes absent from the data."""
    panel = read_panel(spark, root).select(F.upper("country_code").alias("key_value")).distinct()
    cities = dims.city_country_rollup(spark, root).select(F.upper("country_code_iso2").alias("key_value")).distinct()
    economies = dims.indicator_long(spark, root).select(F.col("economy").alias("key_value")).distinct()
    iso3 = load(spark, root, COUNTRIES).select(F.col("code_iso3").alias("key_value"))
    catalog = load(spark, root, INDICATOR_CATALOG).select(F.col("indicator_code").alias("key_value")).distinct()
    data_codes = load(spark, root, INDICATOR_VALUES).select(F.col("indicator_code").alias("key_value"))

    def lost(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.where(F.col("key_value").isNotNull()).join(right, "key_value", "left_anti").select(
            F.lit(name).alias("check"), "key_value")

    return (lost("panel_not_in_cities", panel, cities).unionByName(lost("cities_not_in_panel", cities, panel))
            .unionByName(lost("indicators_not_in_countries", economies, iso3))
            .unionByName(lost("catalog_not_in_data", catalog, data_codes)))


def integrity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count against distinct natural-key count for the panel, the indicator table and the stations."""
    def count(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return df.agg(F.count("*").alias("n_rows"), F.count_distinct(F.struct(*keys)).alias("n_keys")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("duplicates"))

    return (count("panel", read_panel(spark, root), ["year", "country_code", "parameter"])
            .unionByName(count("indicators", load(spark, root, INDICATOR_VALUES), ["economy", "indicator_code"]))
            .unionByName(count("stations", load(spark, root, STATIONS), ["station_id"])))


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

_TARGET_SQL = f"""(SELECT economy, year, indicator_code, indicator_name, value, CAST(NULL AS BOOLEAN) AS is_estimate,
         CAST(NULL AS TIMESTAMP) AS updated_at FROM ({dims.INDICATOR_LONG_SQL})
  WHERE economy IN (SELECT code_iso3 FROM countries))"""

_ELIGIBLE_SQL = """(SELECT * EXCLUDE (economy), upper(trim(economy)) AS economy
  FROM (SELECT DISTINCT * FROM indicator_revisions)
  WHERE upper(trim(economy)) IN (SELECT code_iso3 FROM countries) AND year BETWEEN 2000 AND 2030)"""

INDICATOR_REVISION_UPSERT_SQL = f"""WITH t AS {_TARGET_SQL},
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY economy, year, indicator_code
                                                  ORDER BY published_at DESC, revision_id DESC) AS rn
                     FROM {_ELIGIBLE_SQL}) WHERE rn = 1)
SELECT coalesce(t.economy, u.economy) AS economy, coalesce(t.year, u.year) AS year,
       coalesce(t.indicator_code, u.indicator_code) AS indicator_code, t.indicator_name,
       CASE WHEN u.revision_id IS NOT NULL THEN u.value ELSE t.value END AS value,
       CASE WHEN u.revision_id IS NOT NULL THEN u.is_estimate ELSE t.is_estimate END AS is_estimate,
       CASE WHEN u.revision_id IS NOT NULL THEN CAST(u.published_at AS TIMESTAMP) ELSE t.updated_at END AS updated_at
FROM t FULL OUTER JOIN u ON t.economy = u.economy AND t.year = u.year AND t.indicator_code = u.indicator_code
"""

INDICATOR_INSERT_IF_ABSENT_SQL = f"""WITH t AS {_TARGET_SQL},
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY economy, year, indicator_code
                                                  ORDER BY published_at, revision_id) AS rn
                     FROM {_ELIGIBLE_SQL}) WHERE rn = 1)
SELECT * FROM t
UNION ALL
SELECT u.economy, u.year, u.indicator_code, NULL, u.value, u.is_estimate, CAST(u.published_at AS TIMESTAMP)
FROM u WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.economy = u.economy AND t.year = u.year
                         AND t.indicator_code = u.indicator_code)
"""

RESOLVE_INDICATOR_KEYS_SQL = """
SELECT r.revision_id, c.code_iso2 AS country_code, c.region_code, r.indicator_code, k.theme, r.year, r.value,
       r.is_estimate, CAST(r.published_at AS TIMESTAMP) AS published_at
FROM indicator_revisions r JOIN countries c ON c.code_iso3 = upper(trim(r.economy))
JOIN indicator_catalog k ON k.indicator_code = r.indicator_code
"""

PANEL_EXCEEDANCE_FLAGS_SQL = f"""WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL})
SELECT p.year, p.country_code, p.parameter, p.average,
       CASE WHEN l.annual_limit IS NOT NULL THEN p.average > l.annual_limit END AS exceeds,
       round(p.average / l.annual_limit, 2) AS ratio
FROM panel p LEFT JOIN pollutants l ON l.code = p.parameter
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'readings_month' AS rule, count(*) AS violations, CAST(min(location_id) AS VARCHAR) AS sample_key
FROM air_readings WHERE month NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'readings_unknown_station', count(*), CAST(min(location_id) AS VARCHAR) FROM air_readings
WHERE location_id NOT IN (SELECT station_id FROM station_listings)
UNION ALL
SELECT 'station_duplicate_id', coalesce(sum(c - 1), 0), CAST(min(station_id) AS VARCHAR)
FROM (SELECT station_id, count(*) AS c FROM station_listings GROUP BY station_id HAVING count(*) > 1)
UNION ALL
SELECT 'city_duplicate_pair', coalesce(sum(c - 1), 0), min(concat_ws('|', city, iso2))
FROM (SELECT city, iso2, count(*) AS c FROM city_records GROUP BY city, iso2 HAVING count(*) > 1)
UNION ALL
SELECT 'revision_year', count(*), CAST(min(revision_id) AS VARCHAR) FROM indicator_revisions
WHERE year NOT BETWEEN 2000 AND 2030
UNION ALL
SELECT 'revision_unknown_economy', count(*), CAST(min(revision_id) AS VARCHAR) FROM indicator_revisions
WHERE upper(trim(economy)) NOT IN (SELECT code_iso3 FROM countries)
UNION ALL
SELECT 'revision_unknown_indicator', count(*), CAST(min(revision_id) AS VARCHAR) FROM indicator_revisions
WHERE indicator_code NOT IN (SELECT indicator_code FROM indicator_catalog)
UNION ALL
SELECT 'revision_null_value', count(*), CAST(min(revision_id) AS VARCHAR) FROM indicator_revisions
WHERE value IS NULL
"""

PRUNE_ORPHAN_READINGS_SQL = """
SELECT * FROM air_readings WHERE location_id IN (SELECT station_id FROM station_listings)
"""

UNMATCHED_KEYS_SQL = f"""WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL}),
p AS (SELECT DISTINCT upper(country_code) AS k FROM panel WHERE country_code IS NOT NULL),
c AS (SELECT DISTINCT upper(country_code_iso2) AS k FROM ({dims.CITY_COUNTRY_ROLLUP_SQL})
      WHERE country_code_iso2 IS NOT NULL),
e AS (SELECT DISTINCT economy AS k FROM ({dims.INDICATOR_LONG_SQL}) WHERE economy IS NOT NULL)
SELECT 'panel_not_in_cities' AS "check", k AS key_value FROM p WHERE k NOT IN (SELECT k FROM c)
UNION ALL SELECT 'cities_not_in_panel', k FROM c WHERE k NOT IN (SELECT k FROM p)
UNION ALL SELECT 'indicators_not_in_countries', k FROM e WHERE k NOT IN (SELECT code_iso3 FROM countries)
UNION ALL SELECT DISTINCT 'catalog_not_in_data', indicator_code FROM indicator_catalog
  WHERE indicator_code NOT IN (SELECT indicator_code FROM indicator_values)
"""

INTEGRITY_COUNTS_SQL = f"""WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL})
SELECT 'panel' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT year, country_code, parameter FROM panel)) AS n_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT year, country_code, parameter FROM panel)) AS duplicates
FROM panel
UNION ALL
SELECT 'indicators', count(*), (SELECT count(*) FROM (SELECT DISTINCT economy, indicator_code FROM indicator_values)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT economy, indicator_code FROM indicator_values))
FROM indicator_values
UNION ALL
SELECT 'stations', count(*), count(DISTINCT station_id), count(*) - count(DISTINCT station_id) FROM station_listings
"""

PANEL_EXCEEDANCE_FLAGS_SQL = decimal_rounding_sql(PANEL_EXCEEDANCE_FLAGS_SQL)
