"""Loading the relational store: nine tables, parents before their children.

A row is loaded when everything it refers to was loaded before and its dates are in range.  Other rows are set aside
with the first reason that applies, so nothing goes missing: offered rows are loaded rows plus rejected ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.plans import dimensions, panel, store
from airlens.sources.sinks import publish, write_table
from airlens.sources.stages import broadcast_if_small, materialize, table_home
from airlens.sources.tables import (CITIES, COUNTRIES, INDICATOR_CATALOG, INDICATOR_REVISIONS, INDICATOR_VALUES, POLLUTANTS,
                                    READINGS, REGIONS, STATIONS, load)

SOURCES = (READINGS, STATIONS, CITIES, COUNTRIES, REGIONS, POLLUTANTS, INDICATOR_CATALOG, INDICATOR_VALUES, INDICATOR_REVISIONS)
PANEL_YEARS = (2015, 2030)
SMALL_PARENT = 5_000_000
TABLES = ("region", "country", "pollutant", "indicator", "city", "station", "station_month", "country_year", "indicator_value")


def known(rows: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """rows with `flag`: whether the parent table has the row's code, ignoring case."""
    codes = parent.select(F.upper(F.col(key).cast("string")).alias("parent_code")).where("parent_code IS NOT NULL").distinct()
    found = rows.join(broadcast_if_small(codes, SMALL_PARENT), F.upper(F.col(column).cast("string")) == F.col("parent_code"), "left")
    return found.withColumn(flag, F.col("parent_code").isNotNull()).drop("parent_code")


class Store:
    """The store's tables under one folder, with rejected rows beside them."""

    def __init__(self, home: str):
        self.home, self.counts = home.rstrip("/"), []

    def add(self, name: str, rows: DataFrame, parents: dict[str, tuple[DataFrame, str]] | None = None, ranges: dict[str, Column] | None = None) -> DataFrame:
        """Load rows into table `name` and return it.

        parents: for each column that refers to another table, that table and its key.  ranges: further conditions by
        the reason that a row fails them; null counts as failed.
        """
        columns, reasons = rows.columns, []
        for column, (parent, key) in (parents or {}).items():
            rows = known(rows, column, parent, key, f"known_{column}")
            reasons.append(F.when(~F.col(f"known_{column}"), F.lit(f"unknown {column}")))
        reasons += [F.when(~F.coalesce(rule, F.lit(False)), F.lit(reason)) for reason, rule in (ranges or {}).items()]
        offered = materialize(rows.select(*columns, F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason")))
        loaded = write_table(offered.where("reason IS NULL").drop("reason"), f"{self.home}/tables/{name}")
        write_table(offered.where("reason IS NOT NULL"), f"{self.home}/rejected/{name}")
        self.counts.append(offered.agg(
            F.lit(name).alias("table_name"), F.lit(TABLES.index(name) + 1).alias("position"), F.count("*").alias("n_source"),
            F.count_if(F.col("reason").isNull()).alias("n_loaded"), F.count("reason").alias("n_rejected")))
        return loaded


def with_known_only(rows: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """rows whose `column` is null where the parent table lacks its code."""
    found = known(rows, column, parent, key, "is_known")
    return found.withColumn(column, F.when(F.col("is_known"), F.col(column))).select(*rows.columns)


def store_load_job(spark: SparkSession, root: str, output: str | None = None, cities_file: str | None = None) -> DataFrame:
    """Load the whole store from the raw tables; returns the report, one row per table.

    Under `output` (by default the job's folder for these inputs) go `tables/<name>`, `rejected/<name>` with a `reason`,
    and `report`.  A country's unknown region and a city's unknown country become null instead of rejecting the row.
    Loading the same input again gives the same store.  `cities_file` names a CSV file to take the cities from.
    """
    def build(home: str) -> DataFrame:
        out = Store(home)
        region = out.add("region", load(spark, root, REGIONS))
        country = out.add("country", with_known_only(load(spark, root, COUNTRIES), "region_code", region, "region_code"))
        pollutant = out.add("pollutant", load(spark, root, POLLUTANTS))
        indicator = out.add("indicator", load(spark, root, INDICATOR_CATALOG))
        out.add("city", with_known_only(dimensions.clean_city_records(spark, root, cities_file), "iso2", country, "code_iso2"))
        station = out.add("station", panel.station_catalog(spark, root), {"country_code": (country, "code_iso2")})
        years = {"year out of range": F.col("year").between(*PANEL_YEARS)}
        measured = {"parameter": (pollutant, "code")}
        out.add("station_month", panel.monthly_station_stats(spark, root), {"location_id": (station, "station_id")} | measured,
                {"month out of range": F.col("month").between(1, 12)} | years)
        out.add("country_year", panel.annual_country_stats(spark, root), {"country_code": (country, "code_iso2")} | measured, years)
        out.add("indicator_value", store.indicator_revision_upsert(spark, root),
                {"economy": (country, "code_iso3"), "indicator_code": (indicator, "indicator_code")},
                {"year out of range": F.col("year").between(*store.REVISION_YEARS)})
        return write_table(reduce(DataFrame.union, out.counts), f"{home}/report")

    return publish(build, output, table_home(spark, "store_load_job", root, SOURCES), "report")


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

_STATION_SQL = f"""(SELECT *, upper(country_code) IN (SELECT upper(code_iso2) FROM countries) AS fits
  FROM ({panel.STATION_CATALOG_SQL}))"""

STORE_LOAD_JOB_SQL = f"""WITH offered AS (
SELECT 'region' AS table_name, 1 AS position, true AS fits FROM geo_regions
UNION ALL SELECT 'country', 2, true FROM countries
UNION ALL SELECT 'pollutant', 3, true FROM pollutants
UNION ALL SELECT 'indicator', 4, true FROM indicator_catalog
UNION ALL SELECT 'city', 5, true FROM ({dimensions.CLEAN_CITY_RECORDS_SQL})
UNION ALL SELECT 'station', 6, fits FROM {_STATION_SQL}
UNION ALL SELECT 'station_month', 7, location_id IN (SELECT station_id FROM {_STATION_SQL} WHERE fits)
    AND parameter IN (SELECT code FROM pollutants) AND month BETWEEN 1 AND 12 AND year BETWEEN 2015 AND 2030
  FROM ({panel.MONTHLY_STATION_STATS_SQL})
UNION ALL SELECT 'country_year', 8, upper(country_code) IN (SELECT upper(code_iso2) FROM countries)
    AND parameter IN (SELECT code FROM pollutants) AND year BETWEEN 2015 AND 2030
  FROM ({panel.ANNUAL_COUNTRY_STATS_SQL})
UNION ALL SELECT 'indicator_value', 9, upper(economy) IN (SELECT upper(code_iso3) FROM countries)
    AND indicator_code IN (SELECT indicator_code FROM indicator_catalog) AND year BETWEEN 2000 AND 2030
  FROM ({store.INDICATOR_REVISION_UPSERT_SQL}))
SELECT table_name, position, count(*) AS n_source, count(*) FILTER (fits) AS n_loaded,
       count(*) FILTER (NOT coalesce(fits, false)) AS n_rejected
FROM offered GROUP BY ALL
"""
