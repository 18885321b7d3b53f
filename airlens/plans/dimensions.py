"""Dimension tables: cleaned cities, their country roll-up, and the indicator panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators.clean import coerce_numeric, first_per_key, zscore_filter
from airlens.operators.reshape import unpivot_years
from airlens.sources.sinks import CSV_FORMAT, read_table_csv
from airlens.sources.tables import CITIES, INDICATOR_CATALOG, INDICATOR_VALUES, load

CITY_COLUMNS = ["id", "city", "city_ascii", "country", "iso2", "iso3", "admin_name", "capital", "lat", "lng",
                "population"]

# City size classes by population, lower bounds included, largest first.
CITY_SIZE_CLASSES = [
    (10_000_000, "megapole"),
    (1_000_000, "metropole"),
    (500_000, "grande_ville"),
    (100_000, "ville_moyenne"),
    (50_000, "petite_ville"),
]
CITY_SIZE_OTHER = "commune"
CITY_SIZE_UNKNOWN = "inconnu"

# Column-name prefix of each indicator theme in the wide tables.
THEME_PREFIXES = {
    "transport": "transport_",
    "energy": "energie_",
    "economy": "eco_",
    "demography": "demo_",
    "health": "sante_",
}

INDICATOR_YEARS = (2018, 2023)


def size_class(population) -> F.Column:
    p = F.col(population)
    expr = F.when(p.isNull(), F.lit(CITY_SIZE_UNKNOWN))
    for bound, label in CITY_SIZE_CLASSES:
        expr = expr.when(p >= bound, F.lit(label))
    return expr.otherwise(F.lit(CITY_SIZE_OTHER))


def clean_cities(raw: DataFrame) -> DataFrame:
    """Parse numbers, keep the smallest id per (city, country), require coordinates, add the size class."""
    parsed = coerce_numeric(raw.select(*CITY_COLUMNS), ["lat", "lng", "population"])
    first = first_per_key(parsed, ["city", "country"], ["id"], [c for c in CITY_COLUMNS if c not in ("city", "country")])
    return (
        first.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .withColumn("size_class", size_class("population"))
        .select(*CITY_COLUMNS, "size_class")
    )


def clean_city_records(spark: SparkSession, root: str, text_file: str | None = None) -> DataFrame:
    """Cleaned cities: numbers parsed, one row per city and country, coordinates required, size class.

    With `text_file` the cities come from that CSV file with its header, in any order of columns the header gives,
    and else from the landed table.  Malformed lines are left out; malformed_lines finds them.
    """
    if text_file is None:
        return clean_cities(load(spark, root, CITIES))
    header = spark.read.options(**CSV_FORMAT).csv(text_file).columns
    return clean_cities(read_table_csv(spark, text_file, header).withColumn("id", F.col("id").try_cast("bigint")))


def rollup_cities(cities: DataFrame) -> DataFrame:
    """Per (country, ISO2, ISO3): city count, urban population and mean coordinates."""
    return (
        cities.where(F.col("country").isNotNull() & F.col("iso2").isNotNull() & F.col("iso3").isNotNull())
        .groupBy("country", "iso2", "iso3")
        .agg(
            F.count("*").alias("n_cities"),
            F.coalesce(F.sum("population"), F.lit(0.0)).alias("urban_population_total"),
            F.max("population").alias("max_city_population"),
            F.avg("population").alias("mean_city_population"),
            F.avg("lat").alias("mean_latitude"),
            F.avg("lng").alias("mean_longitude"),
        )
        .withColumnsRenamed({"iso2": "country_code_iso2", "iso3": "country_code_iso3"})
    )


def city_country_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-country city roll-up, which is also the ISO2–ISO3 bridge."""
    return rollup_cities(clean_city_records(spark, root))


def long_indicators(wide: DataFrame) -> DataFrame:
    """The wide indicator download as one value per (economy, year, indicator)."""
    distinct_rows = wide.dropDuplicates()
    long = unpivot_years(
        distinct_rows.withColumn("economy", F.upper(F.trim("economy"))),
        ["economy", "indicator_code", "indicator_name"],
    )
    return long.groupBy("economy", "year", "indicator_code").agg(
        F.min("indicator_name").alias("indicator_name"), F.avg("value").alias("value")
    ).select("economy", F.col("year").cast("int").alias("year"), "indicator_code", "indicator_name", "value")


def indicator_long(spark: SparkSession, root: str) -> DataFrame:
    """Indicator download reshaped to long form."""
    return long_indicators(load(spark, root, INDICATOR_VALUES))


def filter_indicators(long: DataFrame, years=INDICATOR_YEARS, k: float = 3.0, min_n: int = 5) -> DataFrame:
    """Years in range, then per indicator drop values with |z| ≥ k over all economies and years."""
    in_years = long.where(F.col("year").between(*years))
    return zscore_filter(in_years, ["indicator_code"], "value", k, min_n)


def indicator_zscore_filter(spark: SparkSession, root: str) -> DataFrame:
    """Indicator values with outliers removed per indicator by a 3-sigma z-score rule."""
    return filter_indicators(indicator_long(spark, root))


def theme_means(filtered: DataFrame, catalog: DataFrame, theme: str | None = None) -> DataFrame:
    """Per (theme, economy, indicator): mean over the years, named with the theme's column prefix."""
    prefixes = F.create_map(*[x for kv in THEME_PREFIXES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    cat = catalog.select("indicator_code", "theme")
    if theme is not None:
        cat = cat.where(F.col("theme") == theme)
    joined = filtered.join(cat, "indicator_code")
    return (
        joined.groupBy("theme", "economy", "indicator_code").agg(F.avg("value").alias("value"))
        .withColumn("column_name", F.concat(prefixes[F.col("theme")], F.regexp_replace("indicator_code", r"\.", "_")))
        .select("theme", "economy", "indicator_code", "column_name", "value")
    )


def theme_indicator_means(spark: SparkSession, root: str, theme: str | None = None) -> DataFrame:
    """Per theme, each economy's mean over the years of each filtered indicator."""
    return theme_means(indicator_zscore_filter(spark, root), load(spark, root, INDICATOR_CATALOG), theme)


def latest_values(long: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each (economy, indicator)'s value at its largest year with a value, with catalog labels."""
    latest = long.where(F.col("value").isNotNull()).groupBy("economy", "indicator_code").agg(
        F.max_by(F.struct("year", "value"), "year").alias("_l")
    ).select("economy", "indicator_code", "_l.year", "_l.value")
    labels = catalog.select("indicator_code", "indicator_name", "theme")
    return latest.join(labels, "indicator_code", "left").select(
        "economy", "indicator_code", "year", "value", "indicator_name", "theme")


def latest_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Each economy's most recent non-null value of each indicator, with labels."""
    return latest_values(indicator_long(spark, root), load(spark, root, INDICATOR_CATALOG))


# Reference SQL (DuckDB dialect) over the landed tables registered under their names.

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


CLEAN_CITY_RECORDS_SQL = f"""
WITH p AS (SELECT id, city, city_ascii, country, iso2, iso3, admin_name, capital,
                  {_parse_sql('lat')} AS lat, {_parse_sql('lng')} AS lng, {_parse_sql('population')} AS population
           FROM city_records),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY id) AS rn FROM p) WHERE rn = 1)
SELECT id, city, city_ascii, country, iso2, iso3, admin_name, capital, lat, lng, population,
       CASE WHEN population IS NULL THEN 'inconnu' WHEN population >= 10000000 THEN 'megapole'
            WHEN population >= 1000000 THEN 'metropole' WHEN population >= 500000 THEN 'grande_ville'
            WHEN population >= 100000 THEN 'ville_moyenne' WHEN population >= 50000 THEN 'petite_ville'
            ELSE 'commune' END AS size_class
FROM f WHERE lat IS NOT NULL AND lng IS NOT NULL
"""

CITY_COUNTRY_ROLLUP_SQL = f"""
SELECT country, iso2 AS country_code_iso2, iso3 AS country_code_iso3, count(*) AS n_cities,
       coalesce(sum(population), 0) AS urban_population_total, max(population) AS max_city_population,
       avg(population) AS mean_city_population, avg(lat) AS mean_latitude, avg(lng) AS mean_longitude
FROM ({CLEAN_CITY_RECORDS_SQL})
WHERE country IS NOT NULL AND iso2 IS NOT NULL AND iso3 IS NOT NULL
GROUP BY country, iso2, iso3
"""

INDICATOR_LONG_SQL = """
WITH d AS (SELECT DISTINCT * FROM indicator_values),
u AS (UNPIVOT (SELECT upper(trim(economy)) AS economy, indicator_code, indicator_name,
                      YR2018, YR2019, YR2020, YR2021, YR2022, YR2023 FROM d)
      ON YR2018, YR2019, YR2020, YR2021, YR2022, YR2023 INTO NAME yr VALUE value)
SELECT economy, CAST(substr(yr, 3) AS INTEGER) AS year, indicator_code, min(indicator_name) AS indicator_name,
       avg(value) AS value
FROM u WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY economy, yr, indicator_code
"""

INDICATOR_ZSCORE_FILTER_SQL = f"""
WITH l AS (SELECT * FROM ({INDICATOR_LONG_SQL}) WHERE year BETWEEN 2018 AND 2023),
g AS (SELECT indicator_code, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s FROM l GROUP BY indicator_code)
SELECT l.* FROM l JOIN g USING (indicator_code)
WHERE g.n < 5 OR g.s = 0 OR abs((l.value - g.m) / g.s) < 3
"""

THEME_INDICATOR_MEANS_SQL = f"""
SELECT c.theme, f.economy, f.indicator_code,
       CASE c.theme WHEN 'transport' THEN 'transport_' WHEN 'energy' THEN 'energie_' WHEN 'economy' THEN 'eco_'
                    WHEN 'demography' THEN 'demo_' WHEN 'health' THEN 'sante_' END
         || replace(f.indicator_code, '.', '_') AS column_name,
       avg(f.value) AS value
FROM ({INDICATOR_ZSCORE_FILTER_SQL}) f JOIN indicator_catalog c USING (indicator_code)
GROUP BY c.theme, f.economy, f.indicator_code
"""

LATEST_INDICATOR_VALUES_SQL = f"""
SELECT l.economy, l.indicator_code, l.year, l.value, c.indicator_name, c.theme
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY economy, indicator_code ORDER BY year DESC) AS rn
                     FROM ({INDICATOR_LONG_SQL}) WHERE value IS NOT NULL) WHERE rn = 1) l
LEFT JOIN indicator_catalog c USING (indicator_code)
"""
