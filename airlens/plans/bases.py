"""Country-level wide tables: the common base, analysis table A and fused table B."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.columns import POLLUTANT_CODES, POLLUTION_COLUMNS, pollution_column, upper_bands
from airlens.operators.clean import first_per_key, min_max_index, quality_flags, quantile_classes
from airlens.operators.correlate import pearson_by, with_p_value
from airlens.operators.reshape import pivot_values, to_map
from airlens.plans import dimensions as dims
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, read_panel
from airlens.sources.sinks import publish, write_table
from airlens.sources.stages import table_home
from airlens.sources.tables import path_exists

A_INPUTS = ("air_readings", "station_listings", "countries", "city_records", "indicator_values",
            "indicator_catalog")
ROLLUP_MEASURES = ["n_cities", "urban_population_total", "max_city_population", "mean_city_population",
                   "mean_latitude", "mean_longitude"]

GDP = "ECO.GDPPC.USD"
URBAN = "DEM.URBAN.PCT"
INDUSTRY = "ECO.INDUS.PCT"
FOSSIL = "ENE.FOSSIL.PCT"
LIFE_EXPECTANCY = "HLT.LIFEEXP.YRS"

# Income classes from GDP per head (USD), upper bounds included; 0 and below have none.
INCOME_EDGES = (1045, 4095, 12695)
INCOME_LABELS = ("Faible", "Moyen-inférieur", "Moyen-supérieur", "Élevé")
# Urbanisation classes at the quartiles of the urban population share.
URBAN_LABELS = ("Petite", "Moyenne", "Grande", "Très grande")


def latest_year_rows(panel: DataFrame) -> DataFrame:
    """Panel rows of the table's largest year (a one-row scalar joined by broadcast)."""
    top = panel.agg(F.max("year").alias("_top"))
    return panel.join(F.broadcast(top), F.col("year") == F.col("_top")).drop("_top")


def pollution_wide(panel: DataFrame, period: str = "latest", keys=("country_code",)) -> DataFrame:
    """One pollution_<p> column per pollutant: the latest year's average, or the mean over years ('all')."""
    rows = latest_year_rows(panel) if period == "latest" else panel
    return pivot_values(rows, list(keys), "parameter", "average", POLLUTANT_CODES, name=pollution_column)


def build_common_base(panel: DataFrame, rollup: DataFrame, period: str = "latest") -> DataFrame:
    wide = pollution_wide(panel, period)
    joined = wide.join(rollup, F.upper(wide.country_code) == F.upper(rollup.country_code_iso2))
    out = joined.select("country_code", F.col("country").alias("country_name"), "country_code_iso3",
                        *ROLLUP_MEASURES, *POLLUTION_COLUMNS)
    return quality_flags(out, POLLUTION_COLUMNS)


def common_base(spark: SparkSession, root: str, period: str = "latest", output: str | None = None,
                panel_path: str | None = None) -> DataFrame:
    """Per-country base: pollutant columns for one period joined to the city roll-up, with quality flags.

    The latest-year and all-year bases are written under `output` (by default the job's folder in
    the work folder) and the requested one is returned.
    """
    def build(path):
        panel = read_panel(spark, root, panel_path)
        rollup = dims.city_country_rollup(spark, root)
        if not path:
            return build_common_base(panel, rollup, period)
        # The requested base marks the job as done, so it is written last.
        other = "all" if period == "latest" else "latest"
        if output or not path_exists(spark, f"{path}/common_base_{other}"):
            write_table(build_common_base(panel, rollup, other), f"{path}/common_base_{other}")
        return write_table(build_common_base(panel, rollup, period), f"{path}/common_base_{period}")

    return publish(build, output, table_home(spark, "common_base", root, A_INPUTS[:4]), f"common_base_{period}")


def build_analysis_base(panel: DataFrame, rollup: DataFrame, latest: DataFrame) -> DataFrame:
    wide = pollution_wide(panel, "all", keys=("country_code",))
    names = panel.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    roll = first_per_key(
        rollup.withColumnsRenamed({"country_code_iso2": "_iso2", "country_code_iso3": "_iso3"}),
        ["_iso2"], ["_iso3", "country"], ["_iso3", "n_cities", "urban_population_total"],
    )
    indicators = to_map(latest, ["economy"], "indicator_code", "value", "indicators")
    base = (
        wide.join(names, "country_code")
        .join(roll, F.col("country_code") == F.col("_iso2"), "left")
        .join(indicators, F.upper(F.col("_iso3")) == F.col("economy"), "left")
        .select("country_code", "country_name", F.col("_iso3").alias("country_code_iso3"), "n_cities",
                "urban_population_total", *POLLUTION_COLUMNS,
                F.coalesce("indicators", F.create_map().cast("map<string,double>")).alias("indicators"))
    )
    base = min_max_index(base, POLLUTION_COLUMNS, "pollution_index")
    base = base.withColumn("income_class", upper_bands(F.col("indicators")[GDP], INCOME_EDGES, INCOME_LABELS,
                                                       lower_open_at=0))
    base = quantile_classes(base.withColumn("_urban", F.col("indicators")[URBAN]), "_urban", "urban_class",
                            URBAN_LABELS).drop("_urban")
    return base


def analysis_base(spark: SparkSession, root: str, output: str | None = None,
                  panel_path: str | None = None) -> DataFrame:
    """Wide analysis table A: all-year pollutant means, city roll-up and latest indicators per country.

    Table A is written at `output` (by default the job's folder in the work folder) and read back.
    """
    def build(path):
        panel = read_panel(spark, root, panel_path)
        base = build_analysis_base(panel, dims.city_country_rollup(spark, root),
                                   dims.latest_indicator_values(spark, root))
        return write_table(base, path) if path else base

    return publish(build, output, table_home(spark, "analysis_base", root, A_INPUTS))


def read_analysis_base(spark: SparkSession, root: str) -> DataFrame:
    """Wide table A of root's tables (built once, then reused), for the analyses that read it."""
    return analysis_base(spark, root)


def read_fused_base(spark: SparkSession, root: str) -> DataFrame:
    """Wide table B of root's tables (built once with its side reports, then reused)."""
    return fused_base(spark, root)


def build_fused_base(common: DataFrame, themes: DataFrame) -> DataFrame:
    per_economy = themes.groupBy("economy").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.col("value").cast("double")))).alias("features"),
        F.count_distinct("theme").alias("themes_filled"),
    )
    joined = common.join(per_economy, F.upper(common.country_code_iso3) == per_economy.economy, "left")
    return joined.select(
        *common.columns,
        F.coalesce("features", F.create_map().cast("map<string,double>")).alias("features"),
        F.coalesce("themes_filled", F.lit(0)).cast("int").alias("themes_filled"),
    )


def fused_base(spark: SparkSession, root: str, output: str | None = None, panel_path: str | None = None) -> DataFrame:
    """Wide table B: latest-year common base with every theme's filtered indicator means.

    Table B is written at `output` (by default the job's folder in the work folder) with,
    beside it, the theme completeness report, the pairwise correlation table and its summary.
    """
    def build(path):
        common = build_common_base(read_panel(spark, root, panel_path), dims.city_country_rollup(spark, root),
                                   "latest")
        fused = build_fused_base(common, dims.theme_indicator_means(spark, root))
        if not path:
            return fused
        from airlens.plans import correlations, profiles

        out = path.rstrip("/")
        written = write_table(fused, f"{out}/fused_base")
        write_table(profiles.theme_completeness_of(written, dims.theme_indicator_means(spark, root)),
                    f"{out}/theme_completeness")
        pairs = write_table(correlations.pearson_pairwise_of(written), f"{out}/pearson_pairwise")
        write_table(correlations.correlation_summary_of(pairs), f"{out}/correlation_summary")
        return written

    home = table_home(spark, "fused_base", root, A_INPUTS)
    if output is None and home is not None and path_exists(spark, f"{home}/correlation_summary"):
        return spark.read.parquet(f"{home}/fused_base")
    return publish(build, output, home, "correlation_summary")


def theme_correlations(common: DataFrame, themes: DataFrame, min_n: int = 10) -> DataFrame:
    """Per theme, listwise Pearson r of each pollution column with each of the theme's indicators."""
    n_cols = themes.groupBy("theme").agg(F.count_distinct("indicator_code").alias("_ncols"))
    have = themes.groupBy("theme", "economy").agg(F.count("*").alias("_nhave"))
    complete_econ = have.join(n_cols, "theme").where(F.col("_nhave") == F.col("_ncols")).select("theme", "economy")
    base = common.where(F.greatest(*[F.col(c).isNull() for c in POLLUTION_COLUMNS]) == F.lit(False)).select(
        F.upper("country_code_iso3").alias("economy"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in POLLUTION_COLUMNS]),
                                    F.array(*[F.col(c) for c in POLLUTION_COLUMNS]))).alias("pollutant", "x"),
    )
    pairs = themes.join(complete_econ, ["theme", "economy"], "left_semi").join(base, "economy")
    r = pearson_by(pairs, ["theme", "pollutant", "indicator_code"], "x", "value")
    r = with_p_value(r.where((F.col("n") >= min_n) & F.col("r").isNotNull()))
    return r.select("theme", "pollutant", "indicator_code", "r", "p_value", "n",
                    (F.col("p_value") < 0.05).alias("significant"))


def theme_correlation_job(spark: SparkSession, root: str, output: str | None = None,
                          panel_path: str | None = None) -> DataFrame:
    """Per theme: filter, pivot, join to the base and correlate each pollutant with each indicator, listwise.

    Each theme's wide table and the correlation table are written under `output` (by default
    the job's folder in the work folder).
    """
    def build(path):
        common = build_common_base(read_panel(spark, root, panel_path), dims.city_country_rollup(spark, root),
                                   "latest")
        themes = dims.theme_indicator_means(spark, root)
        result = theme_correlations(common, themes)
        if not path:
            return result
        for theme in dims.THEME_PREFIXES:
            cols = sorted(r.column_name for r in themes.where(F.col("theme") == theme)
                          .select("column_name").distinct().collect())
            wide = pivot_values(themes.where(F.col("theme") == theme), ["economy"], "column_name", "value", cols)
            write_table(wide, f"{path}/wide_{theme}")
        return write_table(result, f"{path}/correlations")

    return publish(build, output, table_home(spark, "theme_correlation_job", root, A_INPUTS), "correlations")


# Reference SQL (DuckDB dialect) over the landed tables registered under their names.

def _pivot_sql(source: str) -> str:
    cols = ", ".join(f"avg(CASE WHEN parameter = '{p}' THEN average END) AS pollution_{p}" for p in POLLUTANT_CODES)
    return f"SELECT country_code, {cols} FROM {source} GROUP BY country_code"


_N_POLL_SQL = " + ".join(f"CAST(pollution_{p} IS NOT NULL AS INTEGER)" for p in POLLUTANT_CODES)


def _common_base_sql(period: str) -> str:
    rows = ("(SELECT * FROM panel WHERE year = (SELECT max(year) FROM panel))" if period == "latest" else "panel")
    return f"""
WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL}),
w AS ({_pivot_sql(rows)}),
r AS ({dims.CITY_COUNTRY_ROLLUP_SQL}),
j AS (SELECT w.country_code, r.country AS country_name, r.country_code_iso3, r.n_cities, r.urban_population_total,
             r.max_city_population, r.mean_city_population, r.mean_latitude, r.mean_longitude,
             {", ".join(f"w.pollution_{p}" for p in POLLUTANT_CODES)}
      FROM w JOIN r ON upper(w.country_code) = upper(r.country_code_iso2))
SELECT *, {_N_POLL_SQL} AS n_pollutants, ({_N_POLL_SQL}) = 6 AS complete,
       CAST({_N_POLL_SQL} >= 3 AS INTEGER) + CAST(urban_population_total IS NOT NULL AS INTEGER)
         + CAST(n_cities IS NOT NULL AS INTEGER) AS quality_score
FROM j
"""


COMMON_BASE_SQL = _common_base_sql("latest")
COMMON_BASE_ALL_YEARS_SQL = _common_base_sql("all")

_INDEX_TERMS = [f"CASE WHEN mx_{p} <> mn_{p} THEN (pollution_{p} - mn_{p}) / (mx_{p} - mn_{p}) END"
                for p in POLLUTANT_CODES]

ANALYSIS_BASE_SQL = f"""
WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL}),
w AS ({_pivot_sql("panel")}),
names AS (SELECT country_code, min(country_name) AS country_name FROM panel GROUP BY country_code),
r0 AS (SELECT country_code_iso2 AS iso2, country_code_iso3 AS iso3, country, n_cities,
              urban_population_total FROM ({dims.CITY_COUNTRY_ROLLUP_SQL})),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso2 ORDER BY iso3, country) AS rn FROM r0)
      WHERE rn = 1),
li AS (SELECT economy, map_from_entries(list({{'k': indicator_code, 'v': value}})) AS indicators
       FROM ({dims.LATEST_INDICATOR_VALUES_SQL}) GROUP BY economy),
b AS (SELECT w.country_code, names.country_name, r.iso3 AS country_code_iso3, r.n_cities, r.urban_population_total,
             {", ".join(f"w.pollution_{p}" for p in POLLUTANT_CODES)},
             coalesce(li.indicators, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS indicators
      FROM w JOIN names USING (country_code)
      LEFT JOIN r ON w.country_code = r.iso2
      LEFT JOIN li ON li.economy = upper(r.iso3)),
mm AS (SELECT {", ".join(f"min(pollution_{p}) AS mn_{p}, max(pollution_{p}) AS mx_{p}" for p in POLLUTANT_CODES)}
       FROM b),
q AS (SELECT quantile_cont(indicators['{GDP}'], 0) AS _z,
             quantile_cont(indicators['{URBAN}'], [0.25, 0.5, 0.75]) AS e, count(indicators['{URBAN}']) AS nu FROM b),
x AS (SELECT b.*, ({" + ".join(f"coalesce({t}, 0)" for t in _INDEX_TERMS)})
                  / nullif({" + ".join(f"CAST(({t}) IS NOT NULL AS INTEGER)" for t in _INDEX_TERMS)}, 0)
                  AS pollution_index,
             q.e, q.nu FROM b, mm, q)
SELECT country_code, country_name, country_code_iso3, n_cities, urban_population_total,
       {", ".join(f"pollution_{p}" for p in POLLUTANT_CODES)}, indicators, pollution_index,
       CASE WHEN indicators['{GDP}'] IS NULL OR indicators['{GDP}'] <= 0 THEN NULL
            WHEN indicators['{GDP}'] <= 1045 THEN 'Faible' WHEN indicators['{GDP}'] <= 4095 THEN 'Moyen-inférieur'
            WHEN indicators['{GDP}'] <= 12695 THEN 'Moyen-supérieur' ELSE 'Élevé' END AS income_class,
       CASE WHEN indicators['{URBAN}'] IS NULL OR nu < 4 OR len(list_distinct(e)) < 3 THEN NULL
            WHEN indicators['{URBAN}'] <= e[1] THEN 'Petite' WHEN indicators['{URBAN}'] <= e[2] THEN 'Moyenne'
            WHEN indicators['{URBAN}'] <= e[3] THEN 'Grande' ELSE 'Très grande' END AS urban_class
FROM x
"""

FUSED_BASE_SQL = f"""
WITH c AS ({COMMON_BASE_SQL}),
t AS ({dims.THEME_INDICATOR_MEANS_SQL}),
f AS (SELECT economy, map_from_entries(list({{'k': column_name, 'v': value}})) AS features,
             count(DISTINCT theme) AS themes_filled FROM t GROUP BY economy)
SELECT c.*, coalesce(f.features, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS features,
       CAST(coalesce(f.themes_filled, 0) AS INTEGER) AS themes_filled
FROM c LEFT JOIN f ON upper(c.country_code_iso3) = f.economy
"""
