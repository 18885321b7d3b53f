"""Threshold reports over the country panel: the store's views, functions and report queries.

Every report reads the panel (a few rows per country, year and pollutant) and
the small dimension tables.  Dimension joins are left to Spark, which
broadcasts a side once it has measured it; "latest year" scalars are one-row
aggregates joined back; correlated "first / last value" lookups are written as
min_by / max_by aggregates so that every key is answered in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.columns import decimal_rounding_sql, round_half_away
from airlens.plans import dimensions as dims
from airlens.plans.bases import FOSSIL, GDP, INDUSTRY, LIFE_EXPECTANCY, URBAN
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, STATION_CATALOG_SQL, read_panel, station_catalog
from airlens.sources.sinks import write_table_csv
from airlens.sources.stages import table_home
from airlens.sources.tables import COUNTRIES, INDICATOR_VALUES, POLLUTANTS, READINGS, REGIONS, STATIONS, load

PM25 = "pm25"
NO2 = "no2"

# Alert levels of the limit-ratio view, by multiple of the annual limit (upper bound included).
LEVELS_VIEW = ((1, "Conforme"), (2, "Dépassement modéré"), (5, "Dépassement important"))
LEVEL_VIEW_TOP = "Dépassement critique"
# Alert levels of the most-polluted report.
LEVELS_REPORT = ((1, "Conforme OMS"), (3, "Dépassement modéré"), (10, "Dépassement élevé"))
LEVEL_REPORT_TOP = "Dépassement critique"
# Trend classes of the evolution reports.
IMPROVING, WORSENING, STABLE = "Amélioration", "Dégradation", "Stable"


def _limit_levels(value: Column, limit: Column, levels, top: str) -> Column:
    expr = F.when(limit.isNull() | value.isNull(), None)
    for factor, label in levels:
        expr = expr.when(value <= limit * factor, F.lit(label))
    return expr.otherwise(F.lit(top))


def _ratio_class(first: Column, last: Column, low: float, high: float) -> Column:
    return F.when(last < first * low, F.lit(IMPROVING)).when(last > first * high, F.lit(WORSENING)).otherwise(
        F.lit(STABLE))


def _latest_year_rows(df: DataFrame) -> DataFrame:
    top = df.agg(F.max("year").alias("_top"))
    return df.join(F.broadcast(top), F.col("year") == F.col("_top")).drop("_top")


def _countries(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, COUNTRIES)


def _limits(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"), "annual_limit")


def _region_names(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, REGIONS).select("region_code", F.col("name").alias("region_name"))


def country_indicators(spark: SparkSession, root: str, codes: Sequence[str]) -> DataFrame:
    """indicator_long rows of the listed codes, keyed by the country's ISO2 code (economy = its ISO3)."""
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("code_iso3").alias("economy"))
    rows = dims.indicator_long(spark, root).where(F.col("indicator_code").isin(list(codes)))
    return rows.join(c, "economy").select("country_code", "year", "indicator_code", "value")


def latest_country_indicators(spark: SparkSession, root: str, codes: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per country (ISO2), each listed indicator's value at its largest year, one column per code."""
    rows = country_indicators(spark, root, codes)
    latest = rows.groupBy("country_code", "indicator_code").agg(F.max_by("value", "year").alias("value"))
    wide = latest.groupBy("country_code").pivot("indicator_code", list(codes)).agg(F.first("value"))
    return wide.select("country_code", *[F.col(f"`{c}`").alias(n) for c, n in zip(codes, names)])


def same_year_indicators(spark: SparkSession, root: str, codes: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per (country ISO2, year), the listed indicators' values, one column per code."""
    rows = country_indicators(spark, root, codes)
    wide = rows.groupBy("country_code", "year").pivot("indicator_code", list(codes)).agg(F.first("value"))
    return wide.select("country_code", "year", *[F.col(f"`{c}`").alias(n) for c, n in zip(codes, names)])


# --- views -----------------------------------------------------------------------------------------------

def pollution_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Panel joined to country, region and pollutant; the limit ratio shown only when exceeded."""
    p = read_panel(spark, root)
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("name").alias("_cname"),
                                       "region_code")
    lim = _limits(spark, root)
    j = p.join(c, "country_code").join(lim, "parameter").join(_region_names(spark, root), "region_code", "left")
    ratio = F.when(F.col("average") > F.col("annual_limit"), round_half_away(F.col("average") / F.col("annual_limit"), 1))
    return j.select("country_code", F.col("_cname").alias("country_name"), "region_name", "parameter", "year",
                    "average", "median", "min", "max", "std", "measurement_count", "annual_limit",
                    ratio.alias("ratio"))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every country with its station, measurement and year counts and year span (each child aggregated first)."""
    c = _countries(spark, root)
    stations = station_catalog(spark, root).groupBy("country_code").agg(
        F.count_distinct("station_id").alias("n_stations"))
    measures = read_panel(spark, root).groupBy("country_code").agg(
        F.count("*").alias("n_measures"), F.count_distinct("year").alias("n_years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    j = (c.select(F.col("code_iso2").alias("country_code"), F.col("name").alias("country_name"), "region_code")
         .join(_region_names(spark, root), "region_code", "left")
         .join(stations, "country_code", "left").join(measures, "country_code", "left"))
    return j.select("country_code", "country_name", "region_name",
                    F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
                    F.coalesce("n_measures", F.lit(0)).cast("long").alias("n_measures"),
                    F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"),
                    F.col("first_year").cast("int"), F.col("last_year").cast("int"))


def exceedance_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per panel row with a limit: percent of the limit and its alert level."""
    j = read_panel(spark, root).join(_limits(spark, root), "parameter").where(
        F.col("annual_limit").isNotNull() & F.col("average").isNotNull())
    return j.select("country_code", "parameter", "year", "average",
                    round_half_away(100 * F.col("average") / F.col("annual_limit"), 1).alias("pct_of_limit"),
                    _limit_levels(F.col("average"), F.col("annual_limit"), LEVELS_VIEW, LEVEL_VIEW_TOP).alias("level"))


def measure_indicator_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null pollution value matched with every non-null indicator value of the same country and year."""
    p = read_panel(spark, root).where(F.col("average").isNotNull())
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("code_iso3").alias("economy"))
    il = dims.indicator_long(spark, root).where(F.col("value").isNotNull())
    return p.join(c, "country_code").join(il, ["economy", "year"]).select(
        "country_code", "year", "parameter", "average", "indicator_code", "value")


# --- store functions ---------------------------------------------------------------------------------------

def lookup_requests(spark: SparkSession, root: str, years: Sequence[int] = range(2018, 2024)) -> DataFrame:
    """Every country's ISO2 and ISO3 code with every pollutant and year."""
    c = _countries(spark, root)
    codes = c.select(F.explode(F.array("code_iso2", "code_iso3")).alias("code")).where(F.col("code").isNotNull())
    params = load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"))
    yrs = spark.range(min(years), max(years) + 1).select(F.col("id").cast("int").alias("year"))
    return codes.crossJoin(params).crossJoin(yrs)


def lookup_mean_of(panel: DataFrame, countries: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean for each (code, parameter, year) request; the code may be ISO2 or ISO3 (an alias table, no OR join)."""
    aliases = countries.select(F.explode(F.array("code_iso2", "code_iso3")).alias("_alias"),
                               F.col("code_iso2").alias("country_code"))
    facts = panel.join(aliases, "country_code").select("_alias", "parameter", "year", "average")
    r = requests.withColumn("_alias", F.upper("code"))
    return r.join(facts, ["_alias", "parameter", "year"], "left").select("code", "parameter", "year", "average")


def lookup_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean for requested (country code, pollutant, year) triples; the code may be ISO2 or ISO3."""
    return lookup_mean_of(read_panel(spark, root), _countries(spark, root), lookup_requests(spark, root))


def exceedance_counts(spark: SparkSession, root: str, parameter: str | None = None,
                      year: int | None = None) -> DataFrame:
    """Per (pollutant with a limit, panel year): countries measured, compliant, exceeding and percent exceeding."""
    p = read_panel(spark, root)
    lim = _limits(spark, root).where(F.col("annual_limit").isNotNull())
    years = p.select("year").distinct()
    grid = lim.crossJoin(years)
    if parameter is not None:
        grid = grid.where(F.col("parameter") == parameter)
    if year is not None:
        grid = grid.where(F.col("year") == year)
    facts = p.where(F.col("average").isNotNull()).join(lim, "parameter").groupBy("parameter", "year").agg(
        F.count_distinct("country_code").alias("total"),
        F.count_distinct(F.when(F.col("average") <= F.col("annual_limit"), F.col("country_code"))).alias("compliant"),
        F.count_distinct(F.when(F.col("average") > F.col("annual_limit"), F.col("country_code"))).alias("exceeding"))
    j = grid.join(facts, ["parameter", "year"], "left")
    total = F.coalesce("total", F.lit(0)).cast("long")
    exceeding = F.coalesce("exceeding", F.lit(0)).cast("long")
    return j.select("parameter", F.col("year").cast("int"), total.alias("total"),
                    F.coalesce("compliant", F.lit(0)).cast("long").alias("compliant"), exceeding.alias("exceeding"),
                    F.when(total > 0, round_half_away(100 * exceeding / total, 1)).alias("pct_exceeding"))


def endpoint_trend(spark: SparkSession, root: str, start: int = 2018, end: int = 2023) -> DataFrame:
    """Per country and pollutant, first and last value within [start, end], change and trend class."""
    p = read_panel(spark, root).where(F.col("year").between(start, end))
    g = p.groupBy("country_code", "parameter").agg(F.min_by("average", "year").alias("first_value"),
                                                   F.max_by("average", "year").alias("last_value"))
    change = F.col("last_value") - F.col("first_value")
    return g.select("country_code", "parameter", "first_value", "last_value", change.alias("change"),
                    F.when(F.col("first_value") != 0, round_half_away(100 * change / F.col("first_value"), 2))
                    .alias("pct_change"),
                    _ratio_class(F.col("first_value"), F.col("last_value"), 0.9, 1.1).alias("class"))


# --- report queries ----------------------------------------------------------------------------------------

def pollutant_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per pollutant: distinct countries, rows and year span in the panel."""
    return read_panel(spark, root).groupBy("parameter").agg(
        F.count_distinct("country_code").alias("n_countries"), F.count("*").alias("n_rows"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def _pm25_latest_joined(spark: SparkSession, root: str) -> DataFrame:
    pm = read_panel(spark, root).where((F.col("parameter") == PM25) & F.col("average").isNotNull())
    pm = _latest_year_rows(pm)
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("name").alias("_cname"),
                                       "region_code")
    return (pm.join(c, "country_code").join(_region_names(spark, root), "region_code", "left")
            .join(_limits(spark, root), "parameter", "left"))


def most_polluted(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k countries with the highest PM2.5 in PM2.5's latest year, with limit ratio and alert level."""
    j = _pm25_latest_joined(spark, root)
    w = Window.orderBy(F.desc("average"), "country_code")
    top = j.orderBy(F.desc("average"), "country_code").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("_cname").alias("country_name"),
                      "region_name", round_half_away("average", 1).alias("pm25"), "annual_limit",
                      round_half_away(F.col("average") / F.col("annual_limit"), 1).alias("ratio"),
                      _limit_levels(F.col("average"), F.col("annual_limit"), LEVELS_REPORT, LEVEL_REPORT_TOP)
                      .alias("level"))


def least_polluted(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k countries with the lowest PM2.5 in that same year, with a compliance flag."""
    j = _pm25_latest_joined(spark, root)
    w = Window.orderBy("average", "country_code")
    top = j.orderBy("average", "country_code").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("_cname").alias("country_name"),
                      "region_name", round_half_away("average", 1).alias("pm25"),
                      (F.col("average") <= F.col("annual_limit")).alias("compliant"))


def region_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year PM2.5 statistics per region (countries without a region are left out)."""
    j = _pm25_latest_joined(spark, root).where(F.col("region_name").isNotNull())
    return j.groupBy("region_name").agg(
        F.count_distinct("country_code").alias("n_countries"), F.avg("average").alias("mean"),
        F.min("average").alias("min"), F.max("average").alias("max"), F.stddev_samp("average").alias("std"),
        F.count_if(F.col("average") > F.col("annual_limit")).alias("n_exceeding"))


def yearly_evolution(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 per year: countries, mean, min, max and share of countries above the limit."""
    p = read_panel(spark, root).where(F.col("parameter") == PM25).join(_limits(spark, root), "parameter", "left")
    g = p.groupBy("year").agg(
        F.count_distinct("country_code").alias("n_countries"), F.avg("average").alias("mean"),
        F.min("average").alias("min"), F.max("average").alias("max"),
        F.count_if(F.col("average") > F.col("annual_limit")).alias("_exc"))
    return g.select("year", "n_countries", "mean", "min", "max",
                    round_half_away(100 * F.col("_exc") / F.col("n_countries"), 1).alias("pct_exceeding"))


def country_evolution(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Countries with at least three PM2.5 years: range, mean, first-to-last change and a ±10 % class."""
    p = read_panel(spark, root).where(F.col("parameter") == PM25)
    g = p.groupBy("country_code").agg(
        F.count_distinct("year").alias("n_years"), F.min("average").alias("_min"), F.max("average").alias("_max"),
        F.avg("average").alias("_mean"), F.min_by("average", "year").alias("_first"),
        F.max_by("average", "year").alias("_last")).where(F.col("n_years") >= min_years)
    return g.select("country_code", "n_years", round_half_away("_min", 2).alias("min"), round_half_away("_max", 2).alias("max"),
                    round_half_away("_mean", 2).alias("mean"), round_half_away(F.col("_last") - F.col("_first"), 2).alias("change"),
                    _ratio_class(F.col("_first"), F.col("_last"), 0.9, 1.1).alias("class"))


def shock_impact(spark: SparkSession, root: str, before: int = 2019, after: int = 2020) -> DataFrame:
    """PM2.5 and NO2 before and after a shock year: values, change, percent and class."""
    p = read_panel(spark, root).where(F.col("parameter").isin(PM25, NO2) & F.col("year").isin(before, after))
    g = p.groupBy("country_code", "parameter").agg(
        F.max(F.when(F.col("year") == before, F.col("average"))).alias("value_before"),
        F.max(F.when(F.col("year") == after, F.col("average"))).alias("value_after"),
        F.count_distinct("year").alias("_ny")).where(F.col("_ny") == 2)
    change = F.col("value_after") - F.col("value_before")
    return g.select("country_code", "parameter", "value_before", "value_after", change.alias("change"),
                    F.when(F.col("value_before") != 0, round_half_away(100 * change / F.col("value_before"), 1))
                    .alias("pct_change"),
                    _ratio_class(F.col("value_before"), F.col("value_after"), 0.95, 1.05).alias("class"))


def _pm25_with(spark: SparkSession, root: str, code: str, name: str, latest_year_only: bool = False) -> DataFrame:
    p = read_panel(spark, root).where((F.col("parameter") == PM25) & F.col("average").isNotNull())
    if latest_year_only:
        top = read_panel(spark, root).agg(F.max("year").alias("_top"))
        p = p.join(F.broadcast(top), F.col("year") == F.col("_top")).drop("_top")
    ind = country_indicators(spark, root, [code]).where(F.col("value").isNotNull())
    return p.join(ind, ["country_code", "year"]).select("country_code", "year", F.col("average").alias("pm25"),
                                                         F.col("value").alias(name))


def gdp_vs_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Same-year pairs of PM2.5 and GDP per head, with an income class."""
    d = _pm25_with(spark, root, GDP, "gdp_per_capita")
    g = F.col("gdp_per_capita")
    cls = (F.when(g < 4000, "Faible revenu").when(g < 12000, "Revenu intermédiaire").when(g < 40000, "Revenu élevé")
           .otherwise("Revenu très élevé"))
    return d.withColumn("income_class", cls)


def urbanisation_vs_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year pairs of PM2.5 and urban population share, with an urbanisation class."""
    d = _pm25_with(spark, root, URBAN, "urban_pct", latest_year_only=True)
    u = F.col("urban_pct")
    return d.withColumn("urban_class", F.when(u < 50, "Peu urbanisé").when(u < 75, "Moyennement urbanisé")
                        .otherwise("Très urbanisé"))


def industry_vs_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Same-year pairs of PM2.5 and industry share of GDP, by industry share descending."""
    return _pm25_with(spark, root, INDUSTRY, "industry_pct").orderBy(F.desc("industry_pct"), "country_code", "year")


def fossil_mix_vs_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Same-year pairs of PM2.5 and fossil share of energy, with a mix class."""
    d = _pm25_with(spark, root, FOSSIL, "fossil_pct")
    f = F.col("fossil_pct")
    return d.withColumn("mix_class", F.when(f < 30, "Mix propre").when(f < 60, "Mix mixte").otherwise("Mix fossile"))


def life_expectancy_vs_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Same-year pairs of PM2.5 and life expectancy, by life expectancy descending."""
    return _pm25_with(spark, root, LIFE_EXPECTANCY, "life_expectancy").orderBy(
        F.desc("life_expectancy"), "country_code", "year")


def exceedance_by_pollutant(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year summary per pollutant: rows, exceeding count and share, mean, mean among exceeding."""
    p = _latest_year_rows(read_panel(spark, root)).join(_limits(spark, root), "parameter", "left")
    exc = F.col("average") > F.col("annual_limit")
    g = p.groupBy("parameter").agg(F.count("*").alias("n_rows"), F.count_if(exc).alias("n_exceeding"),
                                   F.avg("average").alias("_mean"), F.avg(F.when(exc, F.col("average"))).alias("_me"))
    return g.select("parameter", "n_rows", "n_exceeding",
                    round_half_away(100 * F.col("n_exceeding") / F.col("n_rows"), 1).alias("pct_exceeding"),
                    round_half_away("_mean", 2).alias("mean"), round_half_away("_me", 2).alias("mean_exceeding"))


def critical_countries(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Latest-year panel rows strictly above factor × the annual limit."""
    p = _latest_year_rows(read_panel(spark, root)).join(_limits(spark, root), "parameter")
    p = p.where(F.col("annual_limit").isNotNull() & (F.col("average") > F.col("annual_limit") * factor))
    return p.select("country_code", "parameter", "average", "annual_limit",
                    round_half_away(F.col("average") / F.col("annual_limit"), 1).alias("exceed_factor"))


SCORECARD_CODES = (GDP, URBAN, LIFE_EXPECTANCY)
SCORECARD_NAMES = ("gdp_per_capita", "urban_pct", "life_expectancy")


def country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per country with any measurement: latest PM2.5 and latest GDP, urbanisation and life expectancy."""
    p = read_panel(spark, root)
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("name").alias("country_name"))
    measured = c.join(p.select("country_code"), "country_code", "left_semi")
    pm = p.where(F.col("parameter") == PM25).groupBy("country_code").agg(
        F.max_by("average", "year").alias("pm25_latest"))
    ind = latest_country_indicators(spark, root, SCORECARD_CODES, SCORECARD_NAMES)
    return measured.join(pm, "country_code", "left").join(ind, "country_code", "left").select(
        "country_code", "country_name", "pm25_latest", *SCORECARD_NAMES)


def compare_regions(spark: SparkSession, root: str, regions: Sequence[str] = ("EUR", "ASE")) -> DataFrame:
    """Side-by-side latest-year PM2.5, GDP and urbanisation for chosen regions."""
    p = _latest_year_rows(read_panel(spark, root)).where(F.col("parameter") == PM25)
    c = _countries(spark, root).where(F.col("region_code").isin(list(regions))).select(
        F.col("code_iso2").alias("country_code"), "region_code")
    ind = latest_country_indicators(spark, root, (GDP, URBAN), ("_gdp", "_urb"))
    j = (p.join(c, "country_code").join(ind, "country_code", "left").join(_limits(spark, root), "parameter", "left")
         .join(_region_names(spark, root), "region_code", "left"))
    return j.groupBy("region_code", "region_name").agg(
        F.count_distinct("country_code").alias("n_countries"), F.avg("average").alias("mean_pm25"),
        F.avg("_gdp").alias("mean_gdp"), F.avg("_urb").alias("mean_urban"),
        F.count_if(F.col("average") > F.col("annual_limit")).alias("n_exceeding"))


def development_score(spark: SparkSession, root: str) -> DataFrame:
    """Composite development score from latest-year PM2.5, latest GDP per head and latest urbanisation."""
    p = _latest_year_rows(read_panel(spark, root)).where(F.col("parameter") == PM25).drop("country_name")
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("name").alias("country_name"))
    ind = latest_country_indicators(spark, root, (GDP, URBAN), ("_gdp", "_urb"))
    j = p.join(c, "country_code").join(ind, "country_code").where(
        F.col("average").isNotNull() & F.col("_gdp").isNotNull() & F.col("_urb").isNotNull())
    score = 100 * (0.4 * (1 - F.least(F.col("average") / 100, F.lit(1.0)))
                   + 0.3 * F.least(F.col("_gdp") / 80000, F.lit(1.0)) + 0.3 * F.col("_urb") / 100)
    return j.select("country_code", "country_name", round_half_away("average", 1).alias("pm25"),
                    round_half_away("_gdp", 0).alias("gdp_per_capita"), round_half_away("_urb", 1).alias("urban_pct"),
                    round_half_away(score, 1).alias("score"))


FLAT_CODES = (GDP, URBAN, INDUSTRY, LIFE_EXPECTANCY)
FLAT_NAMES = ("gdp_per_capita", "urban_pct", "industry_pct", "life_expectancy")


def flat_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """PM2.5 country-years with four same-year indicators, NULL where absent, written as a headed CSV export
    at `output` (by default the job's folder in the work folder)."""
    p = read_panel(spark, root).where(F.col("parameter") == PM25)
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("name").alias("_cname"),
                                       "region_code")
    ind = same_year_indicators(spark, root, FLAT_CODES, FLAT_NAMES)
    out = (p.join(c, "country_code").join(_region_names(spark, root), "region_code", "left")
           .join(ind, ["country_code", "year"], "left")
           .select("country_code", F.col("_cname").alias("country_name"), "region_name", "year", "parameter",
                   "average", "median", *FLAT_NAMES))
    output = output or table_home(spark, "flat_export", root, (READINGS, STATIONS, COUNTRIES, INDICATOR_VALUES,
                                                              REGIONS))
    if output:
        write_table_csv(out, output)
    return out


def country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per country with data: distinct pollution years, distinct indicators and the pollutant list."""
    p = read_panel(spark, root).groupBy("country_code").agg(
        F.count_distinct("year").alias("n_years"),
        F.concat_ws(", ", F.array_sort(F.collect_set("parameter"))).alias("pollutants"))
    c = _countries(spark, root).select(F.col("code_iso2").alias("country_code"), F.col("code_iso3").alias("economy"))
    il = dims.indicator_long(spark, root).where(F.col("value").isNotNull()).groupBy("economy").agg(
        F.count_distinct("indicator_code").alias("_ni"))
    n_ind = c.join(il, "economy").select("country_code", "_ni")
    return p.join(n_ind, "country_code", "left").select(
        "country_code", "n_years", F.coalesce("_ni", F.lit(0)).cast("long").alias("n_indicators"), "pollutants")


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

_W = f"WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL}), il AS ({dims.INDICATOR_LONG_SQL})"
_CI = "(SELECT c.code_iso2 AS country_code, il.* FROM il JOIN countries c ON il.economy = c.code_iso3)"


def _latest_ci(code: str) -> str:
    return (f"(SELECT country_code, arg_max(value, year) AS value FROM {_CI} WHERE indicator_code = '{code}' "
            f"GROUP BY country_code)")


POLLUTION_BY_COUNTRY_YEAR_SQL = f"""{_W}
SELECT p.country_code, c.name AS country_name, g.name AS region_name, p.parameter, p.year, p.average, p.median,
       p.min, p.max, p.std, p.measurement_count, l.annual_limit,
       CASE WHEN p.average > l.annual_limit THEN round(p.average / l.annual_limit, 1) END AS ratio
FROM panel p JOIN countries c ON c.code_iso2 = p.country_code JOIN pollutants l ON l.code = p.parameter
LEFT JOIN geo_regions g ON g.region_code = c.region_code
"""

COUNTRY_SUMMARY_SQL = f"""{_W},
s AS (SELECT country_code, count(DISTINCT station_id) AS n FROM ({STATION_CATALOG_SQL}) GROUP BY country_code),
m AS (SELECT country_code, count(*) AS n, count(DISTINCT year) AS ny, min(year) AS fy, max(year) AS ly
      FROM panel GROUP BY country_code)
SELECT c.code_iso2 AS country_code, c.name AS country_name, g.name AS region_name, coalesce(s.n, 0) AS n_stations,
       coalesce(m.n, 0) AS n_measures, coalesce(m.ny, 0) AS n_years, m.fy AS first_year, m.ly AS last_year
FROM countries c LEFT JOIN geo_regions g ON g.region_code = c.region_code
LEFT JOIN s ON s.country_code = c.code_iso2 LEFT JOIN m ON m.country_code = c.code_iso2
"""

EXCEEDANCE_LEVELS_SQL = f"""{_W}
SELECT p.country_code, p.parameter, p.year, p.average, round(100 * p.average / l.annual_limit, 1) AS pct_of_limit,
       CASE WHEN p.average <= l.annual_limit THEN 'Conforme' WHEN p.average <= 2 * l.annual_limit
            THEN 'Dépassement modéré' WHEN p.average <= 5 * l.annual_limit THEN 'Dépassement important'
            ELSE 'Dépassement critique' END AS level
FROM panel p JOIN pollutants l ON l.code = p.parameter
WHERE l.annual_limit IS NOT NULL AND p.average IS NOT NULL
"""

MEASURE_INDICATOR_PAIRS_SQL = f"""{_W}
SELECT p.country_code, p.year, p.parameter, p.average, ci.indicator_code, ci.value
FROM panel p JOIN {_CI} ci ON ci.country_code = p.country_code AND ci.year = p.year
WHERE p.average IS NOT NULL AND ci.value IS NOT NULL
"""

LOOKUP_MEAN_SQL = f"""{_W},
req AS (SELECT k.code, l.code AS parameter, y AS year
        FROM (SELECT code_iso2 AS code FROM countries UNION ALL SELECT code_iso3 FROM countries) k,
             pollutants l, range(2018, 2024) t(y)),
al AS (SELECT code_iso2 AS alias, code_iso2 FROM countries UNION ALL SELECT code_iso3, code_iso2 FROM countries)
SELECT r.code, r.parameter, CAST(r.year AS INTEGER) AS year, p.average
FROM req r LEFT JOIN al ON al.alias = upper(r.code)
LEFT JOIN panel p ON p.country_code = al.code_iso2 AND p.parameter = r.parameter AND p.year = r.year
"""

EXCEEDANCE_COUNTS_SQL = f"""{_W},
grid AS (SELECT l.code AS parameter, l.annual_limit, y.year FROM pollutants l, (SELECT DISTINCT year FROM panel) y
         WHERE l.annual_limit IS NOT NULL),
f AS (SELECT g.parameter, g.year, count(DISTINCT p.country_code) AS total,
             count(DISTINCT CASE WHEN p.average <= g.annual_limit THEN p.country_code END) AS compliant,
             count(DISTINCT CASE WHEN p.average > g.annual_limit THEN p.country_code END) AS exceeding
      FROM grid g LEFT JOIN panel p ON p.parameter = g.parameter AND p.year = g.year AND p.average IS NOT NULL
      GROUP BY g.parameter, g.year)
SELECT parameter, year, total, compliant, exceeding,
       CASE WHEN total > 0 THEN round(100.0 * exceeding / total, 1) END AS pct_exceeding FROM f
"""

ENDPOINT_TREND_SQL = f"""{_W},
g AS (SELECT country_code, parameter, arg_min(average, year) AS first_value, arg_max(average, year) AS last_value
      FROM panel WHERE year BETWEEN 2018 AND 2023 GROUP BY country_code, parameter)
SELECT country_code, parameter, first_value, last_value, last_value - first_value AS change,
       CASE WHEN first_value <> 0 THEN round(100 * (last_value - first_value) / first_value, 2) END AS pct_change,
       CASE WHEN last_value < 0.9 * first_value THEN 'Amélioration' WHEN last_value > 1.1 * first_value
            THEN 'Dégradation' ELSE 'Stable' END AS class
FROM g
"""

POLLUTANT_COVERAGE_SQL = f"""{_W}
SELECT parameter, count(DISTINCT country_code) AS n_countries, count(*) AS n_rows, min(year) AS first_year,
       max(year) AS last_year FROM panel GROUP BY parameter
"""

_PM25_LATEST = """(SELECT p.*, c.name AS cname, g.name AS region_name, l.annual_limit
  FROM panel p JOIN countries c ON c.code_iso2 = p.country_code LEFT JOIN geo_regions g ON g.region_code = c.region_code
  LEFT JOIN pollutants l ON l.code = p.parameter
  WHERE p.parameter = 'pm25' AND p.average IS NOT NULL
    AND p.year = (SELECT max(year) FROM panel WHERE parameter = 'pm25' AND average IS NOT NULL))"""

MOST_POLLUTED_SQL = f"""{_W}
SELECT CAST(row_number() OVER (ORDER BY average DESC, country_code) AS INTEGER) AS rank, cname AS country_name,
       region_name, round(average, 1) AS pm25, annual_limit, round(average / annual_limit, 1) AS ratio,
       CASE WHEN annual_limit IS NULL THEN NULL WHEN average <= annual_limit THEN 'Conforme OMS'
            WHEN average <= 3 * annual_limit THEN 'Dépassement modéré'
            WHEN average <= 10 * annual_limit THEN 'Dépassement élevé' ELSE 'Dépassement critique' END AS level
FROM {_PM25_LATEST} ORDER BY average DESC, country_code LIMIT 10
"""

LEAST_POLLUTED_SQL = f"""{_W}
SELECT CAST(row_number() OVER (ORDER BY average, country_code) AS INTEGER) AS rank, cname AS country_name,
       region_name, round(average, 1) AS pm25, average <= annual_limit AS compliant
FROM {_PM25_LATEST} ORDER BY average, country_code LIMIT 10
"""

REGION_STATS_SQL = f"""{_W}
SELECT region_name, count(DISTINCT country_code) AS n_countries, avg(average) AS mean, min(average) AS min,
       max(average) AS max, stddev_samp(average) AS std, count(*) FILTER (WHERE average > annual_limit) AS n_exceeding
FROM {_PM25_LATEST} WHERE region_name IS NOT NULL GROUP BY region_name
"""

YEARLY_EVOLUTION_SQL = f"""{_W}
SELECT year, count(DISTINCT country_code) AS n_countries, avg(average) AS mean, min(average) AS min,
       max(average) AS max,
       round(100.0 * count(*) FILTER (WHERE average > annual_limit) / count(DISTINCT country_code), 1)
         AS pct_exceeding
FROM panel p LEFT JOIN pollutants l ON l.code = p.parameter WHERE parameter = 'pm25' GROUP BY year
"""

COUNTRY_EVOLUTION_SQL = f"""{_W},
g AS (SELECT country_code, count(DISTINCT year) AS n_years, min(average) AS mn, max(average) AS mx,
             avg(average) AS me, arg_min(average, year) AS f, arg_max(average, year) AS l
      FROM panel WHERE parameter = 'pm25' GROUP BY country_code)
SELECT country_code, n_years, round(mn, 2) AS min, round(mx, 2) AS max, round(me, 2) AS mean,
       round(l - f, 2) AS change,
       CASE WHEN l < 0.9 * f THEN 'Amélioration' WHEN l > 1.1 * f THEN 'Dégradation' ELSE 'Stable' END AS class
FROM g WHERE n_years >= 3
"""

SHOCK_IMPACT_SQL = f"""{_W}
SELECT b.country_code, b.parameter, b.average AS value_before, a.average AS value_after,
       a.average - b.average AS change,
       CASE WHEN b.average <> 0 THEN round(100 * (a.average - b.average) / b.average, 1) END AS pct_change,
       CASE WHEN a.average < 0.95 * b.average THEN 'Amélioration' WHEN a.average > 1.05 * b.average
            THEN 'Dégradation' ELSE 'Stable' END AS class
FROM panel b JOIN panel a ON a.country_code = b.country_code AND a.parameter = b.parameter
WHERE b.year = 2019 AND a.year = 2020 AND b.parameter IN ('pm25', 'no2')
"""


def _pairs_sql(code: str, name: str, latest: bool = False) -> str:
    cond = "AND p.year = (SELECT max(year) FROM panel)" if latest else ""
    return (f"SELECT p.country_code, p.year, p.average AS pm25, ci.value AS {name} FROM panel p JOIN {_CI} ci "
            f"ON ci.country_code = p.country_code AND ci.year = p.year AND ci.indicator_code = '{code}' "
            f"WHERE p.parameter = 'pm25' AND p.average IS NOT NULL AND ci.value IS NOT NULL {cond}")


GDP_VS_POLLUTION_SQL = f"""{_W}
SELECT *, CASE WHEN gdp_per_capita < 4000 THEN 'Faible revenu' WHEN gdp_per_capita < 12000
                    THEN 'Revenu intermédiaire' WHEN gdp_per_capita < 40000 THEN 'Revenu élevé'
               ELSE 'Revenu très élevé' END AS income_class
FROM ({_pairs_sql(GDP, 'gdp_per_capita')})
"""

URBANISATION_VS_POLLUTION_SQL = f"""{_W}
SELECT *, CASE WHEN urban_pct < 50 THEN 'Peu urbanisé' WHEN urban_pct < 75 THEN 'Moyennement urbanisé'
               ELSE 'Très urbanisé' END AS urban_class
FROM ({_pairs_sql(URBAN, 'urban_pct', latest=True)})
"""

INDUSTRY_VS_POLLUTION_SQL = f"{_W}\n{_pairs_sql(INDUSTRY, 'industry_pct')}"

FOSSIL_MIX_VS_POLLUTION_SQL = f"""{_W}
SELECT *, CASE WHEN fossil_pct < 30 THEN 'Mix propre' WHEN fossil_pct < 60 THEN 'Mix mixte' ELSE 'Mix fossile' END
  AS mix_class
FROM ({_pairs_sql(FOSSIL, 'fossil_pct')})
"""

LIFE_EXPECTANCY_VS_POLLUTION_SQL = f"{_W}\n{_pairs_sql(LIFE_EXPECTANCY, 'life_expectancy')}"

EXCEEDANCE_BY_POLLUTANT_SQL = f"""{_W}
SELECT parameter, count(*) AS n_rows, count(*) FILTER (WHERE average > annual_limit) AS n_exceeding,
       round(100.0 * count(*) FILTER (WHERE average > annual_limit) / count(*), 1) AS pct_exceeding,
       round(avg(average), 2) AS mean, round(avg(average) FILTER (WHERE average > annual_limit), 2) AS mean_exceeding
FROM panel p LEFT JOIN pollutants l ON l.code = p.parameter
WHERE year = (SELECT max(year) FROM panel) GROUP BY parameter
"""

CRITICAL_COUNTRIES_SQL = f"""{_W}
SELECT p.country_code, p.parameter, p.average, l.annual_limit, round(p.average / l.annual_limit, 1) AS exceed_factor
FROM panel p JOIN pollutants l ON l.code = p.parameter
WHERE p.year = (SELECT max(year) FROM panel) AND l.annual_limit IS NOT NULL AND p.average > 10 * l.annual_limit
"""

COUNTRY_SCORECARD_SQL = f"""{_W}
SELECT c.code_iso2 AS country_code, c.name AS country_name,
       (SELECT arg_max(average, year) FROM panel p WHERE p.country_code = c.code_iso2 AND p.parameter = 'pm25')
         AS pm25_latest,
       g.value AS gdp_per_capita, u.value AS urban_pct, e.value AS life_expectancy
FROM countries c LEFT JOIN {_latest_ci(GDP)} g ON g.country_code = c.code_iso2
LEFT JOIN {_latest_ci(URBAN)} u ON u.country_code = c.code_iso2
LEFT JOIN {_latest_ci(LIFE_EXPECTANCY)} e ON e.country_code = c.code_iso2
WHERE EXISTS (SELECT 1 FROM panel p WHERE p.country_code = c.code_iso2)
"""

COMPARE_REGIONS_SQL = f"""{_W}
SELECT c.region_code, r.name AS region_name, count(DISTINCT p.country_code) AS n_countries,
       avg(p.average) AS mean_pm25, avg(g.value) AS mean_gdp, avg(u.value) AS mean_urban,
       count(*) FILTER (WHERE p.average > l.annual_limit) AS n_exceeding
FROM panel p JOIN countries c ON c.code_iso2 = p.country_code LEFT JOIN geo_regions r ON r.region_code = c.region_code
LEFT JOIN pollutants l ON l.code = p.parameter
LEFT JOIN {_latest_ci(GDP)} g ON g.country_code = p.country_code
LEFT JOIN {_latest_ci(URBAN)} u ON u.country_code = p.country_code
WHERE p.parameter = 'pm25' AND p.year = (SELECT max(year) FROM panel) AND c.region_code IN ('EUR', 'ASE')
GROUP BY c.region_code, r.name
"""

DEVELOPMENT_SCORE_SQL = f"""{_W}
SELECT p.country_code, c.name AS country_name, round(p.average, 1) AS pm25, round(g.value, 0) AS gdp_per_capita,
       round(u.value, 1) AS urban_pct,
       round(100 * (0.4 * (1 - least(p.average / 100, 1)) + 0.3 * least(g.value / 80000, 1) + 0.3 * u.value / 100), 1)
         AS score
FROM panel p JOIN countries c ON c.code_iso2 = p.country_code
JOIN {_latest_ci(GDP)} g ON g.country_code = p.country_code JOIN {_latest_ci(URBAN)} u ON u.country_code = p.country_code
WHERE p.parameter = 'pm25' AND p.year = (SELECT max(year) FROM panel)
  AND p.average IS NOT NULL AND g.value IS NOT NULL AND u.value IS NOT NULL
"""


def _same_year_sql(code: str) -> str:
    return (f"(SELECT value FROM {_CI} ci WHERE ci.country_code = p.country_code AND ci.year = p.year "
            f"AND ci.indicator_code = '{code}')")


FLAT_EXPORT_SQL = f"""{_W}
SELECT p.country_code, c.name AS country_name, r.name AS region_name, p.year, p.parameter, p.average, p.median,
       {_same_year_sql(GDP)} AS gdp_per_capita, {_same_year_sql(URBAN)} AS urban_pct,
       {_same_year_sql(INDUSTRY)} AS industry_pct, {_same_year_sql(LIFE_EXPECTANCY)} AS life_expectancy
FROM panel p JOIN countries c ON c.code_iso2 = p.country_code LEFT JOIN geo_regions r ON r.region_code = c.region_code
WHERE p.parameter = 'pm25'
"""

COUNTRY_COVERAGE_SQL = f"""{_W},
i AS (SELECT country_code, count(DISTINCT indicator_code) AS n FROM {_CI} WHERE value IS NOT NULL
      GROUP BY country_code)
SELECT p.country_code, count(DISTINCT p.year) AS n_years, coalesce(any_value(i.n), 0) AS n_indicators,
       array_to_string(list_sort(list_distinct(list(p.parameter))), ', ') AS pollutants
FROM panel p LEFT JOIN i ON i.country_code = p.country_code GROUP BY p.country_code
"""


# Numeric rounding as in the SQL store: ties on the decimal value, away from zero.
POLLUTION_BY_COUNTRY_YEAR_SQL = decimal_rounding_sql(POLLUTION_BY_COUNTRY_YEAR_SQL)
COUNTRY_SUMMARY_SQL = decimal_rounding_sql(COUNTRY_SUMMARY_SQL)
EXCEEDANCE_LEVELS_SQL = decimal_rounding_sql(EXCEEDANCE_LEVELS_SQL)
MEASURE_INDICATOR_PAIRS_SQL = decimal_rounding_sql(MEASURE_INDICATOR_PAIRS_SQL)
LOOKUP_MEAN_SQL = decimal_rounding_sql(LOOKUP_MEAN_SQL)
EXCEEDANCE_COUNTS_SQL = decimal_rounding_sql(EXCEEDANCE_COUNTS_SQL)
ENDPOINT_TREND_SQL = decimal_rounding_sql(ENDPOINT_TREND_SQL)
POLLUTANT_COVERAGE_SQL = decimal_rounding_sql(POLLUTANT_COVERAGE_SQL)
MOST_POLLUTED_SQL = decimal_rounding_sql(MOST_POLLUTED_SQL)
LEAST_POLLUTED_SQL = decimal_rounding_sql(LEAST_POLLUTED_SQL)
REGION_STATS_SQL = decimal_rounding_sql(REGION_STATS_SQL)
YEARLY_EVOLUTION_SQL = decimal_rounding_sql(YEARLY_EVOLUTION_SQL)
COUNTRY_EVOLUTION_SQL = decimal_rounding_sql(COUNTRY_EVOLUTION_SQL)
SHOCK_IMPACT_SQL = decimal_rounding_sql(SHOCK_IMPACT_SQL)
GDP_VS_POLLUTION_SQL = decimal_rounding_sql(GDP_VS_POLLUTION_SQL)
URBANISATION_VS_POLLUTION_SQL = decimal_rounding_sql(URBANISATION_VS_POLLUTION_SQL)
INDUSTRY_VS_POLLUTION_SQL = decimal_rounding_sql(INDUSTRY_VS_POLLUTION_SQL)
FOSSIL_MIX_VS_POLLUTION_SQL = decimal_rounding_sql(FOSSIL_MIX_VS_POLLUTION_SQL)
LIFE_EXPECTANCY_VS_POLLUTION_SQL = decimal_rounding_sql(LIFE_EXPECTANCY_VS_POLLUTION_SQL)
EXCEEDANCE_BY_POLLUTANT_SQL = decimal_rounding_sql(EXCEEDANCE_BY_POLLUTANT_SQL)
CRITICAL_COUNTRIES_SQL = decimal_rounding_sql(CRITICAL_COUNTRIES_SQL)
COUNTRY_SCORECARD_SQL = decimal_rounding_sql(COUNTRY_SCORECARD_SQL)
COMPARE_REGIONS_SQL = decimal_rounding_sql(COMPARE_REGIONS_SQL)
DEVELOPMENT_SCORE_SQL = decimal_rounding_sql(DEVELOPMENT_SCORE_SQL)
FLAT_EXPORT_SQL = decimal_rounding_sql(FLAT_EXPORT_SQL)
COUNTRY_COVERAGE_SQL = decimal_rounding_sql(COUNTRY_COVERAGE_SQL)
