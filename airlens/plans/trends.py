"""Time-series operators over the panel: period-over-period change, ranks, yearly means, trends and movers.

Per-entity series are short (a few years), so trends are grouped aggregates of
co-moments (regr_slope, regr_r2, min_by / max_by): one pass with partial
aggregation, never a loop over entities.  Windows are partitioned by the
entity or cell key, never global; the only global orderings are top-k limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.columns import decimal_rounding_sql, round_half_away, safe_corr
from airlens.functions.tails import r_test_p
from airlens.operators.ranks import average_rank
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, read_panel
from airlens.plans.profiles import entity_values
from airlens.sources.tables import COUNTRIES, REGIONS, load

PM25 = "pm25"
OTHER_REGION = "Autre"
ALL_REGIONS = "all"
DOWN, UP = "baisse", "hausse"
YES, NO = "oui", "non"


def with_region(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Adds `region`: the country's region name, 'Autre' when the country, its code or the region is unknown."""
    c = load(spark, root, COUNTRIES).select(F.col("code_iso2").alias("country_code"), "region_code")
    r = load(spark, root, REGIONS).select("region_code", F.col("name").alias("_rname"))
    names = c.join(r, "region_code").select("country_code", "_rname")
    return df.join(names, "country_code", "left").withColumn(
        "region", F.coalesce("_rname", F.lit(OTHER_REGION))).drop("_rname")


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    """Each panel row with the previous available year's mean and the percent change."""
    p = read_panel(spark, root)
    w = Window.partitionBy("country_code", "parameter").orderBy("year")
    prev = F.lag("average").over(w)
    out = p.select("country_code", "parameter", "year", "average", F.lag("year").over(w).alias("previous_year"),
                   prev.alias("previous_average"))
    pct = F.when(F.col("previous_average") != 0,
                 round_half_away(100 * (F.col("average") - F.col("previous_average")) / F.col("previous_average"), 2))
    return out.withColumn("pct_change", pct)


def country_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each country's average per pollutant and year; ties share the mean rank."""
    p = read_panel(spark, root).select("country_code", "parameter", "year", "average")
    return average_rank(p, ["parameter", "year"], "average", "rank")


def top_countries(spark: SparkSession, root: str, k: int = 10, order: str = "desc", parameter: str = "pm25",
                  stat: str = "median", period="all") -> DataFrame:
    """Highest (or lowest with order='asc') k countries on a pollutant statistic."""
    e = entity_values(read_panel(spark, root), parameter, stat, period).where(F.col("value").isNotNull())
    key = F.desc("value") if order == "desc" else F.asc("value")
    w = Window.orderBy(key, "country_code")
    return e.orderBy(key, "country_code").limit(k).select(
        F.row_number().over(w).cast("int").alias("rank"), "country_code", "value")


def period_means_of(spark: SparkSession, root: str, panel: DataFrame) -> DataFrame:
    cells = with_region(spark, root, panel.groupBy("parameter", "year", "country_code").agg(
        F.avg("average").alias("_v")))
    overall = cells.groupBy("parameter", "year").agg(F.avg("_v").alias("mean"),
                                                     F.count_distinct("country_code").alias("n_countries"))
    regional = cells.groupBy("parameter", "region", "year").agg(
        F.avg("_v").alias("mean"), F.count_distinct("country_code").alias("n_countries"))
    return overall.select("parameter", F.lit(ALL_REGIONS).alias("region"), "year", "mean", "n_countries") \
        .unionByName(regional.select("parameter", "region", "year", "mean", "n_countries"))


def period_means(spark: SparkSession, root: str) -> DataFrame:
    """Per year and pollutant the unweighted mean of country averages and the country count, overall and per region."""
    return period_means_of(spark, root, read_panel(spark, root))


def line_fit(df: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Per group: n, slope, intercept, r² and Pearson r of the least-squares line of y on x."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"), safe_corr(x, y).alias("r"))


def global_trend(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Linear trend of the yearly global mean per pollutant, with the slope's two-sided t-test."""
    return yearly_trends(period_means(spark, root).where(F.col("region") == ALL_REGIONS), min_years)


def yearly_trends(means: DataFrame, min_years: int = 3) -> DataFrame:
    """Per parameter the line through its yearly means; a perfect fit, a constant series too, has the p-value 0."""
    fit = means.groupBy("parameter").agg(
        F.count("*").alias("n"), F.regr_slope("mean", "year").alias("slope"), F.regr_r2("mean", "year").alias("r2"),
        safe_corr("year", "mean").alias("r"), F.min_by("mean", "year").alias("_first")).where(F.col("n") >= min_years)
    p = F.when(F.col("r2") == 1, F.lit(0.0)).otherwise(r_test_p(F.col("r"), F.col("n")))
    return fit.select(
        "parameter", round_half_away("slope", 3).alias("slope"),
        F.when(F.col("_first") > 0, round_half_away(100 * F.col("slope") / F.col("_first"), 2)).otherwise(0.0)
        .alias("pct_per_year"),
        round_half_away("r2", 3).alias("r2"), round_half_away(p, 4).alias("p_value"),
        F.when(F.col("slope") < 0, DOWN).otherwise(UP).alias("direction"),
        F.when(p < 0.05, YES).otherwise(NO).alias("significant"))


def entity_trends(panel: DataFrame, min_years: int = 4) -> DataFrame:
    g = panel.groupBy("country_code", "parameter").agg(
        F.count_distinct("year").alias("n_years"), F.regr_slope("average", "year").alias("slope"),
        F.regr_r2("average", "year").alias("r2"), F.min_by("average", "year").alias("_first"),
        F.max_by("average", "year").alias("_last"),
        F.max(F.when(F.col("year") == 2018, F.col("average"))).alias("value_2018"),
        F.max(F.when(F.col("year") == 2023, F.col("average"))).alias("value_2023"))
    change = F.col("_last") - F.col("_first")
    return g.where(F.col("n_years") >= min_years).select(
        "country_code", "parameter", "n_years", "slope", "r2", change.alias("change"),
        F.when(F.col("_first") > 0, 100 * change / F.col("_first")).otherwise(0.0).alias("pct_change"),
        F.when(F.col("slope") < 0, DOWN).otherwise(UP).alias("direction"), "value_2018", "value_2023")


def entity_trend(spark: SparkSession, root: str, min_years: int = 4) -> DataFrame:
    """Per country and pollutant with four or more years: slope, fit, overall change and direction."""
    return entity_trends(read_panel(spark, root), min_years)


def trend_classes(trends: DataFrame, band: float = 0.5) -> Column:
    s = F.col("slope")
    return F.when(s < -band, "Amelioration").when(s > band, "Degradation").otherwise("Stable")


def classify_trend(spark: SparkSession, root: str, band: float = 0.5) -> DataFrame:
    """PM2.5 trend class per country from the slope of its yearly averages."""
    t = entity_trend(spark, root).where(F.col("parameter") == PM25)
    return with_region(spark, root, t).select("country_code", "region", "slope", trend_classes(t, band).alias("class"))


def period_changes(panel: DataFrame, before: int = 2019, after: int = 2020) -> DataFrame:
    """Per (country, parameter) with both years and a positive base: values and the unrounded % change."""
    g = panel.where(F.col("year").isin(before, after)).groupBy("country_code", "parameter").agg(
        F.max(F.when(F.col("year") == before, F.col("average"))).alias("value_before"),
        F.max(F.when(F.col("year") == after, F.col("average"))).alias("value_after"))
    g = g.where(F.col("value_before").isNotNull() & F.col("value_after").isNotNull() & (F.col("value_before") > 0))
    return g.withColumn("_pct", 100 * (F.col("value_after") - F.col("value_before")) / F.col("value_before"))


def period_change(spark: SparkSession, root: str, before: int = 2019, after: int = 2020,
                  band: float = 5.0) -> DataFrame:
    """PM2.5 change between two years per country, with a ±band % class."""
    c = period_changes(read_panel(spark, root).where(F.col("parameter") == PM25), before, after)
    cls = F.when(F.col("_pct") < -band, "Baisse").when(F.col("_pct") > band, "Hausse").otherwise("Stable")
    return with_region(spark, root, c).select("country_code", "region", "value_before", "value_after",
                                              round_half_away("_pct", 1).alias("pct_change"), cls.alias("class"))


def change_summary(spark: SparkSession, root: str, before: int = 2019, after: int = 2020) -> DataFrame:
    """Per pollutant: mean change, upper median (sorted index ⌊n/2⌋), largest fall and rise."""
    c = period_changes(read_panel(spark, root), before, after)
    w = Window.partitionBy("parameter").orderBy("_pct", "country_code")
    ranked = c.select("parameter", "_pct", F.row_number().over(w).alias("_rn"),
                      F.count("*").over(Window.partitionBy("parameter")).alias("_n"))
    return ranked.groupBy("parameter").agg(
        F.count("*").alias("n"), F.avg("_pct").alias("mean_change"),
        F.max(F.when(F.col("_rn") == F.floor(F.col("_n") / 2) + 1, F.col("_pct"))).alias("upper_median"),
        F.min("_pct").alias("largest_fall"), F.max("_pct").alias("largest_rise"))


def top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k largest falls and k largest rises in PM2.5 between the two years."""
    c = period_changes(read_panel(spark, root).where(F.col("parameter") == PM25))
    c = c.select("country_code", "_pct", round_half_away("_pct", 1).alias("pct_change"))
    falls = c.orderBy("_pct", "country_code").limit(k).select(
        F.lit("fall").alias("side"),
        F.row_number().over(Window.orderBy("_pct", "country_code")).cast("int").alias("rank"),
        "country_code", "pct_change")
    rises = c.orderBy(F.desc("_pct"), "country_code").limit(k).select(
        F.lit("rise").alias("side"),
        F.row_number().over(Window.orderBy(F.desc("_pct"), "country_code")).cast("int").alias("rank"),
        "country_code", "pct_change")
    return falls.unionByName(rises)


def period_matrix(spark: SparkSession, root: str, min_periods: int = 4, top: int = 30, min_rows: int = 6,
                  years: tuple[int, int] = (2018, 2023)) -> DataFrame:
    """Country × year matrix of PM2.5 for countries with enough years, highest mean first."""
    p = read_panel(spark, root).where(F.col("parameter") == PM25)
    g = p.groupBy("country_code").agg(
        F.count_distinct("year").alias("_ny"), F.avg("average").alias("row_mean"),
        F.map_from_entries(F.collect_list(F.struct("year", "average"))).alias("_vals")).where(
        F.col("_ny") >= min_periods)
    qualified = g.agg(F.count("*").alias("_q"))
    all_years = F.array(*[F.lit(y) for y in range(years[0], years[1] + 1)])
    values = F.map_from_arrays(all_years, F.transform(all_years, lambda y: F.col("_vals")[y]))
    w = Window.orderBy(F.desc("row_mean"), "country_code")
    out = g.crossJoin(F.broadcast(qualified)).where(F.col("_q") >= min_rows).orderBy(
        F.desc("row_mean"), "country_code").limit(top)
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "country_code", "row_mean",
                      values.alias("values"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

_WP = f"WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL})"
_REGION_SQL = """(SELECT c.code_iso2 AS country_code, g.name AS rname FROM countries c
                   JOIN geo_regions g ON g.region_code = c.region_code)"""

PERIOD_OVER_PERIOD_SQL = f"""{_WP},
l AS (SELECT country_code, parameter, year, average,
             lag(year) OVER (PARTITION BY country_code, parameter ORDER BY year) AS previous_year,
             lag(average) OVER (PARTITION BY country_code, parameter ORDER BY year) AS previous_average FROM panel)
SELECT *, CASE WHEN previous_average <> 0
               THEN round(100 * (average - previous_average) / previous_average, 2) END AS pct_change
FROM l
"""

COUNTRY_RANKS_SQL = f"""{_WP}
SELECT country_code, parameter, year, average,
       CAST(rank() OVER (PARTITION BY parameter, year ORDER BY average) AS DOUBLE)
         + (count(*) OVER (PARTITION BY parameter, year, average) - 1) / 2.0 AS rank
FROM panel
"""

TOP_COUNTRIES_SQL = f"""{_WP},
e AS (SELECT country_code, avg(median) AS value FROM panel WHERE parameter = 'pm25' GROUP BY country_code)
SELECT CAST(row_number() OVER (ORDER BY value DESC, country_code) AS INTEGER) AS rank, country_code, value
FROM e WHERE value IS NOT NULL ORDER BY value DESC, country_code LIMIT 10
"""

PERIOD_MEANS_SQL = f"""{_WP},
c AS (SELECT p.parameter, p.year, p.country_code, avg(p.average) AS v, coalesce(any_value(r.rname), 'Autre') AS region
      FROM panel p LEFT JOIN {_REGION_SQL} r USING (country_code) GROUP BY p.parameter, p.year, p.country_code)
SELECT parameter, 'all' AS region, year, avg(v) AS mean, count(DISTINCT country_code) AS n_countries
FROM c GROUP BY parameter, year
UNION ALL
SELECT parameter, region, year, avg(v), count(DISTINCT country_code) FROM c GROUP BY parameter, region, year
"""

ENTITY_TREND_SQL = f"""{_WP},
g AS (SELECT country_code, parameter, count(DISTINCT year) AS n_years, regr_slope(average, year) AS slope,
             regr_r2(average, year) AS r2, arg_min(average, year) AS f, arg_max(average, year) AS l,
             max(CASE WHEN year = 2018 THEN average END) AS value_2018,
             max(CASE WHEN year = 2023 THEN average END) AS value_2023
      FROM panel GROUP BY country_code, parameter)
SELECT country_code, parameter, n_years, slope, r2, l - f AS change,
       CASE WHEN f > 0 THEN 100 * (l - f) / f ELSE 0 END AS pct_change,
       CASE WHEN slope < 0 THEN 'baisse' ELSE 'hausse' END AS direction, value_2018, value_2023
FROM g WHERE n_years >= 4
"""

CLASSIFY_TREND_SQL = f"""WITH t AS ({ENTITY_TREND_SQL})
SELECT t.country_code, coalesce(r.rname, 'Autre') AS region, t.slope,
       CASE WHEN t.slope < -0.5 THEN 'Amelioration' WHEN t.slope > 0.5 THEN 'Degradation' ELSE 'Stable' END AS class
FROM t LEFT JOIN {_REGION_SQL} r USING (country_code) WHERE t.parameter = 'pm25'
"""

_CHANGES_SQL = """(SELECT b.country_code, b.parameter, b.average AS value_before, a.average AS value_after,
       100 * (a.average - b.average) / b.average AS pct
  FROM panel b JOIN panel a ON a.country_code = b.country_code AND a.parameter = b.parameter
  WHERE b.year = 2019 AND a.year = 2020 AND b.average > 0)"""

PERIOD_CHANGE_SQL = f"""{_WP}
SELECT c.country_code, coalesce(r.rname, 'Autre') AS region, c.value_before, c.value_after,
       round(c.pct, 1) AS pct_change,
       CASE WHEN c.pct < -5 THEN 'Baisse' WHEN c.pct > 5 THEN 'Hausse' ELSE 'Stable' END AS class
FROM {_CHANGES_SQL} c LEFT JOIN {_REGION_SQL} r USING (country_code) WHERE c.parameter = 'pm25'
"""

CHANGE_SUMMARY_SQL = f"""{_WP},
c AS (SELECT parameter, pct, row_number() OVER (PARTITION BY parameter ORDER BY pct, country_code) AS rn,
             count(*) OVER (PARTITION BY parameter) AS n FROM {_CHANGES_SQL})
SELECT parameter, count(*) AS n, avg(pct) AS mean_change, max(CASE WHEN rn = n // 2 + 1 THEN pct END) AS upper_median,
       min(pct) AS largest_fall, max(pct) AS largest_rise
FROM c GROUP BY parameter
"""

TOP_MOVERS_SQL = f"""{_WP},
c AS (SELECT country_code, pct FROM {_CHANGES_SQL} WHERE parameter = 'pm25')
(SELECT 'fall' AS side, CAST(row_number() OVER (ORDER BY pct, country_code) AS INTEGER) AS rank, country_code,
        round(pct, 1) AS pct_change FROM c ORDER BY pct, country_code LIMIT 5)
UNION ALL
(SELECT 'rise', CAST(row_number() OVER (ORDER BY pct DESC, country_code) AS INTEGER), country_code, round(pct, 1)
 FROM c ORDER BY pct DESC, country_code LIMIT 5)
"""

PERIOD_MATRIX_SQL = f"""{_WP},
g AS (SELECT country_code, count(DISTINCT year) AS ny, avg(average) AS row_mean,
             map_from_entries([{', '.join("{'k': %d, 'v': max(CASE WHEN year = %d THEN average END)}" % (y, y)
                                          for y in range(2018, 2024))}]) AS vals
      FROM panel WHERE parameter = 'pm25' GROUP BY country_code HAVING count(DISTINCT year) >= 4)
SELECT CAST(row_number() OVER (ORDER BY row_mean DESC, country_code) AS INTEGER) AS rank, country_code, row_mean,
       vals AS "values"
FROM g WHERE (SELECT count(*) FROM g) >= 6 ORDER BY row_mean DESC, country_code LIMIT 30
"""

PERIOD_OVER_PERIOD_SQL = decimal_rounding_sql(PERIOD_OVER_PERIOD_SQL)
PERIOD_CHANGE_SQL = decimal_rounding_sql(PERIOD_CHANGE_SQL)
TOP_MOVERS_SQL = decimal_rounding_sql(TOP_MOVERS_SQL)
