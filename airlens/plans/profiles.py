"""Profiles of the panel and of wide table A: coverage, descriptive statistics, shares and headline figures.

Wide columns are unpivoted to (column_name, value) rows first, so one grouped
aggregate profiles every column at once and the work is spread by column, not
held per row.  Exact quantiles come from grouped_stats, which checks how many
distinct values a group holds before choosing its plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.columns import POLLUTANT_CODES, POLLUTION_COLUMNS, safe_div
from airlens.operators.quantiles import grouped_stats
from airlens.plans import dimensions as dims
from airlens.plans.bases import ANALYSIS_BASE_SQL, FUSED_BASE_SQL, GDP, read_analysis_base, read_fused_base
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, PANEL_INPUTS, read_panel
from airlens.sources.sinks import export_records_json
from airlens.sources.stages import table_home
from airlens.sources.tables import COUNTRIES, POLLUTANTS, load

DESCRIBED_COLUMNS = (*POLLUTION_COLUMNS, "n_cities", "urban_population_total", "pollution_index")
STAT_FIELDS = ("average", "median", "min", "max", "std", "measurement_count")


def long_columns(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """(ids…, column_name, value) rows of the listed columns, values as double, NULLs kept."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), "column_name", "value")


# --- the serving document ------------------------------------------------------------------------------------

def nest_panel(panel: DataFrame) -> DataFrame:
    """One JSON document per country: year (as text) → parameter → statistics."""
    per_year = panel.groupBy("country_code", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", F.struct(*STAT_FIELDS)))).alias("_m"))
    per_country = per_year.groupBy("country_code").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), "_m"))).alias("_doc"))
    names = panel.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    return per_country.join(names, "country_code").select(
        "country_code", "country_name", F.to_json("_doc", {"ignoreNullFields": "false"}).alias("document"))


def dashboard_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One nested serving document per country, written as JSON records that keep null fields at `output`
    (by default the job's folder in the work folder)."""
    docs = nest_panel(read_panel(spark, root))
    output = output or table_home(spark, "dashboard_export", root, PANEL_INPUTS)
    if output:
        export_records_json(docs, output)
    return docs


# --- panel coverage --------------------------------------------------------------------------------------------

def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Panel coverage per year and per pollutant: rows, countries, pollutant list and year span."""
    p = read_panel(spark, root)
    by_year = p.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.count_distinct("country_code").alias("n_countries"),
        F.array_sort(F.collect_set("parameter")).alias("parameters"))
    by_param = p.groupBy("parameter").agg(
        F.count("*").alias("n_rows"), F.count_distinct("country_code").alias("n_countries"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return by_year.select(F.lit("year").alias("grain"), F.col("year").cast("string").alias("group_value"),
                          "n_rows", "n_countries", "parameters", F.col("year").alias("first_year"),
                          F.col("year").alias("last_year")).unionByName(
        by_param.select(F.lit("parameter").alias("grain"), F.col("parameter").alias("group_value"), "n_rows",
                        "n_countries", F.array("parameter").alias("parameters"), "first_year", "last_year"))


# --- profiles of wide table A ------------------------------------------------------------------------------------

def profile_columns(df: DataFrame, cols: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """Per listed column over its non-null values: n, mean, sample and population std, min, max, quantiles,
    and rows = the table's row count.  Columns without values still get a row."""
    long = long_columns(df, cols)
    stats = grouped_stats(long, ["column_name"], "value", quantiles)
    samp = long.groupBy("column_name").agg(F.stddev_samp("value").alias("std_samp"), F.count("*").alias("rows"))
    return samp.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of each numeric column of the analysis table."""
    prof = profile_columns(read_analysis_base(spark, root), DESCRIBED_COLUMNS,
                           {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return prof.select("column_name", F.col("n").alias("count"), "mean", F.col("std_samp").alias("std"), "min",
                       "q1", "median", "q3", "max", (100 * F.col("n") / F.col("rows")).alias("pct_non_null"))


def variable_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per pollutant column: coverage, spread and max-to-min ratio across countries."""
    prof = profile_columns(read_analysis_base(spark, root), POLLUTION_COLUMNS, {})
    return prof.select("column_name", "n", (100 * F.col("n") / F.col("rows")).alias("coverage_pct"), "mean",
                       F.col("std_samp").alias("std"),
                       F.when(F.col("mean") != 0, 100 * F.col("std_samp") / F.col("mean")).alias("cv_pct"),
                       "min", "max", F.when(F.col("min") > 0, F.col("max") / F.col("min")).alias("max_min_ratio"))


def exceedance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of countries strictly above each pollutant's limit (annual, else daily)."""
    long = long_columns(read_analysis_base(spark, root), POLLUTION_COLUMNS).where(F.col("value").isNotNull())
    limits = load(spark, root, POLLUTANTS).select(
        F.concat(F.lit("pollution_"), F.col("code")).alias("column_name"), F.col("code").alias("parameter"),
        F.coalesce("annual_limit", "daily_limit").alias("limit")).where(F.col("limit").isNotNull())
    counts = long.join(limits.select("column_name", "limit"), "column_name").groupBy("column_name").agg(
        F.count("*").alias("_n"), F.count_if(F.col("value") > F.col("limit")).alias("_e"))
    j = limits.join(counts, "column_name", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    e = F.coalesce("_e", F.lit(0)).cast("long")
    return j.select("parameter", "limit", n.alias("n_countries"), e.alias("n_exceeding"),
                    F.when(n > 0, 100 * e / n).alias("pct_exceeding"))


def central_tendency(spark: SparkSession, root: str, min_n: int = 5) -> DataFrame:
    """Mean, median, their ratio and upper percentiles of each pollutant with at least min_n values."""
    prof = profile_columns(read_analysis_base(spark, root), POLLUTION_COLUMNS,
                           {"median": 0.5, "p95": 0.95, "p99": 0.99}).where(F.col("n") >= min_n)
    return prof.select("column_name", "n", "mean", "median",
                       F.when(F.col("median") != 0, F.col("mean") / F.col("median")).alias("mean_median_ratio"),
                       "p95", "p99")


def category_share(spark: SparkSession, root: str, cols: Sequence[str] = ("income_class", "urban_class")) -> DataFrame:
    """Counts and shares of each class; NULL classes are not listed but count in the denominator."""
    a = read_analysis_base(spark, root)
    long = a.select(*cols).unpivot([], list(cols), "column_name", "category")
    g = long.groupBy("column_name", "category").agg(F.count("*").alias("n"))
    total = a.agg(F.count("*").alias("_rows"))
    return g.where(F.col("category").isNotNull()).crossJoin(F.broadcast(total)).select(
        "column_name", "category", "n", (100 * F.col("n") / F.col("_rows")).alias("pct"))


def _n_present(cols: Sequence[str]) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def coverage_sweep(spark: SparkSession, root: str, max_t: int = len(POLLUTANT_CODES)) -> DataFrame:
    """For t = 1..max_t: countries with at least t pollutants, and GDP statistics among them (3 values needed)."""
    a = read_analysis_base(spark, root).select(_n_present(POLLUTION_COLUMNS).alias("_np"),
                                                F.col("indicators")[GDP].alias("_gdp"))
    rows = a.agg(F.count("*").alias("_rows"))
    per_t = a.where(F.col("_np") >= 1).select(F.explode(F.sequence(F.lit(1), F.col("_np"))).alias("t"), "_gdp")
    g = per_t.groupBy("t").agg(F.count("*").alias("_kept"), F.count("_gdp").alias("_ng"),
                               F.avg("_gdp").alias("_m"), F.median("_gdp").alias("_med"),
                               F.stddev_samp("_gdp").alias("_s"))
    grid = a.sparkSession.range(1, max_t + 1).select(F.col("id").cast("int").alias("t"))
    j = grid.join(g, "t", "left").crossJoin(F.broadcast(rows))
    kept = F.coalesce("_kept", F.lit(0)).cast("long")
    ok = F.col("_ng") >= 3
    return j.select(F.col("t").alias("min_pollutants"), kept.alias("kept"),
                    (100 * kept / F.col("_rows")).alias("pct_kept"), F.when(ok, F.col("_m")).alias("gdp_mean"),
                    F.when(ok, F.col("_med")).alias("gdp_median"), F.when(ok, F.col("_s")).alias("gdp_std"))


def theme_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per theme of fused table B: columns, rows fully and partly filled and their shares; then an 'all' row."""
    return theme_completeness_of(read_fused_base(spark, root), dims.theme_indicator_means(spark, root))


def theme_completeness_of(fused: DataFrame, theme_means: DataFrame) -> DataFrame:
    b = fused.select("features")
    themes = theme_means.groupBy("theme").agg(F.array_sort(F.collect_set("column_name")).alias("_cols"))
    # One row per (table row, theme): the themes are the catalog's few, so the product stays small.
    filled = b.crossJoin(F.broadcast(themes)).select(
        "theme", F.size("_cols").alias("n_columns"),
        F.size(F.filter("_cols", lambda c: F.col("features")[c].isNotNull())).alias("_f"))
    g = filled.groupBy("theme", "n_columns").agg(
        F.count_if(F.col("_f") == F.col("n_columns")).alias("full"),
        F.count_if((F.col("_f") > 0) & (F.col("_f") < F.col("n_columns"))).alias("partial"))
    rows = b.agg(F.count("*").alias("_rows"))
    per_theme = themes.select("theme").join(g, "theme", "left").crossJoin(F.broadcast(rows)).select(
        "theme", F.col("n_columns").cast("long"), F.coalesce("full", F.lit(0)).alias("full"),
        F.coalesce("partial", F.lit(0)).alias("partial"),
        F.try_divide(100 * F.coalesce("full", F.lit(0)), F.col("_rows")).alias("full_pct"),
        F.try_divide(100 * F.coalesce("partial", F.lit(0)), F.col("_rows")).alias("partial_pct"),
        F.lit(None).cast("double").alias("mean_full_pct"))
    overall = per_theme.agg(F.avg("full_pct").alias("mean_full_pct")).select(
        F.lit("all").alias("theme"), F.lit(None).cast("long").alias("n_columns"),
        F.lit(None).cast("long").alias("full"), F.lit(None).cast("long").alias("partial"),
        F.lit(None).cast("double").alias("full_pct"), F.lit(None).cast("double").alias("partial_pct"),
        "mean_full_pct")
    return per_theme.unionByName(overall)


# --- city profiles ---------------------------------------------------------------------------------------------

def compare_groups(spark: SparkSession, root: str) -> DataFrame:
    """Capital cities ('primary') against the rest: count and median population."""
    c = dims.clean_city_records(spark, root)
    group = F.when(F.col("capital").eqNullSafe("primary"), "capital").otherwise("other")
    return c.select(group.alias("group"), "population").groupBy("group").agg(
        F.count("*").alias("n"), F.count("population").alias("n_with_population"),
        F.median("population").alias("median_population"))


def group_dispersion(spark: SparkSession, root: str, min_n: int = 5, top: int = 5) -> DataFrame:
    """Spread of city populations within countries (by ISO3); the `top` most unequal by CV."""
    c = dims.clean_city_records(spark, root).where(F.col("population").isNotNull())
    g = c.groupBy("iso3").agg(F.count("*").alias("n"), F.avg("population").alias("mean"),
                              F.stddev_samp("population").alias("std")).where(F.col("n") >= min_n)
    g = g.withColumn("cv_pct", F.when(F.col("mean") != 0, 100 * F.col("std") / F.col("mean")))
    w = Window.orderBy(F.desc_nulls_last("cv_pct"), "iso3")
    return g.orderBy(F.desc_nulls_last("cv_pct"), "iso3").limit(top).select(
        F.row_number().over(w).cast("int").alias("rank"), "iso3", "n", "mean", "std", "cv_pct")


def representativeness(spark: SparkSession, root: str) -> DataFrame:
    """How the measured countries compare with all countries: coverage, latitudes, hemispheres and GDP."""
    a = read_analysis_base(spark, root)
    rollup = dims.city_country_rollup(spark, root)
    lat = rollup.groupBy("country_code_iso2").agg(F.min_by("mean_latitude", F.struct("country_code_iso3", "country"))
                                                  .alias("lat"))
    s = a.join(lat, a.country_code == lat.country_code_iso2, "left").select(
        "lat", F.col("indicators")[GDP].alias("gdp"))
    universe = load(spark, root, COUNTRIES).agg(F.count("*").alias("_u"))
    stats = s.agg(F.count("*").alias("_n"), F.avg("lat").alias("lat_mean"), F.median("lat").alias("lat_median"),
                  F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"), F.count("lat").alias("_nl"),
                  F.count_if(F.col("lat") > 0).alias("_north"), F.count_if(F.col("lat") < 0).alias("_south"),
                  F.avg("gdp").alias("gdp_mean"), F.median("gdp").alias("gdp_median"))
    return stats.crossJoin(universe).select(
        (100 * F.col("_n") / F.col("_u")).alias("coverage_pct"), "lat_mean", "lat_median", "lat_min", "lat_max",
        safe_div(100 * F.col("_north"), F.col("_nl")).alias("north_pct"),
        safe_div(100 * F.col("_south"), F.col("_nl")).alias("south_pct"), "gdp_mean", "gdp_median")


# --- distribution summaries ------------------------------------------------------------------------------------

def value_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of panel averages per pollutant over [min, max], the last bin closed; empty bins kept."""
    p = read_panel(spark, root).where(F.col("average").isNotNull())
    rng = p.groupBy("parameter").agg(F.min("average").alias("_lo"), F.max("average").alias("_hi"))
    nb = F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("average") - F.col("_lo")) / width).cast("int"), F.lit(bins - 1)))
    counts = p.join(rng, "parameter").select("parameter", idx.alias("bin")).groupBy("parameter", "bin").agg(
        F.count("*").alias("_n"))
    grid = rng.select("parameter", "_lo", "_hi", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    lower = F.col("_lo") + F.col("bin") * width
    upper = F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * width))
    return grid.join(counts, ["parameter", "bin"], "left").select(
        "parameter", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n"))


def box_numbers(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier count per group."""
    by = list(by)
    q = grouped_stats(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    w = df.join(q.select(*by, "_lo", "_hi"), by).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"))
    return q.join(w, by).select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of PM2.5 per income class."""
    a = read_analysis_base(spark, root).where(F.col("pollution_pm25").isNotNull() & F.col("income_class").isNotNull())
    return box_numbers(a.select("income_class", "pollution_pm25"), ["income_class"], "pollution_pm25")


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures: countries, total measurements, and per pollutant the median and share above the limit."""
    a = read_analysis_base(spark, root)
    long = long_columns(a, POLLUTION_COLUMNS).where(F.col("value").isNotNull())
    lim = load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"), "annual_limit",
                                               F.concat(F.lit("pollution_"), F.col("code")).alias("column_name"))
    per = long.join(lim, "column_name").groupBy("parameter").agg(
        F.median("value").alias("median"), F.count("*").alias("_n"),
        F.count_if(F.col("value") > F.col("annual_limit")).alias("_above"))
    consts = a.agg(F.count("*").alias("n_countries")).crossJoin(
        read_panel(spark, root).agg(F.sum("measurement_count").cast("long").alias("total_measurements")))
    j = lim.join(per, "parameter", "left").crossJoin(F.broadcast(consts))
    return j.select("parameter", "n_countries", "total_measurements", "median",
                    F.when(F.col("annual_limit").isNotNull() & (F.col("_n") > 0),
                           100 * F.col("_above") / F.col("_n")).alias("pct_above"))


# --- dashboard statistics ----------------------------------------------------------------------------------------

def entity_values(panel: DataFrame, parameter: str = "pm25", stat: str = "median", period="all") -> DataFrame:
    """Per country: the statistic in one year, or with 'all' the mean of the yearly statistic."""
    rows = panel.where(F.col("parameter") == parameter)
    if period != "all":
        rows = rows.where(F.col("year") == int(period))
    return rows.groupBy("country_code").agg(F.avg(stat).alias("value"))


def entity_stat(spark: SparkSession, root: str, parameter: str = "pm25", stat: str = "median",
                period="all") -> DataFrame:
    """A country's median or average of a pollutant for one year, or the mean of that statistic over years."""
    return entity_values(read_panel(spark, root), parameter, stat, period)


def global_stat(spark: SparkSession, root: str, parameter: str = "pm25", stat: str = "median",
                period="all") -> DataFrame:
    """Median of the countries' values when the statistic is median, else their mean."""
    e = entity_values(read_panel(spark, root), parameter, stat, period)
    agg = F.median("value") if stat == "median" else F.avg("value")
    return e.agg(agg.alias("value"), F.count("value").alias("n_countries"))


# Order in which tied pollutants are preferred when naming a country's dominant one (co is never considered).
DOMINANT_ORDER = ("pm25", "pm10", "no2", "o3", "so2")


def dominant_of(panel: DataFrame, limits: DataFrame, period="all") -> DataFrame:
    rows = panel if period == "all" else panel.where(F.col("year") == int(period))
    vals = rows.where(F.col("parameter").isin(list(DOMINANT_ORDER))).groupBy("country_code", "parameter").agg(
        F.avg("average").alias("_v"))
    prio = F.create_map(*[x for i, p in enumerate(DOMINANT_ORDER) for x in (F.lit(p), F.lit(i))])
    r = vals.join(limits.where(F.col("annual_limit").isNotNull()), "parameter").select(
        "country_code", "parameter", (F.col("_v") / F.col("annual_limit")).alias("ratio"),
        prio[F.col("parameter")].alias("_prio")).where(F.col("ratio") > 0)
    best = F.max_by(F.struct("parameter", "ratio"), F.struct("ratio", -F.col("_prio")))
    return r.groupBy("country_code").agg(best.alias("_b")).select(
        "country_code", F.col("_b.parameter").alias("dominant"), F.col("_b.ratio").alias("ratio"))


def dominant_variable(spark: SparkSession, root: str, period="all") -> DataFrame:
    """Per country, the pollutant furthest above its limit relative to that limit."""
    limits = load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"), "annual_limit")
    return dominant_of(read_panel(spark, root), limits, period)


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

_WP = f"WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL})"
_WA = f"WITH a AS ({ANALYSIS_BASE_SQL})"


def _unpivot_a(cols: Sequence[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM a" for c in cols)


DASHBOARD_EXPORT_SQL = f"""{_WP},
y AS (SELECT country_code, year, map_from_entries(list({{'k': parameter, 'v': {{'average': average,
        'median': median, 'min': min, 'max': max, 'std': std, 'measurement_count': measurement_count}}}})) AS m
      FROM panel GROUP BY country_code, year)
SELECT y.country_code, any_value(n.country_name) AS country_name,
       CAST(to_json(map_from_entries(list({{'k': CAST(year AS VARCHAR), 'v': m}}))) AS VARCHAR) AS document
FROM y JOIN (SELECT country_code, min(country_name) AS country_name FROM panel GROUP BY country_code) n
  USING (country_code)
GROUP BY y.country_code
"""

COVERAGE_SUMMARY_SQL = f"""{_WP}
SELECT 'year' AS grain, CAST(year AS VARCHAR) AS group_value, count(*) AS n_rows,
       count(DISTINCT country_code) AS n_countries, list_sort(list_distinct(list(parameter))) AS parameters,
       year AS first_year, year AS last_year
FROM panel GROUP BY year
UNION ALL
SELECT 'parameter', parameter, count(*), count(DISTINCT country_code), [parameter], min(year), max(year)
FROM panel GROUP BY parameter
"""

DESCRIBE_COLUMNS_SQL = f"""{_WA}, l AS ({_unpivot_a(DESCRIBED_COLUMNS)})
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max, 100.0 * count(value) / count(*) AS pct_non_null
FROM l GROUP BY column_name
"""

VARIABLE_PROFILE_SQL = f"""{_WA}, l AS ({_unpivot_a(POLLUTION_COLUMNS)})
SELECT column_name, count(value) AS n, 100.0 * count(value) / count(*) AS coverage_pct, avg(value) AS mean,
       stddev_samp(value) AS std,
       CASE WHEN avg(value) <> 0 THEN 100 * stddev_samp(value) / avg(value) END AS cv_pct,
       min(value) AS min, max(value) AS max, CASE WHEN min(value) > 0 THEN max(value) / min(value) END AS max_min_ratio
FROM l GROUP BY column_name
"""

EXCEEDANCE_RATE_SQL = f"""{_WA}, l AS ({_unpivot_a(POLLUTION_COLUMNS)})
SELECT p.code AS parameter, coalesce(p.annual_limit, p.daily_limit) AS "limit", count(l.value) AS n_countries,
       count(*) FILTER (WHERE l.value > coalesce(p.annual_limit, p.daily_limit)) AS n_exceeding,
       CASE WHEN count(l.value) > 0 THEN 100.0 * count(*) FILTER (
         WHERE l.value > coalesce(p.annual_limit, p.daily_limit)) / count(l.value) END AS pct_exceeding
FROM pollutants p LEFT JOIN l ON l.column_name = 'pollution_' || p.code
WHERE coalesce(p.annual_limit, p.daily_limit) IS NOT NULL
GROUP BY p.code, p.annual_limit, p.daily_limit
"""

CENTRAL_TENDENCY_SQL = f"""{_WA}, l AS ({_unpivot_a(POLLUTION_COLUMNS)})
SELECT column_name, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       CASE WHEN quantile_cont(value, 0.5) <> 0 THEN avg(value) / quantile_cont(value, 0.5) END AS mean_median_ratio,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM l GROUP BY column_name HAVING count(value) >= 5
"""

CATEGORY_SHARE_SQL = f"""{_WA},
l AS (SELECT 'income_class' AS column_name, income_class AS category FROM a
      UNION ALL SELECT 'urban_class', urban_class FROM a)
SELECT column_name, category, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM a) AS pct
FROM l WHERE category IS NOT NULL GROUP BY column_name, category
"""

_NP_SQL = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in POLLUTION_COLUMNS)

COVERAGE_SWEEP_SQL = f"""{_WA},
x AS (SELECT {_NP_SQL} AS np, indicators['{GDP}'] AS gdp FROM a)
SELECT CAST(t AS INTEGER) AS min_pollutants, count(x.np) AS kept,
       100.0 * count(x.np) / (SELECT count(*) FROM a) AS pct_kept,
       CASE WHEN count(gdp) >= 3 THEN avg(gdp) END AS gdp_mean,
       CASE WHEN count(gdp) >= 3 THEN quantile_cont(gdp, 0.5) END AS gdp_median,
       CASE WHEN count(gdp) >= 3 THEN stddev_samp(gdp) END AS gdp_std
FROM range(1, 7) r(t) LEFT JOIN x ON x.np >= r.t GROUP BY t
"""

THEME_COMPLETENESS_SQL = f"""WITH b AS ({FUSED_BASE_SQL}),
t AS (SELECT theme, list(DISTINCT column_name) AS cols FROM ({dims.THEME_INDICATOR_MEANS_SQL}) GROUP BY theme),
f AS (SELECT t.theme, len(t.cols) AS nc,
             len(list_filter(t.cols, lambda c: b.features[c] IS NOT NULL)) AS filled
      FROM b, t),
g AS (SELECT theme, CAST(any_value(nc) AS BIGINT) AS n_columns, count(*) FILTER (WHERE filled = nc) AS full,
             count(*) FILTER (WHERE filled > 0 AND filled < nc) AS partial,
             100.0 * count(*) FILTER (WHERE filled = nc) / (SELECT count(*) FROM b) AS full_pct,
             100.0 * count(*) FILTER (WHERE filled > 0 AND filled < nc) / (SELECT count(*) FROM b) AS partial_pct,
             CAST(NULL AS DOUBLE) AS mean_full_pct
      FROM f GROUP BY theme)
SELECT * FROM g
UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, NULL, (SELECT avg(full_pct) FROM g)
"""

COMPARE_GROUPS_SQL = f"""
SELECT CASE WHEN capital = 'primary' THEN 'capital' ELSE 'other' END AS "group", count(*) AS n,
       count(population) AS n_with_population, quantile_cont(population, 0.5) AS median_population
FROM ({dims.CLEAN_CITY_RECORDS_SQL}) GROUP BY 1
"""

GROUP_DISPERSION_SQL = f"""
WITH g AS (SELECT iso3, count(*) AS n, avg(population) AS mean, stddev_samp(population) AS std
           FROM ({dims.CLEAN_CITY_RECORDS_SQL}) WHERE population IS NOT NULL GROUP BY iso3 HAVING count(*) >= 5),
c AS (SELECT *, CASE WHEN mean <> 0 THEN 100 * std / mean END AS cv_pct FROM g)
SELECT CAST(row_number() OVER (ORDER BY cv_pct DESC NULLS LAST, iso3) AS INTEGER) AS rank, iso3, n, mean, std, cv_pct
FROM c ORDER BY cv_pct DESC NULLS LAST, iso3 LIMIT 5
"""

REPRESENTATIVENESS_SQL = f"""{_WA},
r AS (SELECT country_code_iso2, arg_min(mean_latitude, {{'i': country_code_iso3, 'c': country}}) AS lat
      FROM ({dims.CITY_COUNTRY_ROLLUP_SQL}) GROUP BY country_code_iso2),
s AS (SELECT r.lat, a.indicators['{GDP}'] AS gdp FROM a LEFT JOIN r ON r.country_code_iso2 = a.country_code)
SELECT 100.0 * count(*) / (SELECT count(*) FROM countries) AS coverage_pct, avg(lat) AS lat_mean,
       quantile_cont(lat, 0.5) AS lat_median, min(lat) AS lat_min, max(lat) AS lat_max,
       CASE WHEN count(lat) > 0 THEN 100.0 * count(*) FILTER (WHERE lat > 0) / count(lat) END AS north_pct,
       CASE WHEN count(lat) > 0 THEN 100.0 * count(*) FILTER (WHERE lat < 0) / count(lat) END AS south_pct,
       avg(gdp) AS gdp_mean, quantile_cont(gdp, 0.5) AS gdp_median
FROM s
"""

VALUE_HISTOGRAM_SQL = f"""{_WP},
r AS (SELECT parameter, min(average) AS lo, max(average) AS hi FROM panel WHERE average IS NOT NULL GROUP BY parameter),
b AS (SELECT p.parameter, CASE WHEN r.hi = r.lo THEN 0
             ELSE least(CAST(floor((p.average - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER), 19) END AS bin
      FROM panel p JOIN r USING (parameter) WHERE p.average IS NOT NULL),
c AS (SELECT parameter, bin, count(*) AS n FROM b GROUP BY parameter, bin),
g AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(0, 20) t(i) WHERE r.hi > r.lo OR i = 0)
SELECT g.parameter, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 20) AS lower,
       CASE WHEN g.hi = g.lo OR g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) END AS upper,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (parameter, bin)
"""

BOX_STATS_SQL = f"""{_WA},
v AS (SELECT income_class, pollution_pm25 AS x FROM a WHERE pollution_pm25 IS NOT NULL AND income_class IS NOT NULL),
q AS (SELECT income_class, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY income_class),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.income_class, f.n, f.q1, f.median, f.q3, min(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_low,
       max(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_high,
       count(*) FILTER (WHERE x < lo OR x > hi) AS n_outliers
FROM f JOIN v USING (income_class) GROUP BY f.income_class, f.n, f.q1, f.median, f.q3
"""

KPI_SUMMARY_SQL = f"""{_WA}, panel AS ({ANNUAL_COUNTRY_STATS_SQL}), l AS ({_unpivot_a(POLLUTION_COLUMNS)})
SELECT p.code AS parameter, (SELECT count(*) FROM a) AS n_countries,
       (SELECT CAST(sum(measurement_count) AS BIGINT) FROM panel) AS total_measurements,
       quantile_cont(l.value, 0.5) AS median,
       CASE WHEN p.annual_limit IS NOT NULL AND count(l.value) > 0
            THEN 100.0 * count(*) FILTER (WHERE l.value > p.annual_limit) / count(l.value) END AS pct_above
FROM pollutants p LEFT JOIN l ON l.column_name = 'pollution_' || p.code AND l.value IS NOT NULL
GROUP BY p.code, p.annual_limit
"""

ENTITY_STAT_SQL = f"""{_WP}
SELECT country_code, avg(median) AS value FROM panel WHERE parameter = 'pm25' GROUP BY country_code
"""

GLOBAL_STAT_SQL = f"""{_WP}
SELECT quantile_cont(value, 0.5) AS value, count(value) AS n_countries
FROM (SELECT country_code, avg(median) AS value FROM panel WHERE parameter = 'pm25' GROUP BY country_code)
"""

DOMINANT_VARIABLE_SQL = f"""{_WP},
v AS (SELECT country_code, parameter, avg(average) AS v FROM panel
      WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2') GROUP BY country_code, parameter),
r AS (SELECT v.country_code, v.parameter, v.v / l.annual_limit AS ratio,
             list_position(['pm25', 'pm10', 'no2', 'o3', 'so2'], v.parameter) AS prio
      FROM v JOIN pollutants l ON l.code = v.parameter WHERE l.annual_limit IS NOT NULL AND v.v / l.annual_limit > 0)
SELECT country_code, arg_max(parameter, {{'r': ratio, 'p': -prio}}) AS dominant, max(ratio) AS ratio
FROM r GROUP BY country_code
"""
