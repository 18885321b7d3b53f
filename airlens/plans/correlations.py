"""Correlation studies, fits, shape and normality tests, and independence tests over the wide tables.

Inputs are wide table A (all-year pollutant means and latest indicators) and
wide table B (latest-year pollutants and the themes' filtered indicator
means).  Each study pairs columns inside each row and aggregates per pair, so
the number of countries (or entities) only adds rows to one aggregate.  Small
fitted models (a 3 × 3 normal-equation system) are solved on the Spark driver
from one aggregated row of power sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.columns import POLLUTION_COLUMNS, safe_corr
from airlens.functions.tails import normal_quantile
from airlens.operators.correlate import (chi_square_tests, crosstab, map_values, named_values, pairs, pearson_by,
                                         shapiro_wilk, spearman_by, stars, strength, with_p_value)
from airlens.operators.ranks import global_positions
from airlens.plans import dimensions as dims
from airlens.plans.bases import ANALYSIS_BASE_SQL, FUSED_BASE_SQL, GDP, read_analysis_base, read_fused_base
from airlens.plans.panel import ANNUAL_COUNTRY_STATS_SQL, read_panel
from airlens.plans.profiles import dominant_of
from airlens.plans.trends import OTHER_REGION, classify_trend, period_change, with_region
from airlens.sources.tables import POLLUTANTS, load

PM25_COLUMN = "pollution_pm25"

# Theme of a fused-table feature, from its column-name prefix.
FEATURE_THEMES = {prefix: theme for theme, prefix in dims.THEME_PREFIXES.items()}

# PM2.5 level classes of the independence tests (upper bound included; 0 or below has none).
LEVEL_EDGES = (10, 25, 50)
LEVEL_LABELS = ("Faible (<10)", "Modere (10-25)", "Eleve (25-50)", "Tres eleve (>50)")


def _feature_theme(col: str) -> F.Column:
    expr = F.lit(None).cast("string")
    for prefix, theme in FEATURE_THEMES.items():
        expr = F.when(F.col(col).startswith(prefix), F.lit(theme)).otherwise(expr)
    return expr


# --- Pearson and Spearman tables ---------------------------------------------------------------------------

def pearson_pairwise_of(fused: DataFrame, min_n: int = 10) -> DataFrame:
    p = pairs(fused, named_values(POLLUTION_COLUMNS), map_values("features"))
    r = pearson_by(p, ["x", "y"]).where((F.col("n") >= min_n) & F.col("r").isNotNull())
    r = with_p_value(r)
    return r.select(F.col("x").alias("pollutant"), F.col("y").alias("feature"), _feature_theme("y").alias("theme"),
                    "r", "p_value", "n", (F.col("p_value") < 0.05).alias("sig_05"),
                    (F.col("p_value") < 0.01).alias("sig_01"), strength("r").alias("strength"))


def pearson_pairwise(spark: SparkSession, root: str, min_n: int = 10) -> DataFrame:
    """Pearson correlation of each pollutant with each fused indicator, nulls dropped per pair."""
    return pearson_pairwise_of(read_fused_base(spark, root), min_n)


def _indicator_codes(a: DataFrame) -> DataFrame:
    return a.select(F.explode(F.map_keys("indicators")).alias("y")).distinct()


def spearman_table(a: DataFrame, xs: Sequence[str], min_n: int = 5) -> DataFrame:
    """Spearman ρ, p and n of each x column against each indicator code of the rows' indicator maps."""
    p = pairs(a, named_values(xs), map_values("indicators"))
    s = with_p_value(spearman_by(p, ["x", "y"]))
    grid = a.sparkSession.createDataFrame([(x,) for x in xs], "x string").crossJoin(_indicator_codes(a))
    j = grid.join(s, ["x", "y"], "left")
    n = F.coalesce("n", F.lit(0)).cast("int")
    ok = n >= min_n
    return j.select("x", "y", F.when(ok, F.col("r")).alias("rho"), F.when(ok, F.col("p_value")).alias("p_value"),
                    n.alias("n")).withColumn("stars", stars("p_value"))


def spearman_tests(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation with p-value for each pollutant against each latest indicator."""
    return spearman_table(read_analysis_base(spark, root), POLLUTION_COLUMNS)


def matrix_values(a: DataFrame) -> F.Column:
    """All numeric columns of table A as (name, value) entries: pollutants, index, indicators."""
    return F.concat(named_values([*POLLUTION_COLUMNS, "pollution_index"]), map_values("indicators"))


def correlation_matrix_of(a: DataFrame, method: str = "pearson") -> DataFrame:
    vals = matrix_values(a)
    names = a.select(F.explode(vals).alias("_e")).select(F.col("_e.k").alias("name")).distinct()
    grid = names.select(F.col("name").alias("a")).crossJoin(names.select(F.col("name").alias("b")))
    p = pairs(a, vals, vals).withColumnsRenamed({"x": "a", "y": "b"})
    stats = pearson_by(p, ["a", "b"]) if method == "pearson" else spearman_by(p, ["a", "b"])
    j = grid.join(stats, ["a", "b"], "left")
    return j.select("a", "b", F.lit(method).alias("method"), "r", F.coalesce("n", F.lit(0)).cast("int").alias("n"))


def correlation_matrix(spark: SparkSession, root: str, method: str = "pearson") -> DataFrame:
    """Full pairwise-complete Pearson or Spearman matrix of the analysis table's numeric columns."""
    return correlation_matrix_of(read_analysis_base(spark, root), method)


def pollutant_cross_correlation(spark: SparkSession, root: str, min_n: int = 10) -> DataFrame:
    """Spearman correlation between every ordered pair of distinct pollutant columns across countries."""
    a = read_analysis_base(spark, root)
    p = pairs(a, named_values(POLLUTION_COLUMNS), named_values(POLLUTION_COLUMNS)).where(F.col("x") != F.col("y"))
    s = spearman_by(p, ["x", "y"])
    grid = spark.createDataFrame([(x, y) for x in POLLUTION_COLUMNS for y in POLLUTION_COLUMNS if x != y],
                                 "x string, y string")
    j = grid.join(s, ["x", "y"], "left")
    n = F.coalesce("n", F.lit(0)).cast("int")
    constant = F.coalesce(F.col("x_constant") | F.col("y_constant"), F.lit(False))
    rho = F.when(n < min_n, None).when(constant, F.lit(0.0)).otherwise(F.col("r"))
    out = j.select(F.col("x").alias("a"), F.col("y").alias("b"), rho.alias("rho"), n.alias("n"))
    t_abs = F.when(F.abs("rho") >= 1, F.lit(float("inf"))).otherwise(
        F.abs(F.col("rho")) * F.sqrt((F.col("n") - 2) / (1 - F.col("rho") ** 2)))
    return out.withColumn("significant", F.coalesce(t_abs > 1.96, F.lit(False)))


def correlation_summary_of(corrs: DataFrame) -> DataFrame:
    g = corrs.groupBy("theme").agg(
        F.avg("r").alias("mean_r"), F.stddev_samp("r").alias("std_r"),
        F.count_if("sig_05").alias("n_significant"), F.count("*").alias("n_pairs"),
        F.avg(F.when(F.col("pollutant") == PM25_COLUMN, F.abs("r"))).alias("mean_abs_r_pm25"))
    top = g.agg(F.max("n_significant").alias("_top"))
    return g.crossJoin(F.broadcast(top)).withColumn("best", F.col("n_significant") == F.col("_top")).drop("_top")


def correlation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per theme: mean and spread of correlations, significant and total pairs, mean strength with PM2.5."""
    return correlation_summary_of(pearson_pairwise(spark, root))


def _n_present() -> F.Column:
    return sum((F.col(c).isNotNull().cast("int") for c in POLLUTION_COLUMNS), F.lit(0))


def correlation_sensitivity(spark: SparkSession, root: str, thresholds: Sequence[int] = (1, 2, 3),
                            min_n: int = 5) -> DataFrame:
    """Spearman PM2.5 against GDP per head recomputed at each completeness threshold."""
    a = read_analysis_base(spark, root)
    rows = a.select(_n_present().alias("_np"), F.col(PM25_COLUMN).alias("xv"),
                    F.col("indicators")[GDP].alias("yv")).where(
        F.col("xv").isNotNull() & F.col("yv").isNotNull() & ~F.isnan("xv") & ~F.isnan("yv"))
    t = spark.createDataFrame([(int(x),) for x in thresholds], "min_pollutants int")
    per_t = rows.join(t, F.col("_np") >= F.col("min_pollutants"))
    s = with_p_value(spearman_by(per_t, ["min_pollutants"]))
    j = t.join(s, "min_pollutants", "left")
    n = F.coalesce("n", F.lit(0)).cast("int")
    ok = n >= min_n
    return j.select("min_pollutants", F.when(ok, F.col("r")).alias("rho"), F.when(ok, F.col("p_value"))
                    .alias("p_value"), n.alias("n"))


# --- fits -------------------------------------------------------------------------------------------------

def linear_fit(spark: SparkSession, root: str, min_n: int = 3) -> DataFrame:
    """Least-squares line of PM2.5 on each indicator, on raw and ln(1 + v) scales, with endpoints and r."""
    a = read_analysis_base(spark, root)
    p = pairs(a, map_values("indicators"), named_values([PM25_COLUMN]))
    modes = spark.createDataFrame([(lx, ly) for lx in (False, True) for ly in (False, True)],
                                  "log_x boolean, log_y boolean")
    m = p.crossJoin(F.broadcast(modes)).where((~F.col("log_x") | (F.col("xv") > -1)) &
                                              (~F.col("log_y") | (F.col("yv") > -1)))
    m = m.select("x", "log_x", "log_y", F.when(F.col("log_x"), F.log1p("xv")).otherwise(F.col("xv")).alias("_x"),
                 F.when(F.col("log_y"), F.log1p("yv")).otherwise(F.col("yv")).alias("_y"))
    g = m.groupBy("x", "log_x", "log_y").agg(
        F.count("*").cast("int").alias("n"), F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"), safe_corr("_x", "_y").alias("r"),
        F.min("_x").alias("x_min"), F.max("_x").alias("x_max"))
    g = g.where((F.col("n") >= min_n) & (F.col("x_max") > F.col("x_min")))
    return g.select("x", "log_x", "log_y", "n", "slope", "intercept", "r", "x_min",
                    (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"), "x_max",
                    (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"))


KUZNETS_SCHEMA = ("n int, b0 double, b1 double, b2 double, r2 double, inverted_u boolean, turning_gdp double")


def kuznets_fit(spark: SparkSession, root: str, min_n: int = 10) -> DataFrame:
    """Inverted-U test: PM2.5 on ln GDP and its square, solved from one row of centred power sums."""
    a = read_analysis_base(spark, root)
    rows = a.select(F.col(PM25_COLUMN).alias("y"), F.log(F.col("indicators")[GDP]).alias("l")).where(
        F.col("y").isNotNull() & (F.col("indicators")[GDP] > 0))
    center = rows.agg(F.avg("l").alias("_c"))
    c = rows.crossJoin(F.broadcast(center)).select("y", (F.col("l") - F.col("_c")).alias("u"), "_c")
    sums = c.agg(F.count("*").alias("n"), F.first("_c").alias("c"),
                 *[F.sum(F.col("u") ** k).alias(f"u{k}") for k in range(1, 5)],
                 F.sum("y").alias("y0"), F.sum(F.col("y") * F.col("u")).alias("y1"),
                 F.sum(F.col("y") * F.col("u") ** 2).alias("y2"), F.sum(F.col("y") ** 2).alias("yy")).first()
    if sums is None or sums["n"] < min_n:
        return spark.createDataFrame([], KUZNETS_SCHEMA)
    n = sums["n"]
    xtx = np.array([[n, sums["u1"], sums["u2"]], [sums["u1"], sums["u2"], sums["u3"]],
                    [sums["u2"], sums["u3"], sums["u4"]]], dtype=float)
    xty = np.array([sums["y0"], sums["y1"], sums["y2"]], dtype=float)
    beta = np.linalg.pinv(xtx) @ xty
    sse = sums["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = sums["yy"] - sums["y0"] ** 2 / n
    cm = sums["c"]
    b2 = float(beta[2])
    b1 = float(beta[1] - 2 * beta[2] * cm)
    b0 = float(beta[0] - beta[1] * cm + beta[2] * cm * cm)
    r2 = float(1 - sse / sst) if sst > 0 else None
    turning = math.exp(-b1 / (2 * b2)) if b2 != 0 and abs(b1 / (2 * b2)) < 700 else None
    return spark.createDataFrame([(int(n), b0, b1, b2, r2, b2 < 0, turning)], KUZNETS_SCHEMA)


# --- distribution shape -----------------------------------------------------------------------------------

def shape_moments(spark: SparkSession, root: str, min_n: int = 8) -> DataFrame:
    """Biased skewness and excess kurtosis of each pollutant column with at least min_n values."""
    a = read_analysis_base(spark, root)
    long = a.select(F.explode(named_values(POLLUTION_COLUMNS)).alias("_e")).select(
        F.col("_e.k").alias("column_name"), F.col("_e.v").alias("x")).where(F.col("x").isNotNull())
    mean = long.groupBy("column_name").agg(F.avg("x").alias("_m"), F.count("*").alias("n"))
    c = long.join(mean, "column_name").select("column_name", "n", (F.col("x") - F.col("_m")).alias("d"))
    g = c.groupBy("column_name", "n").agg(*[F.avg(F.col("d") ** k).alias(f"m{k}") for k in (2, 3, 4)])
    pos = F.col("m2") > 0
    return g.where(F.col("n") >= min_n).select(
        "column_name", "n", F.when(pos, F.col("m3") / F.col("m2") ** 1.5).alias("skewness"),
        F.when(pos, F.col("m4") / F.col("m2") ** 2 - 3).alias("kurtosis"))


def normality_test(spark: SparkSession, root: str, min_n: int = 8) -> DataFrame:
    """Shapiro–Wilk normality of each pollutant column, raw and after log1p, and whether the log helps."""
    a = read_analysis_base(spark, root)
    long = a.select(F.explode(named_values(POLLUTION_COLUMNS)).alias("_e")).select(
        F.col("_e.k").alias("column_name"), F.col("_e.v").alias("x")).where(F.col("x").isNotNull())
    raw = shapiro_wilk(long, ["column_name"], "x", min_n)
    logged = shapiro_wilk(long.where(F.col("x") > -1).select("column_name", F.log1p("x").alias("lx")),
                          ["column_name"], "lx", min_n).select("column_name", F.col("w").alias("w_log"),
                                                               F.col("p_value").alias("p_value_log"))
    j = raw.join(logged, "column_name", "left")
    return j.select("column_name", F.col("n").cast("long").alias("n"), "w", "p_value", "w_log", "p_value_log",
                    F.when(F.col("p_value") > 0.05, "Oui").otherwise("Non").alias("normal"),
                    F.when(F.col("p_value_log") > F.col("p_value"), "Oui").otherwise("Non").alias("log_helps"))


def qq_points(spark: SparkSession, root: str, column: str = PM25_COLUMN) -> DataFrame:
    """Normal quantile-quantile points (Filliben positions) of one column, with the fitted line."""
    a = read_analysis_base(spark, root).select(F.col(column).cast("double").alias("sample")).where(
        F.col("sample").isNotNull())
    n_rows = a.agg(F.count("*").alias("_n"))
    ranked = global_positions(a, ["sample"], "i").withColumn("i", F.col("i").cast("int")).crossJoin(
        F.broadcast(n_rows))
    n = F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), 1 / n)
    pos = F.when(F.col("i") == F.col("_n"), mn).when(F.col("i") == 1, 1 - mn).otherwise(
        (F.col("i") - 0.3175) / (n + 0.365))
    pts = ranked.withColumn("theoretical", normal_quantile(pos))
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("slope"),
                   F.regr_intercept("sample", "theoretical").alias("intercept"))
    return pts.crossJoin(F.broadcast(line)).select("i", "theoretical", "sample", "slope", "intercept")


# --- contingency tests ------------------------------------------------------------------------------------

def pm25_level(col: str) -> F.Column:
    v = F.col(col)
    expr = F.when(v.isNull() | (v <= 0), None)
    for edge, label in zip(LEVEL_EDGES, LEVEL_LABELS):
        expr = expr.when(v <= edge, F.lit(label))
    return expr.otherwise(F.lit(LEVEL_LABELS[-1]))


def _levels(spark: SparkSession, root: str, year: int) -> DataFrame:
    p = read_panel(spark, root).where((F.col("parameter") == "pm25") & (F.col("year") == year))
    return with_region(spark, root, p).select("country_code", "region", "average",
                                              pm25_level("average").alias("level"))


def crosstab_region_level(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Counts and row percentages of region against PM2.5 level class in a year."""
    return crosstab(_levels(spark, root, year), [], "region", "level")


def chi_square(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Chi-square test of independence of region and PM2.5 level, with Cramér's V."""
    return chi_square_tests(crosstab_region_level(spark, root, year), [], "region", "level")


def independence_battery(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Region tested against five country labels by chi-square; the strongest association flagged."""
    lv = _levels(spark, root, year)
    limit = load(spark, root, POLLUTANTS).where(F.col("code") == "pm25").select(F.col("annual_limit").alias("_l"))
    exceeds = lv.crossJoin(F.broadcast(limit)).select(
        "country_code", "region", F.when(F.col("average") > F.col("_l"), "Oui").otherwise("Non").alias("label"))
    limits = load(spark, root, POLLUTANTS).select(F.col("code").alias("parameter"), "annual_limit")
    dominant = with_region(spark, root, dominant_of(read_panel(spark, root), limits)).select(
        "country_code", "region", F.col("dominant").alias("label"))
    labelled = (lv.select("country_code", "region", F.col("level").alias("label"), F.lit("level").alias("test"))
                .unionByName(exceeds.withColumn("test", F.lit("exceeds_limit")))
                .unionByName(classify_trend(spark, root).select("country_code", "region", F.col("class").alias("label"),
                                                                F.lit("trend_class").alias("test")))
                .unionByName(period_change(spark, root).select("country_code", "region", F.col("class").alias("label"),
                                                               F.lit("change_class").alias("test")))
                .unionByName(dominant.withColumn("test", F.lit("dominant"))))
    labelled = labelled.where((F.col("region") != OTHER_REGION) & F.col("label").isNotNull())
    counts = labelled.groupBy("test", "region", "label").agg(F.count("*").alias("n"))
    shape = counts.groupBy("test").agg(F.sum("n").alias("_rows"), F.count_distinct("region").alias("_nr"),
                                       F.count_distinct("label").alias("_nc"))
    two_by_two = F.col("test").isin("trend_class", "change_class", "dominant")
    runnable = shape.where((F.col("_rows") > 10) & (~two_by_two | ((F.col("_nr") >= 2) & (F.col("_nc") >= 2))))
    tests = chi_square_tests(counts.join(runnable.select("test"), "test", "left_semi"), ["test"], "region", "label")
    top = tests.agg(F.max("cramers_v").alias("_top"))
    return tests.crossJoin(F.broadcast(top)).withColumn("strongest", F.col("cramers_v") == F.col("_top")).drop("_top")


# --- ranked lists of correlations ---------------------------------------------------------------------------

def rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Top correlations by signed r both ways and by absolute r, and the strongest off-diagonal pair."""
    c = pearson_pairwise(spark, root).select(F.col("pollutant").alias("x"), F.col("feature").alias("y"), "r")

    def top(name: str, key, k: int) -> DataFrame:
        w = Window.orderBy(key, "x", "y")
        return c.orderBy(key, "x", "y").limit(k).select(
            F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("rank"), "x", "y", "r")

    m = correlation_matrix(spark, root).where((F.col("a") < F.col("b")) & F.col("r").isNotNull())
    strongest = m.orderBy(F.desc(F.abs("r")), "a", "b").limit(1).select(
        F.lit("strongest_pair").alias("list"), F.lit(1).alias("rank"), F.col("a").alias("x"), F.col("b").alias("y"),
        "r")
    return (top("positive", F.desc("r"), 15).unionByName(top("negative", F.asc("r"), 15))
            .unionByName(top("absolute", F.desc(F.abs("r")), 25)).unionByName(strongest))


def top_correlations_per_theme(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """For each pollutant, the n indicators of each theme most correlated with it."""
    c = pearson_pairwise(spark, root)
    w = Window.partitionBy("pollutant", "theme").orderBy(F.desc(F.abs("r")), "feature")
    return c.select("pollutant", "theme", F.row_number().over(w).cast("int").alias("rank"), "feature", "r").where(
        F.col("rank") <= n)


# --- reference SQL (DuckDB) ----------------------------------------------------------------------------------

def _named_sql(cols: Sequence[str]) -> str:
    return "[" + ", ".join(f"{{'k': '{c}', 'v': CAST({c} AS DOUBLE)}}" for c in cols) + "]"


def _map_sql(m: str) -> str:
    return f"[{{'k': e.key, 'v': e.value}} FOR e IN map_entries({m})]"

_A_PAIRS_SQL = """(SELECT x.k AS x, x.v AS xv, y.k AS y, y.v AS yv
   FROM (SELECT unnest({xs}) AS x, {ys} AS ys FROM a) t, unnest(t.ys) u(y)
   WHERE x.v IS NOT NULL AND NOT isnan(x.v) AND y.v IS NOT NULL AND NOT isnan(y.v))"""


def _pairs_sql(xs: str, ys: str, table: str = "a") -> str:
    return _A_PAIRS_SQL.replace("{xs}", xs).replace("{ys}", ys).replace("FROM a)", f"FROM {table})")


_PEARSON_PAIRS_SQL = f"""WITH b AS ({FUSED_BASE_SQL}),
p AS {_pairs_sql(_named_sql(POLLUTION_COLUMNS), _map_sql("features"), "b")},
r AS (SELECT x AS pollutant, y AS feature, CASE WHEN min(xv) < max(xv) AND min(yv) < max(yv)
             THEN greatest(-1, least(1, corr(xv, yv))) END AS r, count(*) AS n
      FROM p GROUP BY x, y)
"""

RANK_CORRELATIONS_SQL = f"""{_PEARSON_PAIRS_SQL},
c AS (SELECT pollutant AS x, feature AS y, r FROM r WHERE n >= 10 AND r IS NOT NULL),
a AS ({ANALYSIS_BASE_SQL}),
mv AS (SELECT {_named_sql([*POLLUTION_COLUMNS, 'pollution_index'])} || {_map_sql('indicators')} AS vals
       FROM a),
mp AS (SELECT x.k AS a, x.v AS xv, y.k AS b, y.v AS yv FROM (SELECT unnest(vals) AS x, vals FROM mv) t,
       unnest(t.vals) u(y)
       WHERE x.v IS NOT NULL AND NOT isnan(x.v) AND y.v IS NOT NULL AND NOT isnan(y.v) AND x.k < y.k),
m AS (SELECT a, b, CASE WHEN count(*) >= 2 AND min(xv) < max(xv) AND min(yv) < max(yv)
                        THEN greatest(-1, least(1, corr(xv, yv))) END AS r FROM mp GROUP BY a, b)
(SELECT 'positive' AS list, CAST(row_number() OVER (ORDER BY r DESC, x, y) AS INTEGER) AS rank, x, y, r
 FROM c ORDER BY r DESC, x, y LIMIT 15)
UNION ALL (SELECT 'negative', CAST(row_number() OVER (ORDER BY r, x, y) AS INTEGER), x, y, r
           FROM c ORDER BY r, x, y LIMIT 15)
UNION ALL (SELECT 'absolute', CAST(row_number() OVER (ORDER BY abs(r) DESC, x, y) AS INTEGER), x, y, r
           FROM c ORDER BY abs(r) DESC, x, y LIMIT 25)
UNION ALL (SELECT 'strongest_pair', 1, a, b, r FROM m WHERE r IS NOT NULL ORDER BY abs(r) DESC, a, b LIMIT 1)
"""

_THEME_CASE = "CASE " + " ".join(f"WHEN starts_with(feature, '{p}') THEN '{t}'" for p, t in FEATURE_THEMES.items()) \
    + " END"

TOP_CORRELATIONS_PER_THEME_SQL = f"""{_PEARSON_PAIRS_SQL},
c AS (SELECT pollutant, {_THEME_CASE} AS theme, feature, r FROM r WHERE n >= 10 AND r IS NOT NULL)
SELECT * FROM (SELECT pollutant, theme,
                      CAST(row_number() OVER (PARTITION BY pollutant, theme ORDER BY abs(r) DESC, feature) AS INTEGER)
                        AS rank, feature, r FROM c) WHERE rank <= 3
"""

_MATRIX_COLS = [*POLLUTION_COLUMNS, "pollution_index"]

CORRELATION_MATRIX_SQL = f"""WITH a AS ({ANALYSIS_BASE_SQL}),
mv AS (SELECT {_named_sql(_MATRIX_COLS)} || {_map_sql('indicators')} AS vals FROM a),
names AS (SELECT DISTINCT e.k AS name FROM (SELECT unnest(vals) AS e FROM mv)),
mp AS (SELECT x.k AS a, x.v AS xv, y.k AS b, y.v AS yv FROM (SELECT unnest(vals) AS x, vals FROM mv) t,
       unnest(t.vals) u(y)
       WHERE x.v IS NOT NULL AND NOT isnan(x.v) AND y.v IS NOT NULL AND NOT isnan(y.v)),
m AS (SELECT a, b, count(*) AS n, CASE WHEN count(*) >= 2 AND min(xv) < max(xv) AND min(yv) < max(yv)
                                   THEN greatest(-1, least(1, corr(xv, yv))) END AS r FROM mp GROUP BY a, b)
SELECT g1.name AS a, g2.name AS b, 'pearson' AS method, m.r, CAST(coalesce(m.n, 0) AS INTEGER) AS n
FROM names g1 CROSS JOIN names g2 LEFT JOIN m ON m.a = g1.name AND m.b = g2.name
"""

POLLUTANT_CROSS_CORRELATION_SQL = f"""WITH a AS ({ANALYSIS_BASE_SQL}),
p AS {_pairs_sql(_named_sql(POLLUTION_COLUMNS), _named_sql(POLLUTION_COLUMNS))},
q AS (SELECT * FROM p WHERE x <> y),
rk AS (SELECT x, y, rank() OVER (PARTITION BY x, y ORDER BY xv) + (count(*) OVER (PARTITION BY x, y, xv) - 1) / 2.0
                    AS rx,
              rank() OVER (PARTITION BY x, y ORDER BY yv) + (count(*) OVER (PARTITION BY x, y, yv) - 1) / 2.0 AS ry,
              xv, yv FROM q),
s AS (SELECT x, y, count(*) AS n, min(xv) = max(xv) OR min(yv) = max(yv) AS const,
             greatest(-1, least(1, corr(rx, ry))) AS r FROM rk GROUP BY x, y),
grid AS (SELECT g1.c AS x, g2.c AS y FROM (SELECT unnest({list(POLLUTION_COLUMNS)}) AS c) g1,
         (SELECT unnest({list(POLLUTION_COLUMNS)}) AS c) g2 WHERE g1.c <> g2.c),
o AS (SELECT grid.x AS a, grid.y AS b,
             CASE WHEN coalesce(s.n, 0) < 10 THEN NULL WHEN s.const THEN 0.0 ELSE s.r END AS rho,
             CAST(coalesce(s.n, 0) AS INTEGER) AS n
      FROM grid LEFT JOIN s ON s.x = grid.x AND s.y = grid.y)
SELECT a, b, rho, n, coalesce(CASE WHEN abs(rho) >= 1 THEN true
                                   ELSE abs(rho) * sqrt((n - 2) / (1 - rho * rho)) > 1.96 END, false) AS significant
FROM o
"""

LINEAR_FIT_SQL = f"""WITH a AS ({ANALYSIS_BASE_SQL}),
p AS {_pairs_sql(_map_sql('indicators'), _named_sql([PM25_COLUMN]))},
m AS (SELECT p.x, lx AS log_x, ly AS log_y, CASE WHEN lx THEN ln(1 + xv) ELSE xv END AS tx,
             CASE WHEN ly THEN ln(1 + yv) ELSE yv END AS ty
      FROM p, (VALUES (false, false), (false, true), (true, false), (true, true)) v(lx, ly)
      WHERE (NOT lx OR xv > -1) AND (NOT ly OR yv > -1)),
g AS (SELECT x, log_x, log_y, CAST(count(*) AS INTEGER) AS n, regr_slope(ty, tx) AS slope,
             regr_intercept(ty, tx) AS intercept, corr(tx, ty) AS r, min(tx) AS x_min, max(tx) AS x_max
      FROM m GROUP BY x, log_x, log_y)
SELECT x, log_x, log_y, n, slope, intercept, r, x_min, intercept + slope * x_min AS y_at_min, x_max,
       intercept + slope * x_max AS y_at_max
FROM g WHERE n >= 3 AND x_max > x_min
"""

SHAPE_MOMENTS_SQL = f"""WITH a AS ({ANALYSIS_BASE_SQL}),
l AS (SELECT e.k AS column_name, e.v AS x FROM (SELECT unnest({_named_sql(POLLUTION_COLUMNS)}) AS e FROM a)
      WHERE e.v IS NOT NULL),
m AS (SELECT column_name, avg(x) AS mu, count(*) AS n FROM l GROUP BY column_name),
c AS (SELECT column_name, n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4
      FROM l JOIN m USING (column_name) GROUP BY column_name, n)
SELECT column_name, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c WHERE n >= 8
"""

CROSSTAB_REGION_LEVEL_SQL = f"""WITH panel AS ({ANNUAL_COUNTRY_STATS_SQL}),
l AS (SELECT coalesce(r.rname, 'Autre') AS region,
             CASE WHEN p.average IS NULL OR p.average <= 0 THEN NULL WHEN p.average <= 10 THEN 'Faible (<10)'
                  WHEN p.average <= 25 THEN 'Modere (10-25)' WHEN p.average <= 50 THEN 'Eleve (25-50)'
                  ELSE 'Tres eleve (>50)' END AS level
      FROM panel p LEFT JOIN (SELECT c.code_iso2 AS country_code, g.name AS rname FROM countries c
                              JOIN geo_regions g ON g.region_code = c.region_code) r USING (country_code)
      WHERE p.parameter = 'pm25' AND p.year = 2023),
c AS (SELECT region, level, count(*) AS n FROM l WHERE level IS NOT NULL GROUP BY region, level)
SELECT region, level, n, 100.0 * n / sum(n) OVER (PARTITION BY region) AS row_pct FROM c
"""
