"""Correlation, contingency and normality operators over long rows.

Wide rows are turned into (name, value) pairs inside each row (no join, no row
id): a row with p columns gives p·q (x, y) pairs, so the work grows linearly
with rows and every pair is then one group of a single aggregate.  Ranks come
from rank_table (distinct values, map-side combined); p-values are computed on
the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.columns import safe_corr

from airlens.functions.tails import chi2_upper, normal_cdf, normal_quantile, r_test_p
from airlens.operators.ranks import rank_table
from airlens.sources.stages import materialize


def named_values(cols: Sequence[str], key: str = "k", value: str = "v") -> Column:
    """An array of (name, value) structs of the listed columns, values as double."""
    return F.array(*[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value)) for c in cols])


def map_values(map_col: str, key: str = "k", value: str = "v") -> Column:
    """The entries of a map<string,double> column as an array of (name, value) structs."""
    return F.map_entries(map_col).cast(f"array<struct<{key}:string,{value}:double>>")


def pairs(df: DataFrame, xs: Column, ys: Column, keep: Sequence[str] = ()) -> DataFrame:
    """(keep…, x, xv, y, yv) for every x entry and y entry of the same row where both values are numbers."""
    out = df.select(*keep, F.explode(xs).alias("_x"), ys.alias("_ys")).select(
        *keep, "_x", F.explode("_ys").alias("_y"))
    out = out.select(*keep, F.col("_x.k").alias("x"), F.col("_x.v").alias("xv"), F.col("_y.k").alias("y"),
                     F.col("_y.v").alias("yv"))
    return out.where(F.col("xv").isNotNull() & ~F.isnan("xv") & F.col("yv").isNotNull() & ~F.isnan("yv"))


def pearson_by(df: DataFrame, by: Sequence[str], x: str = "xv", y: str = "yv") -> DataFrame:
    """Per group: n, Pearson r (NULL under 2 rows or when a side is constant) and constancy flags."""
    g = df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n"), safe_corr(x, y).alias("_r"),
        (F.min(x) == F.max(x)).alias("x_constant"), (F.min(y) == F.max(y)).alias("y_constant"))
    r = F.when((F.col("n") < 2) | F.col("x_constant") | F.col("y_constant"), None).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r"))))
    return g.withColumn("r", r).drop("_r")


def spearman_by(df: DataFrame, by: Sequence[str], x: str = "xv", y: str = "yv") -> DataFrame:
    """Per group: average-rank each side among the group's rows, then Pearson r of the ranks."""
    by = list(by)
    rx = rank_table(df, by, x, "_rx")
    ry = rank_table(df, by, y, "_ry")
    ranked = df.join(rx, by + [x]).join(ry, by + [y])
    return pearson_by(ranked, by, "_rx", "_ry")


def with_p_value(df: DataFrame, r: str = "r", n: str = "n", name: str = "p_value") -> DataFrame:
    return df.withColumn(name, r_test_p(F.col(r), F.col(n)))


def stars(p: str) -> Column:
    c = F.col(p)
    return F.when(c < 0.001, "***").when(c < 0.01, "**").when(c < 0.05, "*").otherwise("")


def strength(r: str) -> Column:
    a = F.abs(F.col(r))
    return F.when(a > 0.5, "forte").when(a > 0.3, "moyenne").otherwise("faible")


# --- contingency tables -------------------------------------------------------------------------------------

def crosstab(df: DataFrame, by: Sequence[str], row: str, col: str) -> DataFrame:
    """Counts and row percentages per (by…, row, col); rows with a NULL category are left out."""
    by = list(by)
    c = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(*by, row, col).agg(
        F.count("*").alias("n"))
    totals = c.groupBy(*by, row).agg(F.sum("n").alias("_rt"))
    return c.join(totals, by + [row]).select(*by, row, col, "n", (100 * F.col("n") / F.col("_rt")).alias("row_pct"))


def chi_square_tests(counts: DataFrame, by: Sequence[str], row: str, col: str, n: str = "n",
                     yates: bool = True) -> DataFrame:
    """Pearson chi-square test of independence per group of a long (row, col, n) table.

    Zero cells of the full row × column grid count.  With one degree of freedom the
    continuity correction subtracts min(0.5, |O − E|) from each |O − E|.  Cramér's
    V = √(χ²/(N·(min(r, c) − 1))), 0 when min(r, c) = 1.
    """
    by = list(by)
    if not by:
        counts = counts.withColumn("_one", F.lit(1))
        return chi_square_tests(counts, ["_one"], row, col, n, yates).drop("_one")
    # The table of counts is small (one row per cell) and is read four times below.
    counts = materialize(counts.select(*by, row, col, n))
    rows = counts.groupBy(*by, row).agg(F.sum(n).alias("_rowsum"))
    cols = counts.groupBy(*by, col).agg(F.sum(n).alias("_colsum"))
    shape = counts.groupBy(*by).agg(F.sum(n).alias("_total"), F.count_distinct(row).alias("_nrows"),
                                    F.count_distinct(col).alias("_ncols"))
    grid = rows.join(cols, by).join(shape, by).join(counts.select(*by, row, col, F.col(n).alias("_obs")),
                                                    by + [row, col], "left")
    expected = F.col("_rowsum") * F.col("_colsum") / F.col("_total")
    diff = F.abs(F.coalesce("_obs", F.lit(0)) - expected)
    dof = (F.col("_nrows") - 1) * (F.col("_ncols") - 1)
    corrected = F.when(F.lit(yates) & (dof == 1), diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    cells = grid.select(*by, "_total", "_nrows", "_ncols", (corrected * corrected / expected).alias("_term"))
    g = cells.groupBy(*by, "_total", "_nrows", "_ncols").agg(F.sum("_term").alias("chi2"))
    k = F.least("_nrows", "_ncols")
    dof = ((F.col("_nrows") - 1) * (F.col("_ncols") - 1)).cast("int")
    p = F.when(dof == 0, F.lit(1.0)).otherwise(chi2_upper(F.col("chi2"), dof))
    return g.select(*by, "chi2", dof.alias("dof"), p.alias("p_value"), F.col("_total").cast("long").alias("n"),
                    F.when(k > 1, F.sqrt(F.col("chi2") / (F.col("_total") * (k - 1)))).otherwise(0.0)
                    .alias("cramers_v"),
                    F.when(p < 0.05, "Oui").otherwise("Non").alias("significant"))


# --- Shapiro–Wilk -------------------------------------------------------------------------------------------

# Polynomial coefficients of Royston's (1992, 1995) approximation to the Shapiro–Wilk
# weights and to the null distribution of W, as published with algorithm AS R94.
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)
SW_G = (-2.273, 0.459)


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def shapiro_wilk(df: DataFrame, by: Sequence[str], value: str, min_n: int = 3) -> DataFrame:
    """Per group with at least min_n values: n, the Shapiro–Wilk W and its p-value (Royston's method).

    Positions come from one ordering per group; the weights depend only on the
    position and n, so W is a sum over the group's rows.
    """
    by = list(by)
    v = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*by, F.col(value).cast("double").alias("_x"))
    w = Window.partitionBy(*by).orderBy("_x")
    pos = v.select(*by, "_x", F.row_number().over(w).alias("i"), F.count("*").over(Window.partitionBy(*by)).alias("n"))
    pos = pos.where(F.col("n") >= min_n)
    # m_i = Φ⁻¹((i − 3/8)/(n + 1/4)); the lower half of the positions carries the weights.
    half = F.least(F.col("i"), F.col("n") + 1 - F.col("i"))
    pos = pos.withColumn("_m", normal_quantile((half - 0.375) / (F.col("n") + 0.25)))
    g = pos.groupBy(*by).agg(
        F.first("n").alias("n"), F.sum(F.when(F.col("i") <= F.floor(F.col("n") / 2), F.col("_m") * F.col("_m")))
        .alias("_half"), F.max(F.when(F.col("i") == 1, F.col("_m"))).alias("_m1"),
        F.max(F.when(F.col("i") == 2, F.col("_m"))).alias("_m2"), F.avg("_x").alias("_mean"))
    summ2 = 2 * F.col("_half")
    ssumm2 = F.sqrt(summ2)
    rsn = 1 / F.sqrt(F.col("n").cast("double"))
    a1 = _poly(SW_C1, rsn) - F.col("_m1") / ssumm2
    a2 = _poly(SW_C2, rsn) - F.col("_m2") / ssumm2
    big = F.col("n") > 5
    fac = F.when(big, F.sqrt((summ2 - 2 * F.col("_m1") ** 2 - 2 * F.col("_m2") ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))) \
        .otherwise(F.sqrt((summ2 - 2 * F.col("_m1") ** 2) / (1 - 2 * a1 ** 2)))
    g = g.select(*by, "n", "_mean", a1.alias("_a1"), a2.alias("_a2"), fac.alias("_fac"))
    j = pos.join(g.drop("n"), by)
    k = F.least(F.col("i"), F.col("n") + 1 - F.col("i"))
    weight = (F.when(k == 1, F.col("_a1")).when((k == 2) & (F.col("n") > 5), F.col("_a2"))
              .otherwise(-F.col("_m") / F.col("_fac")))
    odd_middle = (F.col("n") % 2 == 1) & (F.col("i") == (F.col("n") + 1) / 2)
    signed = F.when(odd_middle, F.lit(0.0)).when(F.col("i") <= F.col("n") / 2, -weight).otherwise(weight)
    sums = j.groupBy(*by).agg(F.first("n").alias("n"), F.sum(signed * F.col("_x")).alias("_num"),
                              F.sum((F.col("_x") - F.col("_mean")) ** 2).alias("_ssq"))
    w_stat = F.when(F.col("_ssq") > 0, F.least(F.lit(1.0), F.col("_num") ** 2 / F.col("_ssq")))
    out = sums.select(*by, "n", w_stat.alias("w"))
    n = F.col("n").cast("double")
    w1 = F.log(1 - F.col("w"))
    gamma = _poly(SW_G, n)
    small_y = -F.log(gamma - w1)
    small_z = (small_y - _poly(SW_C3, n)) / F.exp(_poly(SW_C4, n))
    xx = F.log(n)
    large_z = (w1 - _poly(SW_C5, xx)) / F.exp(_poly(SW_C6, xx))
    z = F.when(F.col("n") <= 11, small_z).otherwise(large_z)
    p = (F.when(F.col("w").isNull(), None).when(F.col("w") >= 1, F.lit(1.0))
         .when((F.col("n") <= 11) & (w1 >= gamma), F.lit(0.0)).otherwise(1 - normal_cdf(z)))
    return out.withColumn("p_value", p)


__all__ = ["named_values", "map_values", "pairs", "pearson_by", "spearman_by", "with_p_value", "stars", "strength",
           "crosstab", "chi_square_tests", "shapiro_wilk"]
