"""Design matrices for the multivariate analyses, kept in long (row, variable, value) form.

Preparation statistics (median fill, mean, population σ) are fitted per group,
where a group is a training set: the whole table, a cross-validation fold's
training rows, or one left-out row's complement.  A group's rows are replicated
once per group, so every fold is fitted by the same grouped aggregates and
nothing loops over rows on the Spark driver.  The sufficient statistics of a
least-squares fit (Gram matrix Z'Z, Z'y, n, ȳ) are p × p per group; only those
reach the driver, where the small linear systems are solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = "_g"


def keep_variables(long: DataFrame, min_non_null: int) -> DataFrame:
    """Variables with at least min_non_null non-null values: (variable) rows."""
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("variable").agg(
        F.count("*").alias("_n")).where(F.col("_n") >= min_non_null).select("variable")


def fit_prep(train: DataFrame, rows: DataFrame, variables: DataFrame) -> DataFrame:
    """Per (group, variable): the interpolated median of the training values, then the mean and population σ
    of the median-filled column.  train: (_g, row, variable, value); rows: (_g, row)."""
    values = train.where(F.col("value").isNotNull() & ~F.isnan("value"))
    med = values.groupBy(GROUP, "variable").agg(F.median("value").alias("median"))
    grid = rows.crossJoin(F.broadcast(variables))
    filled = grid.join(values, [GROUP, "row", "variable"], "left").join(med, [GROUP, "variable"], "left").select(
        GROUP, "variable", "median", F.coalesce("value", "median").alias("x"))
    return filled.groupBy(GROUP, "variable").agg(F.first("median").alias("median"), F.avg("x").alias("mean"),
                                                 F.stddev_pop("x").alias("std"))


def apply_prep(long: DataFrame, rows: DataFrame, stats: DataFrame, variables: DataFrame) -> DataFrame:
    """(_g, row, variable, z) for every row of `rows` and every variable, filled and standardised with the
    group's statistics (a constant column gives 0)."""
    grid = rows.crossJoin(F.broadcast(variables))
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value")).select("row", "variable", "value")
    j = grid.join(vals, ["row", "variable"], "left").join(stats, [GROUP, "variable"])
    x = F.coalesce("value", "median")
    z = F.when(F.col("std") > 0, (x - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return j.select(GROUP, "row", "variable", z.alias("z"))


def gram(z: DataFrame, y: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Z'Z per group as (_g, a, b, s) and, with y (_g, row, y), Z'(y − ȳ) as (_g, variable, s), ȳ and n.

    Each row's values are gathered into one vector, and every task adds up the outer products of its vectors, so only
    sums of p × p numbers are shuffled, however many rows there are.
    """
    vectors = z.groupBy(GROUP, "row").agg(F.collect_list(F.struct("variable", "z")).alias("vector"))
    products = vectors.select(GROUP, "vector", F.explode("vector").alias("left")).select(GROUP, "left", F.explode("vector").alias("right"))
    zz = products.groupBy(GROUP, F.col("left.variable").alias("a"), F.col("right.variable").alias("b")).agg(
        F.sum(F.col("left.z") * F.col("right.z")).alias("s"))
    if y is None:
        return zz, None
    ym = y.groupBy(GROUP).agg(F.avg("y").alias("ybar"), F.count("*").alias("n"))
    zy = z.join(y, [GROUP, "row"]).join(ym, GROUP).groupBy(GROUP, "variable", "ybar", "n").agg(
        F.sum(F.col("z") * (F.col("y") - F.col("ybar"))).alias("s"))
    return zz, zy


def collect_systems(zz: DataFrame, zy: DataFrame | None, names: Sequence[str]) -> dict:
    """Per group: (Z'Z, Z'y, ȳ, n) as NumPy arrays in the order of `names` (model-sized values only)."""
    idx = {v: i for i, v in enumerate(names)}
    p = len(names)
    out: dict = {}
    for r in zz.collect():
        g = out.setdefault(r[GROUP], [np.zeros((p, p)), np.zeros(p), 0.0, 0])
        g[0][idx[r["a"]], idx[r["b"]]] = r["s"]
    if zy is not None:
        for r in zy.collect():
            g = out.setdefault(r[GROUP], [np.zeros((p, p)), np.zeros(p), 0.0, 0])
            g[1][idx[r["variable"]]] = r["s"]
            g[2] = r["ybar"]
            g[3] = r["n"]
    return out


def min_norm_solve(xtx: np.ndarray, xty: np.ndarray, n_rows: int) -> np.ndarray:
    """Least squares with the minimum-norm solution when rank-deficient.

    Eigenvalues of the Gram matrix below max(n, p)·ε·λ_max are rounding noise of a
    zero (the Gram matrix squares the design's condition) and are cut.
    """
    if xtx.size == 0:
        return np.zeros(0)
    lam, vec = np.linalg.eigh(xtx)
    top = lam.max() if lam.size else 0.0
    cut = 10 * np.finfo(float).eps * max(n_rows, xtx.shape[0]) * top
    inv = np.where(lam > cut, 1.0 / np.where(lam > cut, lam, 1.0), 0.0)
    return vec @ (inv * (vec.T @ xty))


def ridge_solve(xtx: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    return np.linalg.solve(xtx + alpha * np.eye(xtx.shape[0]), xty) if xtx.size else np.zeros(0)


def lasso_solve(xtx: np.ndarray, xty: np.ndarray, n_rows: int, alpha: float, tol: float = 1e-12,
                max_iter: int = 100000) -> np.ndarray:
    """Coordinate descent on RSS/(2n) + α‖w‖₁ using the Gram matrix (covariance updates)."""
    p = xtx.shape[0]
    g = xtx / n_rows
    c = xty / n_rows
    w = np.zeros(p)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol * max(1.0, float(np.abs(w).max(initial=0.0))):
            return w
    if p:
        raise ArithmeticError(f"the lasso did not settle within {max_iter} rounds")
    return w


def fit_linear(xtx: np.ndarray, xty: np.ndarray, n_rows: int, model: str, alpha: float | None = None) -> np.ndarray:
    if model == "ols":
        return min_norm_solve(xtx, xty, n_rows)
    if model == "ridge":
        return ridge_solve(xtx, xty, 1.0 if alpha is None else alpha)
    if model == "lasso":
        return lasso_solve(xtx, xty, n_rows, 0.1 if alpha is None else alpha)
    raise ValueError(f"unknown linear model {model}")
