"""Numerical operators checked against closed forms and brute-force NumPy on small tables built here."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

import numeric_tails as dist
from airlens.operators import design
from airlens.operators.correlate import chi_square_tests, pearson_by, shapiro_wilk, spearman_by, with_p_value
from airlens.operators.quantiles import grouped_stats
from airlens.operators.ranks import average_rank


def test_tail_probabilities():
    assert dist.t_two_sided(2.0, 10.0) == pytest.approx(0.0733880347707, abs=1e-9)
    assert dist.t_two_sided(0.0, 5.0) == pytest.approx(1.0)
    assert dist.chi2_upper(3.841458820694124, 1.0) == pytest.approx(0.05, abs=1e-9)
    assert dist.chi2_upper(18.307038053275146, 10.0) == pytest.approx(0.05, abs=1e-9)
    assert dist.norm_ppf(np.array([0.975]))[0] == pytest.approx(1.959963984540054, abs=1e-12)
    assert dist.norm_ppf(np.array([1e-10]))[0] == pytest.approx(-6.361340902404056, abs=1e-9)


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([("g", 10.0), ("g", 20.0), ("g", 20.0), ("g", 30.0), ("h", 5.0), ("h", None)],
                               "g string, v double")
    got = {(r.g, r.v): r.rank for r in average_rank(df, ["g"], "v", "rank").collect()}
    assert got[("g", 10.0)] == 1 and got[("g", 20.0)] == 2.5 and got[("g", 30.0)] == 4
    assert got[("h", 5.0)] == 1 and got[("h", None)] is None


@pytest.mark.parametrize("limit", [design_limit for design_limit in (10**9, 1)])
def test_grouped_quantiles_exact_on_both_plans(spark, limit):
    rng = np.random.default_rng(7)
    # One hot group holds about a third of the rows; values repeat and include odd ones (NaN, NULL).
    rows = [("hot", float(x)) for x in rng.normal(50, 10, 3000).round(1)]
    rows += [(f"g{i % 7}", float(x)) for i, x in enumerate(rng.exponential(5, 6000))]
    rows += [("hot", float("nan")), ("g1", None), ("single", 3.0), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in grouped_stats(df, ["k"], "v", {"median": 0.5, "p95": 0.95}, buckets=16,
                                         distinct_limit=limit).collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([v for kk, v in rows if kk == k and v is not None and not math.isnan(v)])
        assert got[k].n == len(vals)
        assert got[k].median == pytest.approx(np.median(vals), abs=1e-9)
        assert got[k].p95 == pytest.approx(np.percentile(vals, 95), abs=1e-9)
        assert got[k].std == pytest.approx(vals.std(), abs=1e-9)


def test_pearson_and_spearman_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 0.6 * x + rng.normal(size=40)
    y[5] = y[6]  # a tie
    df = spark.createDataFrame([("p", float(a), float(b)) for a, b in zip(x, y)], "g string, xv double, yv double")
    r = with_p_value(pearson_by(df, ["g"])).first()
    ref = np.corrcoef(x, y)[0, 1]
    assert r.r == pytest.approx(ref, abs=1e-12)
    t = ref * math.sqrt(38 / (1 - ref * ref))
    assert r.p_value == pytest.approx(float(dist.t_two_sided(t, 38.0)), abs=1e-12)

    def ranks(a):
        order = a.argsort()
        rk = np.empty(len(a))
        rk[order] = np.arange(1, len(a) + 1)
        for v in np.unique(a):
            rk[a == v] = rk[a == v].mean()
        return rk

    s = spearman_by(df, ["g"]).first()
    assert s.r == pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1], abs=1e-12)


def test_constant_side_gives_null_r(spark):
    df = spark.createDataFrame([("c", float(i), 1.0) for i in range(12)], "g string, xv double, yv double")
    assert pearson_by(df, ["g"]).first().r is None


def test_chi_square_with_continuity_correction(spark):
    counts = spark.createDataFrame([("a", "x", 10), ("a", "y", 20), ("b", "x", 20), ("b", "y", 10)],
                                   "r string, c string, n long")
    out = chi_square_tests(counts, [], "r", "c").first()
    assert out.chi2 == pytest.approx(5.4) and out.dof == 1 and out.cramers_v == pytest.approx(0.3)
    assert out.p_value == pytest.approx(float(dist.chi2_upper(5.4, 1.0)))


def test_chi_square_counts_empty_cells(spark):
    counts = spark.createDataFrame([("a", "x", 5), ("a", "y", 5), ("b", "x", 10), ("c", "z", 4)],
                                   "r string, c string, n long")
    out = chi_square_tests(counts, [], "r", "c").first()
    obs = np.array([[5, 5, 0], [10, 0, 0], [0, 0, 4]], float)
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    assert out.chi2 == pytest.approx(((obs - exp) ** 2 / exp).sum()) and out.dof == 4


def test_shapiro_wilk_behaviour(spark):
    n = 60
    normal = dist.norm_ppf((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    skewed = np.exp(normal * 1.5)
    rows = [("normal", float(v)) for v in normal] + [("skewed", float(v)) for v in skewed]
    rows += [("small", float(v)) for v in (2.1, 3.5, 1.0, 7.9, 4.4, 4.0, 3.3, 2.8, 9.5)]
    got = {r.g: r for r in shapiro_wilk(spark.createDataFrame(rows, "g string, x double"), ["g"], "x").collect()}
    assert got["normal"].w > 0.99 and got["normal"].p_value > 0.9
    assert got["skewed"].w < 0.85 and got["skewed"].p_value < 1e-4
    assert 0 < got["small"].w <= 1 and 0 <= got["small"].p_value <= 1


def test_linear_solvers():
    rng = np.random.default_rng(11)
    z = rng.normal(size=(12, 20))  # more features than rows: rank-deficient
    z -= z.mean(0)
    y = rng.normal(size=12)
    yc = y - y.mean()
    w = design.min_norm_solve(z.T @ z, z.T @ yc, 12)
    assert np.allclose(w, np.linalg.lstsq(z, yc, rcond=None)[0], atol=1e-8)
    r = design.ridge_solve(z.T @ z, z.T @ yc, 1.0)
    assert np.allclose(r, np.linalg.solve(z.T @ z + np.eye(20), z.T @ yc))
    lasso = design.lasso_solve(z.T @ z, z.T @ yc, 12, 0.1)
    grad = z.T @ (yc - z @ lasso) / 12
    active = lasso != 0
    assert np.allclose(grad[active], 0.1 * np.sign(lasso[active]), atol=1e-8)
    assert np.all(np.abs(grad[~active]) <= 0.1 + 1e-8)


def test_gram_and_prep_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(15, 3))
    x[2, 1] = np.nan
    rows = [(0, f"r{i:02d}", f"v{j}", None if np.isnan(x[i, j]) else float(x[i, j]))
            for i in range(15) for j in range(3)]
    long = spark.createDataFrame(rows, "_g int, row string, variable string, value double")
    variables = spark.createDataFrame([(f"v{j}",) for j in range(3)], "variable string")
    keys = long.select("_g", "row").distinct()
    stats = design.fit_prep(long, keys, variables)
    z = design.apply_prep(long.drop("_g"), keys, stats, variables)
    zz, _ = design.gram(z)
    m = design.collect_systems(zz, None, ["v0", "v1", "v2"])[0][0]
    filled = np.where(np.isnan(x), np.nanmedian(x, axis=0), x)
    zs = (filled - filled.mean(0)) / filled.std(0)
    assert np.allclose(m, zs.T @ zs)


def test_shapiro_wilk_published_example(spark):
    # The eleven weights of the original Shapiro–Wilk paper; W = 0.78881 and p = 0.006704.
    x = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    out = shapiro_wilk(spark.createDataFrame([("a", float(v)) for v in x], "g string, x double"), ["g"], "x").first()
    assert out.w == pytest.approx(0.78881, abs=1e-5)
    assert out.p_value == pytest.approx(0.006704, abs=1e-6)


def test_global_positions_number_rows_in_order(spark):
    from airlens.operators.ranks import global_positions

    rows = [(f"k{i:04d}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.pos for r in global_positions(df, ["v", "k"], "pos").collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == want


def test_column_tails_match_reference_functions(spark):
    from airlens.functions import tails

    ts = [0.0, 0.3, 1.0, 2.0, 2.7, 5.0, 12.0, 40.0]
    dofs = [1, 2, 3, 4, 5, 8, 11, 25, 60, 301, 1000]
    rows = [(t, d) for t in ts for d in dofs]
    df = spark.createDataFrame(rows, "t double, d long")
    got = df.select("t", "d", tails.t_two_sided(F.col("t"), F.col("d")).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(float(dist.t_two_sided(r.t, float(r.d))), abs=1e-12)
    xs = [0.0, 0.1, 1.0, 3.841458820694124, 7.5, 20.0, 55.0, 200.0]
    cdf = spark.createDataFrame([(x, k) for x in xs for k in range(1, 31)], "x double, k long")
    for r in cdf.select("x", "k", tails.chi2_upper(F.col("x"), F.col("k")).alias("q")).collect():
        assert r.q == pytest.approx(float(dist.chi2_upper(r.x, float(r.k))), abs=1e-12)
    zs = spark.createDataFrame([(z,) for z in (-9.0, -5.5, -2.0, -0.4, 0.0, 0.7, 1.96, 3.3, 6.5)], "z double")
    for r in zs.select("z", tails.normal_cdf(F.col("z")).alias("c")).collect():
        assert r.c == pytest.approx(float(dist.norm_cdf(r.z)), abs=1e-14)
    ps = [1e-12, 1e-6, 0.001, 0.0242, 0.1, 0.5, 0.77, 0.98, 0.999999]
    qs = spark.createDataFrame([(p,) for p in ps], "p double")
    for r in qs.select("p", tails.normal_quantile(F.col("p")).alias("x")).collect():
        assert r.x == pytest.approx(float(dist.norm_ppf(r.p)), abs=1e-9)
