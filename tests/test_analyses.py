"""Multivariate jobs compared with brute-force NumPy over the same prepared tables."""

import numpy as np
import pytest

from airlens.functions.columns import POLLUTION_COLUMNS
from airlens.plans import bases, models, trends
from compare import data_root, duck

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def table_a():
    """Wide table A as computed by the SQL written beside its job, one dict per row, ordered by country code."""
    con = duck(data_root(ROOT))
    df = con.execute(f"SELECT * FROM ({bases.ANALYSIS_BASE_SQL}) ORDER BY country_code").fetchdf()
    rows = []
    for rec in df.to_dict("records"):
        m = rec["indicators"]
        rec["indicators"] = m if isinstance(m, dict) else dict(zip(m["key"], m["value"]))
        rows.append(rec)
    return rows


def _column(rows, name):
    if name in POLLUTION_COLUMNS:
        return np.array([np.nan if r[name] is None or r[name] != r[name] else r[name] for r in rows], float)
    return np.array([r["indicators"].get(name, np.nan) if r["indicators"].get(name) is not None else np.nan
                     for r in rows], float)


def _prepare(rows, names, train=None):
    train = np.arange(len(rows)) if train is None else train
    cols = []
    for n in names:
        c = _column(rows, n)
        med = np.nanmedian(c[train])
        f = np.where(np.isnan(c), med, c)
        mu, sd = f[train].mean(), f[train].std()
        cols.append((f - mu) / sd if sd > 0 else np.zeros_like(f))
    return np.column_stack(cols)


def _profile_names(rows, min_n):
    codes = sorted({k for r in rows for k in r["indicators"]})
    return ([c for c in POLLUTION_COLUMNS if np.sum(~np.isnan(_column(rows, c))) >= min_n]
            + [c for c in codes if np.sum(~np.isnan(_column(rows, c))) >= min_n])


def _fit(z, y, alpha=None):
    yc = y - y.mean()
    if alpha is None:
        return np.linalg.lstsq(z, yc, rcond=None)[0], y.mean()
    return np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ yc), y.mean()


def _r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_model_evaluations_match_numpy(spark, table_a):
    rows = [r for r in table_a if r["pollution_pm25"] is not None and r["pollution_pm25"] == r["pollution_pm25"]]
    codes = sorted({k for r in rows for k in r["indicators"]})
    names = [c for c in codes if np.sum(~np.isnan(_column(rows, c))) >= 5]
    y = np.array([r["pollution_pm25"] for r in rows])
    n = len(rows)
    pos = np.arange(1, n + 1)
    test = np.where(pos % 5 == 0)[0]
    train = np.where(pos % 5 != 0)[0]
    got = {r.model: r for r in models.holdout_evaluate(spark, data_root(ROOT)).collect()}
    for model, alpha in (("ols", None), ("ridge", 1.0)):
        z = _prepare(rows, names, train)
        w, b0 = _fit(z[train], y[train], alpha)
        p = z @ w + b0
        assert got[model].r2_train == pytest.approx(_r2(y[train], p[train]), abs=1e-7)
        assert got[model].r2_test == pytest.approx(_r2(y[test], p[test]), abs=1e-7)
    folds = min(5, n - 1)
    sizes = [n // folds + (1 if i < n % folds else 0) for i in range(folds)]
    bounds = np.cumsum([0] + sizes)
    cv = {r.model: r for r in models.cross_validate(spark, data_root(ROOT)).collect()}
    loo = {r.model: r for r in models.leave_one_out(spark, data_root(ROOT)).collect()}
    for model, alpha in (("ols", None), ("ridge", 1.0)):
        r2s = []
        for f in range(folds):
            te = np.arange(bounds[f], bounds[f + 1])
            tr = np.setdiff1d(np.arange(n), te)
            z = _prepare(rows, names, tr)
            w, b0 = _fit(z[tr], y[tr], alpha)
            r2s.append(_r2(y[te], z[te] @ w + b0))
        assert cv[model].mean_r2 == pytest.approx(np.mean(r2s), abs=1e-6)
        preds = []
        for i in range(n):
            tr = np.setdiff1d(np.arange(n), [i])
            z = _prepare(rows, names, tr)
            w, b0 = _fit(z[tr], y[tr], alpha)
            preds.append(z[i] @ w + b0)
        assert loo[model].r2 == pytest.approx(_r2(y, np.array(preds)), abs=1e-6)


def test_theme_correlations_are_listwise(spark):
    rng = np.random.default_rng(9)
    n = 14
    # Made-up countries, pollution columns and two theme indicators, with gaps.
    common_rows, theme_rows = [], []
    for i in range(n):
        vals = [float(v) for v in rng.normal(20, 5, 6)]
        if i == 3:
            vals[2] = None
        common_rows.append((f"C{i:02d}", f"E{i:02d}", *vals))
        theme_rows.append(("energy", f"E{i:02d}", "ENE.A", "energie_ENE_A", float(rng.normal())))
        if i != 5:
            theme_rows.append(("energy", f"E{i:02d}", "ENE.B", "energie_ENE_B", float(rng.normal())))
    common = spark.createDataFrame(common_rows, "country_code string, country_code_iso3 string, "
                                   + ", ".join(f"{c} double" for c in POLLUTION_COLUMNS))
    themes = spark.createDataFrame(theme_rows, "theme string, economy string, indicator_code string, "
                                   "column_name string, value double")
    got = {(r.pollutant, r.indicator_code): r for r in bases.theme_correlations(common, themes).collect()}
    keep = [i for i in range(n) if i not in (3, 5)]
    x = np.array([common_rows[i][2] for i in keep])
    a = np.array([theme_rows[[t[1] for t in theme_rows].index(f"E{i:02d}")][4] for i in keep])
    assert got[("pollution_pm25", "ENE.A")].n == len(keep)
    assert got[("pollution_pm25", "ENE.A")].r == pytest.approx(np.corrcoef(x, a)[0, 1], abs=1e-12)


def test_kuznets_fit_matches_polyfit(spark, table_a):
    from airlens.plans import correlations

    pts = [(r["pollution_pm25"], r["indicators"].get("ECO.GDPPC.USD")) for r in table_a]
    pts = [(y, g) for y, g in pts if y is not None and y == y and g is not None and g > 0]
    y = np.array([p[0] for p in pts])
    lx = np.log([p[1] for p in pts])
    b2, b1, b0 = np.polyfit(lx, y, 2)
    fit = b0 + b1 * lx + b2 * lx ** 2
    got = correlations.kuznets_fit(spark, data_root(ROOT)).first()
    assert got.n == len(pts)
    assert (got.b0, got.b1, got.b2) == pytest.approx((b0, b1, b2), rel=1e-6)
    assert got.r2 == pytest.approx(1 - ((y - fit) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-9)
    assert got.inverted_u == bool(b2 < 0)


def test_qq_points_match_numpy(spark, table_a):
    from numeric_tails import norm_ppf
    from airlens.plans import correlations

    x = np.sort(_column(table_a, "pollution_pm25"))
    x = x[~np.isnan(x)]
    n = len(x)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    q = norm_ppf(m)
    slope, intercept = np.polyfit(q, x, 1)
    got = sorted(correlations.qq_points(spark, data_root(ROOT)).collect(), key=lambda r: r.i)
    assert [r.i for r in got] == list(range(1, n + 1))
    assert np.allclose([r.sample for r in got], x)
    assert np.allclose([r.theoretical for r in got], q, atol=1e-12)
    assert got[0].slope == pytest.approx(slope, rel=1e-9) and got[0].intercept == pytest.approx(intercept, rel=1e-9)


def test_global_trend_matches_numpy(spark):
    from numeric_tails import t_two_sided
    con = duck(data_root(ROOT))
    means = con.execute(f"SELECT parameter, year, mean FROM ({trends.PERIOD_MEANS_SQL}) WHERE region = 'all' "
                        "ORDER BY parameter, year").fetchall()
    got = {r.parameter: r for r in trends.global_trend(spark, data_root(ROOT)).collect()}
    for p in {m[0] for m in means}:
        yr = np.array([m[1] for m in means if m[0] == p], float)
        v = np.array([m[2] for m in means if m[0] == p], float)
        if len(yr) < 3:
            assert p not in got
            continue
        slope, icpt = np.polyfit(yr, v, 1)
        r = np.corrcoef(yr, v)[0, 1]
        pval = 0.0 if abs(r) >= 1 else float(t_two_sided(r * np.sqrt((len(yr) - 2) / (1 - r * r)), len(yr) - 2))
        assert got[p].slope == pytest.approx(round(slope, 3), abs=1.1e-3)
        assert got[p].r2 == pytest.approx(round(r * r, 3), abs=1.1e-3)
        assert got[p].p_value == pytest.approx(round(pval, 4), abs=1.1e-4)
        assert got[p].direction == ("baisse" if slope < 0 else "hausse")
        first = v[0]
        assert got[p].pct_per_year == pytest.approx(round(100 * slope / first, 2) if first > 0 else 0.0, abs=0.011)


def _chi2_numpy(table):
    from numeric_tails import chi2_upper

    obs = np.asarray(table, float)
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    diff = np.abs(obs - exp)
    if dof == 1:
        diff = diff - np.minimum(0.5, diff)
    chi2 = float((diff ** 2 / exp).sum())
    k = min(obs.shape)
    v = float(np.sqrt(chi2 / (obs.sum() * (k - 1)))) if k > 1 else 0.0
    p = 1.0 if dof == 0 else float(chi2_upper(chi2, float(dof)))
    return chi2, dof, p, v


def test_independence_battery_matches_numpy(spark):
    from airlens.plans import correlations, profiles, trends

    con = duck(data_root(ROOT))
    region = ("(SELECT c.code_iso2 AS country_code, g.name AS rname FROM countries c "
              "JOIN geo_regions g ON g.region_code = c.region_code)")
    panel_sql = correlations.ANNUAL_COUNTRY_STATS_SQL
    sets = {
        "level": f"""WITH panel AS ({panel_sql})
            SELECT coalesce(r.rname, 'Autre') AS region,
                   CASE WHEN p.average <= 0 THEN NULL WHEN p.average <= 10 THEN 'Faible (<10)'
                        WHEN p.average <= 25 THEN 'Modere (10-25)' WHEN p.average <= 50 THEN 'Eleve (25-50)'
                        ELSE 'Tres eleve (>50)' END AS label
            FROM panel p LEFT JOIN {region} r USING (country_code) WHERE p.parameter = 'pm25' AND p.year = 2023""",
        "exceeds_limit": f"""WITH panel AS ({panel_sql})
            SELECT coalesce(r.rname, 'Autre') AS region,
                   CASE WHEN p.average > (SELECT annual_limit FROM pollutants WHERE code = 'pm25') THEN 'Oui'
                        ELSE 'Non' END AS label
            FROM panel p LEFT JOIN {region} r USING (country_code) WHERE p.parameter = 'pm25' AND p.year = 2023""",
        "trend_class": f"SELECT region, class AS label FROM ({trends.CLASSIFY_TREND_SQL})",
        "change_class": f"SELECT region, class AS label FROM ({trends.PERIOD_CHANGE_SQL})",
        "dominant": f"""SELECT coalesce(r.rname, 'Autre') AS region, d.dominant AS label
            FROM ({profiles.DOMINANT_VARIABLE_SQL}) d LEFT JOIN {region} r USING (country_code)""",
    }
    got = {r.test: r for r in correlations.independence_battery(spark, data_root(ROOT)).collect()}
    for test, sql in sets.items():
        rows = [r for r in con.execute(sql).fetchall() if r[0] != "Autre" and r[1] is not None]
        regions = sorted({r[0] for r in rows})
        classes = sorted({r[1] for r in rows})
        table = [[sum(1 for r in rows if r[0] == g and r[1] == c) for c in classes] for g in regions]
        runs = len(rows) > 10 and (test in ("level", "exceeds_limit") or (len(regions) >= 2 and len(classes) >= 2))
        assert (test in got) == runs
        if runs:
            chi2, dof, p, v = _chi2_numpy(table)
            assert got[test].chi2 == pytest.approx(chi2, abs=1e-9) and got[test].dof == dof
            assert got[test].p_value == pytest.approx(p, abs=1e-9) and got[test].cramers_v == pytest.approx(v)


def test_a_constant_series_is_a_perfect_fit(spark):
    """Made-up yearly means: one series never changes, the other rises by one a year."""
    rows = [("co", year, 4.0) for year in range(2018, 2022)] + [("no2", year, year - 2010.0) for year in range(2018, 2022)]
    got = {r.parameter: r for r in trends.yearly_trends(spark.createDataFrame(rows, "parameter string, year int, mean double")).collect()}
    assert (got["co"].slope, got["co"].r2, got["co"].p_value, got["co"].significant) == (0.0, 1.0, 0.0, "oui")
    assert (got["no2"].slope, got["no2"].r2, got["no2"].p_value, got["no2"].significant) == (1.0, 1.0, 0.0, "oui")
