"""Plan properties that matter at scale: pushed filters, pruned scans, no Python in plans, and results that do
not depend on the number of partitions."""

import pytest
from compare import data_root

from airlens.operators.design import gram
from airlens.plans import correlations, panel, trends
from airlens.sources.tables import COUNTRIES, load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_readings_scan_is_pruned_and_filtered(spark):
    df = panel.valid_readings(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "air_readings" in line]
    assert scans, plan
    scan = scans[0]
    assert "LessThanOrEqual(value,5000.0)" in scan and "GreaterThanOrEqual(value,0.0)" in scan
    schema = scan.split("ReadSchema: ")[1]
    assert "value:double" in schema and "file_key" not in schema and "datetime" not in schema


@pytest.mark.parametrize("job", [correlations.pearson_pairwise, correlations.chi_square, trends.global_trend,
                                 correlations.qq_points])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_panel_does_not_depend_on_partitioning(spark):
    root = data_root("sf0.001")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            df = panel.country_panel(panel.valid_readings(spark, root), load(spark, root, COUNTRIES))
            results.append(sorted(tuple(r) for r in df.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_gram_matrix_needs_no_self_join(spark):
    """Made-up values of two groups, against the sums of products."""
    rows = [(g, row, name, float(row * k + g)) for g in (0, 1) for row in range(5) for k, name in enumerate("abc")]
    zz, _ = gram(spark.createDataFrame(rows, "_g int, row int, variable string, z double"))
    assert "Join" not in _plan(zz)
    want = {(g, a, b): sum((row * j + g) * (row * k + g) for row in range(5)) for g in (0, 1) for j, a in enumerate("abc") for k, b in enumerate("abc")}
    assert {(r["_g"], r.a, r.b): r.s for r in zz.collect()} == want


def test_station_readings_are_dealt_by_their_number_when_groups_are_many(spark, monkeypatch):
    """The country means keep their rows, and no task sorts a share of the table that grows with it."""
    from airlens.operators import clean

    root = data_root("sf0.001")
    expected = {tuple(r[:3]): r for r in panel.country_mean_of_stations(spark, root).collect()}
    monkeypatch.setattr(clean, "BROADCAST_GROUPS", 10)
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 1000)
    dealt = panel.country_mean_of_stations(spark, root)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r[:3]): r for r in dealt.collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row.mean_of_stations == pytest.approx(expected[key].mean_of_stations, abs=0.0101)
        assert row[4:] == expected[key][4:]
