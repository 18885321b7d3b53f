"""Small operators: column selection, incomplete rows, unions, orphan repair and zipped CSV sources."""

import os
import re
import zipfile

from airlens.operators import clean
from airlens.operators.clean import drop_incomplete, prune_orphans, select_rename, union_sources
from airlens.operators.quantiles import grouped_stats
from airlens.plans.panel import country_panel, valid_readings
from airlens.sources.zipped import read_zipped_csv


def test_select_rename_skips_absent_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "x")], "id int, eco_a double, eco_b double, other string")
    out = select_rename(df, keep=["id", "missing"], prefixes=["eco_"], rename={"id": "key", "absent": "z"})
    assert out.columns == ["key", "eco_a", "eco_b"]


def test_drop_incomplete_modes(spark):
    df = spark.createDataFrame([(2019, 1.0, None), (2020, None, None), (2021, 1.0, 2.0)],
                               "year int, a double, b double")
    assert drop_incomplete(df, ["a", "b"]).count() == 1
    assert drop_incomplete(df, ["a", "b"], how="all").count() == 2
    assert drop_incomplete(df, ["a", "b"], thresh=1, years=[2019, 2020]).count() == 1


def test_union_sources_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x", 2.0)], "k int, v string, w double")
    out = union_sources([a, b, a])
    assert out.count() == 3 and out.columns == ["k", "v", "w"]


def test_prune_orphans_cascade_and_set_null(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c"), (None, "d")], "fk int, v string")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    assert sorted(r.v for r in prune_orphans(child, parent, "fk", "id").collect()) == ["a", "b"]
    nulled = {r.v: r.fk for r in prune_orphans(child, parent, "fk", "id", mode="set_null").collect()}
    assert nulled == {"a": 1, "b": 2, "c": None, "d": None}


def test_zipped_csv_reads_first_member_as_text(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    # Made-up city rows for the test: a code that looks like a missing-value marker and an empty field.
    with zipfile.ZipFile(os.path.join(folder, "cities.zip"), "w") as z:
        z.writestr("b_extra.csv", "city,iso2\nIgnored,XX\n")
        z.writestr("a_cities.csv", "city,iso2,population\nWindhoek,NA,\nParis,FR,\"2,100,000\"\n")
    with open(os.path.join(folder, "broken.zip"), "wb") as f:
        f.write(b"not a zip archive")
    rows = {r.city: r for r in read_zipped_csv(spark, folder, ["city", "iso2", "population", "lat"]).collect()}
    assert set(rows) == {"Windhoek", "Paris"}
    assert rows["Windhoek"].iso2 == "NA" and rows["Windhoek"].population == "" and rows["Windhoek"].lat is None
    assert rows["Paris"].population == "2,100,000"


def test_clip_deals_many_groups_over_tasks_by_their_rows(spark, monkeypatch):
    """With more groups than may be broadcast, tasks grow in number and not in size; the rows kept are the same."""
    df = spark.range(6000).selectExpr("id % 500 AS k", "IF(id < 5500, CAST(id % 7 AS double), 90.0) AS v")
    expected = sorted(map(tuple, clean.clip_with_profile(df, ["k"], "v")[0].collect()))
    monkeypatch.setattr(clean, "BROADCAST_GROUPS", 100)
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 200)
    kept, _ = clean.clip_with_profile(df, ["k"], "v")
    assert kept.rdd.getNumPartitions() == 30
    assert sorted(map(tuple, kept.collect())) == expected and len(expected) == 5500


def test_medians_of_counted_values_equal_those_of_all_rows(spark):
    rows = [(key, float(k * k % 7)) for key in ("a", "b", None) for k in range(12 if key else 5)] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "key string, value double")
    plain, counted = (grouped_stats(df, ["key"], "value", count_first=flag).collect() for flag in (False, True))
    assert len(plain) == 3 and set(plain) == set(counted)


def test_the_panel_counts_equal_values_before_its_medians(spark, small_root):
    """Else every task sorts all of its readings, since the buffers of exact medians are kept for few groups only."""
    panel = country_panel(valid_readings(spark, small_root), spark.read.parquet(f"{small_root}/countries.parquet"))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"percentile\(_v#\d+, [^#]*, _c#", plan)
