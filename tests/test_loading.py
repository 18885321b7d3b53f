"""Loading the store: the report, the rejected rows and cities from a text file."""

import os

from compare import data_root, diff_rows, duck
from pyspark.sql import functions as F

from airlens.plans import loading
from airlens.plans.dimensions import clean_city_records
from airlens.sources.sinks import malformed_lines, read_table_csv, write_table_csv
from airlens.sources.tables import CITIES, load


def test_rows_are_loaded_or_set_aside_with_a_reason(spark, scratch_dir):
    """Made-up rows with one fault each."""
    store = loading.Store(scratch_dir)
    parent = store.add("country", spark.createDataFrame([("FR",), ("na",), (None,)], "code string"))
    rows = [("fr", 2020), ("NA", 2020), ("XX", 2020), ("FR", 1999), ("FR", None), (None, 2020)]
    table = store.add("country_year", spark.createDataFrame(rows, "country string, year int"), {"country": (parent, "code")},
                      {"year out of range": F.col("year").between(2015, 2030)})
    assert sorted(map(tuple, table.collect())) == [("NA", 2020), ("fr", 2020)]
    rejected = {(r.country, r.year): r.reason for r in spark.read.parquet(f"{scratch_dir}/rejected/country_year").collect()}
    assert rejected == {("XX", 2020): "unknown country", (None, 2020): "unknown country", ("FR", 1999): "year out of range", ("FR", None): "year out of range"}
    assert tuple(store.counts[1].first()) == ("country_year", 8, 6, 2, 4)


def test_the_report_adds_up_and_a_second_load_changes_nothing(spark, scratch_dir):
    root = data_root("odd")
    for _ in range(2):
        report = loading.store_load_job(spark, root, scratch_dir)
        assert not diff_rows(report, duck(root), loading.STORE_LOAD_JOB_SQL, abs_tol=0)
    for r in report.collect():
        assert spark.read.parquet(f"{scratch_dir}/tables/{r.table_name}").count() == r.n_loaded
        assert spark.read.parquet(f"{scratch_dir}/rejected/{r.table_name}").count() == r.n_rejected


def test_cities_from_their_text_file(spark, scratch_dir):
    root, path = data_root("odd"), os.path.join(scratch_dir, "cities")
    table = load(spark, root, CITIES)
    write_table_csv(table, path)
    want = clean_city_records(spark, root)
    got = clean_city_records(spark, root, path)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_malformed_lines_are_set_aside(spark, scratch_dir):
    """Made-up lines: one with a field too few, one with a field too many, and a line break and quotes in a field."""
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w") as f:
        f.write('id,name\n1," a ""b""\nc "\n2\n3,x,y\n4,\n5,""\n')
    rows, malformed = read_table_csv(spark, path, ["id", "name"]), malformed_lines(spark, path, ["id", "name"])
    assert sorted(map(tuple, rows.collect()), key=str) == [("1", ' a "b"\nc '), ("4", None), ("5", "")]
    assert sorted(r[0].strip() for r in malformed.collect()) == ["2", "3,x,y"]
