"""No data may go missing unseen: damaged files, long chains, interrupted runs and large samples."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from airlens.functions.tails import t_two_sided
from airlens.plans import bases, runs
from airlens.sources.tables import load


def test_a_damaged_file_is_an_error(spark, small_root, scratch_dir):
    folder = os.path.join(scratch_dir, "air_readings.parquet")
    os.makedirs(folder)
    shutil.copy(os.path.join(small_root, "air_readings.parquet"), os.path.join(folder, "a.parquet"))
    with open(os.path.join(folder, "a.parquet"), "rb") as whole, open(os.path.join(folder, "b.parquet"), "wb") as part:
        content = whole.read()
        part.write(content[:2000] + b"damaged" * 100 + content[4000:])
    with pytest.raises(Exception):
        load(spark, scratch_dir, "air_readings").agg(*[F.count(c) for c in ("value", "datetime", "file_key", "location_id", "unit")]).collect()


def test_large_samples_have_p_values(spark):
    row = spark.range(1).select(
        t_two_sided(F.lit(1.959963984540054), F.lit(5_000_000_000)).alias("huge"),
        t_two_sided(F.lit(2.5), F.lit(2000)).alias("below"), t_two_sided(F.lit(2.5), F.lit(2001)).alias("above"),
    ).first()
    assert math.isclose(row.huge, 0.05, rel_tol=1e-8)
    assert 0 < row.below - row.above < 1e-7


def test_an_interrupted_base_writes_both_tables_on_the_next_run(spark, small_root, scratch_dir, monkeypatch):
    real, written = bases.write_table, []

    def dies_after_one(df, path, *args, **kwargs):
        if written:
            raise OSError("lost")
        written.append(path)
        return real(df, path, *args, **kwargs)

    monkeypatch.setattr(bases, "table_home", lambda *args, **kwargs: scratch_dir)
    monkeypatch.setattr(bases, "write_table", dies_after_one)
    with pytest.raises(OSError):
        bases.common_base(spark, small_root)
    monkeypatch.setattr(bases, "write_table", real)
    bases.common_base(spark, small_root)
    assert all(os.path.exists(f"{scratch_dir}/common_base_{p}/_SUCCESS") for p in ("latest", "all"))


def test_a_lost_export_is_written_on_the_next_run(spark, small_root, scratch_dir, monkeypatch):
    stage = runs.Stage("documents", lambda s, root: s.range(3).selectExpr("id", "id + 1 AS n"), json=True)
    real = runs.export_records_json

    def dies(*args, **kwargs):
        raise OSError("lost")

    monkeypatch.setattr(runs, "export_records_json", dies)
    assert runs.run_stages(spark, small_root, [stage], scratch_dir).first().status == "failed"
    monkeypatch.setattr(runs, "export_records_json", real)
    assert runs.run_stages(spark, small_root, [stage], scratch_dir).first().status == "ok"
    assert os.path.exists(f"{scratch_dir}/documents_json/_SUCCESS")
