"""Streams in several batches and after a restart, idempotent loads, stage runs, and sink round trips."""

import json
import os

import pytest
from compare import data_root
from pyspark.sql import functions as F

from airlens.plans import panel, store
from airlens.plans.runs import Stage, run_stages
from airlens.sources.sinks import export_records_json, read_table_csv, write_table_csv
from airlens.sources.tables import INDICATOR_REVISIONS, READINGS, load
from airlens.streaming import versions
from airlens.streaming.readings import run_reading_stream
from airlens.streaming.revisions import run_revision_stream


def _same(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert a.columns == b.columns
    assert ra == rb


def _split_into_files(df, path, parts):
    """Write df as `parts` files whose order is unrelated to the rows' times (late rows arrive anywhere)."""
    df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts).repartition(parts, "_part").drop(
        "_part").write.parquet(path)


def test_revision_stream_equals_batch_upsert_in_any_batching(spark, scratch_dir):
    root = data_root("sf0.001")
    revs = load(spark, root, INDICATOR_REVISIONS)
    source = os.path.join(scratch_dir, "revisions")
    _split_into_files(revs.unionByName(revs.limit(20)), source, 4)  # repeats arrive in another batch
    work = os.path.join(scratch_dir, "work")
    streamed = run_revision_stream(spark, root, source, work, files_per_batch=1)
    _same(streamed, store.indicator_revision_upsert(spark, root))
    again = run_revision_stream(spark, root, source, work, files_per_batch=1)  # restart: nothing new
    _same(again, streamed)


def test_reading_stream_equals_batch_statistics(spark, scratch_dir):
    root = data_root("sf0.001")
    source = os.path.join(scratch_dir, "readings")
    _split_into_files(load(spark, root, READINGS), source, 3)
    work = os.path.join(scratch_dir, "work")
    streamed = run_reading_stream(spark, root, source, work, files_per_batch=1)
    batch = panel.monthly_station_stats(spark, root)
    got = {tuple(r[:4]): r for r in streamed.collect()}
    want = {tuple(r[:4]): r for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("n_readings", "mean", "median", "min", "max", "std", "exceeds", "ratio"):
            assert got[k][c] == pytest.approx(r[c], abs=0.0101) if isinstance(r[c], float) else got[k][c] == r[c]
    _same(run_reading_stream(spark, root, source, work, files_per_batch=1), streamed)


def test_many_small_files_make_one_batch(spark, scratch_dir):
    root, source, work = data_root("sf0.001"), os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "work")
    _split_into_files(load(spark, root, READINGS), source, 6)
    at_once = run_reading_stream(spark, root, source, work)
    assert versions.committed(spark, f"{work}/state") == [0]
    _same(at_once, run_reading_stream(spark, root, source, f"{work}-by-file", files_per_batch=2))


def test_a_new_file_is_read_alone(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    root, source, work = data_root("sf0.001"), os.path.join(scratch_dir, "revisions"), os.path.join(scratch_dir, "work")
    revs = load(spark, root, INDICATOR_REVISIONS)
    _split_into_files(revs.where("revision_id % 4 > 0"), source, 3)
    run_revision_stream(spark, root, source, work)
    before = versions.committed(spark, f"{work}/state")
    revs.where("revision_id % 4 = 0").coalesce(1).write.mode("append").parquet(source)
    _same(run_revision_stream(spark, root, source, work), store.indicator_revision_upsert(spark, root))
    after = versions.committed(spark, f"{work}/state")
    assert len(after) == len(before) + 1
    assert spark.read.parquet(versions.version_path(f"{work}/state", after[-1])).count() <= revs.where("revision_id % 4 = 0").count()


def test_upsert_is_idempotent(spark):
    root = data_root("sf0.001")
    countries = load(spark, root, "countries")
    winners = store.pick_revision(store.eligible_revisions(load(spark, root, INDICATOR_REVISIONS), countries))
    once = store.upsert(store.indicator_target(spark, root), winners).select(*store.STORE_COLUMNS)
    twice = store.upsert(once, winners).select(*store.STORE_COLUMNS)
    _same(once, twice)
    first = store.pick_revision(store.eligible_revisions(load(spark, root, INDICATOR_REVISIONS), countries), False)
    loaded = store.insert_if_absent(store.indicator_target(spark, root), first)
    _same(store.insert_if_absent(loaded, first), loaded)


def test_stage_run_skips_done_stages_and_fails_only_dependents(spark, scratch_dir):
    calls = []

    def ok(name):
        def job(s, root):
            calls.append(name)
            return s.range(3)
        return job

    def broken(s, root):
        calls.append("broken")
        raise ValueError("made-up failure for the test")

    stages = [Stage("a", ok("a")), Stage("b", broken), Stage("c", ok("c"), ("b",)), Stage("d", ok("d"), ("a",))]
    out = os.path.join(scratch_dir, "run")
    first = {r.stage: (r.status, r.rows) for r in run_stages(spark, "unused", stages, out).collect()}
    assert first == {"a": ("ok", 3), "b": ("failed", None), "c": ("failed", None), "d": ("ok", 3)}
    second = {r.stage: r.status for r in run_stages(spark, "unused", stages, out).collect()}
    assert second == {"a": "skipped", "b": "failed", "c": "failed", "d": "skipped"}
    assert calls == ["a", "broken", "d", "broken"]


def test_csv_and_json_sinks_round_trip(spark, scratch_dir):
    # Made-up rows for the test, with a NULL and a code that looks like a missing-value marker.
    df = spark.createDataFrame([("NA", "Namibia", None), ("FR", "France", "1,234")], "code string, name string, pop string")
    path = os.path.join(scratch_dir, "csv")
    write_table_csv(df, path)
    back = read_table_csv(spark, path, df.columns)
    _same(back.orderBy("code"), df.orderBy("code"))
    jpath = os.path.join(scratch_dir, "json")
    export_records_json(df, jpath)
    records = [json.loads(line) for f in os.listdir(jpath) if f.endswith(".json")
               for line in open(os.path.join(jpath, f))]
    assert {"code": "NA", "name": "Namibia", "pop": None} in records


def test_json_records_clean_nan_flags_and_names(spark, scratch_dir):
    df = spark.createDataFrame([("x", float("nan"), None, None)], "name string, r double, sig boolean, imp double")
    path = os.path.join(scratch_dir, "records")
    export_records_json(df, path, rename={"r": "correlation"}, false_when_null=("sig",), zero_when_null=("imp",))
    records = [json.loads(line) for f in os.listdir(path) if f.endswith(".json")
               for line in open(os.path.join(path, f))]
    assert records == [{"name": "x", "correlation": None, "sig": False, "imp": 0.0}]
