"""Studies whose results need more than a comparison with SQL."""

from __future__ import annotations

import json
import math
import os
import statistics

from airlens.plans import exports, trends
from airlens.plans.panel import valid_readings


def test_records_keep_null_fields(spark, small_root, scratch_dir):
    rows = exports.result_records_export(spark, small_root, scratch_dir).collect()
    for name in ("correlations", "temporal_global", "covid_impact", "completude", "models", "loadings", "importances", "comparison"):
        assert os.path.exists(f"{scratch_dir}/{name}/_SUCCESS")
    trend = [json.loads(r.record) for r in rows if r.dataset == "temporal_global"]
    assert trend and all(set(r) == set(trends.global_trend(spark, small_root).columns) for r in trend)
    changes = {(r["country_code"], r["parameter"]): r for r in (json.loads(r.record) for r in rows if r.dataset == "covid_impact")}
    assert changes
    for r in changes.values():
        assert math.isclose(r["variation_pct"], 100 * (r["val_2020"] / r["val_2019"] - 1), abs_tol=0.051)
