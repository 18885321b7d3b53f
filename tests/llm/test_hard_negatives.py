"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from airlens.llm import hard_negatives

KIND = "vec_id long, embedding array<float>, label int, score string, id string, row int"


def brute(rows, every, positives, negatives):
    sound = {
        r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
        if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1])
    }
    found = []
    for anchor, (label, vector) in sound.items():
        if anchor % every:
            continue
        order = sorted((-sum(x * y for x, y in zip(vector, v)), other, kind == label) for other, (kind, v) in sound.items() if other != anchor)
        for score, positive in [(-s, i) for s, i, same in order if same][:positives]:
            hard = [(i, -s) for s, i, same in order if not same and 80 * score <= -100 * s <= 100 * score][:negatives]
            found += [(anchor, positive, k, i, score, s) for k, (i, s) in enumerate(hard, 1)]
    return sorted(found)


def made_up(number, seed):
    """Vectors of few distinct values, so that many scores tie, and some that can take no part."""
    draw = random.Random(seed)
    rows = [(k, [float(draw.randrange(0, 4)) / 4 for _ in range(6)], draw.randrange(3), "s", "i", 1) for k in range(number)]
    odd = [None, [], [0.5], [None] * 6, [math.nan] * 6, [math.inf] * 6]
    rows += [(number + k, vector, 1, None, None, None) for k, vector in enumerate(odd)]
    return [*rows, (None, [0.5] * 6, 1, None, None, None), (5000, [0.5] * 6, None, None, None, None)]


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK", 16)
    rows = made_up(300, 3)
    got = hard_negatives.mine(spark.createDataFrame(rows, KIND).repartition(7), F.col("id") % 10 == 0, positives=3, negatives=4)
    want = brute(rows, 10, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_few_rows_repeated_rows_and_none(spark):
    rows = made_up(9, 5)
    table = spark.createDataFrame(rows, KIND)
    want = brute(rows, 1, 5, 5)
    assert sorted(map(tuple, hard_negatives.mine(table.union(table), F.lit(True)).collect())) == want
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
