"""Exact grouped quantiles and summary statistics that stay distributed under skew.

Spark's exact ``percentile`` keeps a count per distinct value of a group in its
aggregation buffer.  Partial aggregation merges repeats map-side, so the buffer
grows with the number of distinct values, not rows: readings of limited
precision stay small however many there are.  The distinct count per group is
checked first (a HyperLogLog sketch, one number to the Spark driver).  Under the
limit one aggregate computes everything.  Over it, a group is cut into value
ranges from a mergeable approximate sketch, each range is counted with map-side
combining, and only the few ranges that contain a wanted order statistic are
resolved, over their distinct values.  Both paths are exact; the sketches only
choose the plan and the cut points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.columns import is_number


# Largest number of distinct values per group that one aggregation buffer may hold.
DISTINCT_VALUES_PER_BUFFER = 2_000_000


def grouped_stats(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = {"median": 0.5},
    buckets: int = 64,
    accuracy: int = 10000,
    distinct_limit: int = DISTINCT_VALUES_PER_BUFFER,
    distinct_bound: int | None = None,
    count_first: bool = False,
) -> DataFrame:
    """Per group: n, mean, min, max, population std and exact interpolated quantiles.

    Quantile q sits at 0-based position (n − 1)·q of the sorted values, with linear
    interpolation between neighbours (NumPy's default), so the median of an even
    count is the mean of the two middle values.  NULL and NaN values are ignored.
    A caller that already knows an upper bound of the distinct values in any group
    (from an earlier pass) passes it as distinct_bound and saves the check.
    With count_first, equal values are counted before the quantiles are taken.  That
    reads the rows twice, but few large groups whose values repeat need no sort of all rows.
    """
    by = list(by)
    names = list(quantiles)
    probs = [float(quantiles[k]) for k in names]
    v = df.select(*by, F.col(value).cast("double").alias("_v")).where(is_number("_v"))
    widest = distinct_bound
    if widest is None:
        widest = v.groupBy(*by).agg(F.approx_count_distinct("_v", 0.05).alias("_nd")).agg(F.max("_nd")).first()[0]
    if widest is None or widest * 1.2 <= distinct_limit:
        wanted = F.array(*[F.lit(p) for p in probs])
        moments = [F.count("*").alias("n"), F.avg("_v").alias("mean"), F.min("_v").alias("min"),
                   F.max("_v").alias("max"), F.stddev_pop("_v").alias("std")]
        if count_first:
            counts = v.groupBy(*by, "_v").agg(F.count("*").alias("_c"))
            ranked = counts.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(F.percentile("_v", wanted, F.col("_c")).alias("_q"))
            same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
            stats = v.groupBy(*by).agg(*moments).join(ranked, same)
        else:
            stats = v.groupBy(*by).agg(*moments, F.percentile("_v", wanted).alias("_q"))
        return stats.select(*by, "n", "mean", "min", "max", "std", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    return _bucketed_stats(v, by, names, probs, buckets, accuracy)


def _bucketed_stats(v: DataFrame, by: list[str], names: list[str], probs: list[float], buckets: int,
                    accuracy: int) -> DataFrame:
    """The range-bucketed path of grouped_stats for groups with very many distinct values."""
    cuts = [i / buckets for i in range(1, buckets)]
    stats = v.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg("_v").alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.stddev_pop("_v").alias("std"),
        F.percentile_approx("_v", cuts, accuracy).alias("_cuts"),
    )
    bucketed = v.join(stats.select(*by, "_cuts"), by).select(
        *by, "_v", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_b")
    )
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        bucketed.groupBy(*by, "_b").agg(F.count("*").alias("_c"))
        .withColumn("_end", F.sum("_c").over(w_b))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    targets = (
        stats.select(*by, "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_qi", "_q"))
        .withColumn("_h", (F.col("n") - 1) * F.col("_q"))
        .withColumn("_lo", F.floor("_h").cast("long"))
        .withColumn("_hi", F.ceil("_h").cast("long"))
    )
    positions = targets.select(*by, F.explode(F.array("_lo", "_hi")).alias("_pos")).distinct()
    located = positions.join(ranges, by).where(
        (F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end"))
    ).select(*by, "_b", (F.col("_pos") - F.col("_start")).alias("_local"), "_pos")
    w_v = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct_counts = (
        bucketed.join(located.select(*by, "_b").distinct(), by + ["_b"], "left_semi")
        .groupBy(*by, "_b", "_v").agg(F.count("*").alias("_k"))
        .withColumn("_cend", F.sum("_k").over(w_v))
        .withColumn("_cstart", F.col("_cend") - F.col("_k"))
    )
    picked = distinct_counts.join(located, by + ["_b"]).where(
        (F.col("_local") >= F.col("_cstart")) & (F.col("_local") < F.col("_cend"))
    ).select(*by, "_pos", "_v")
    lo = picked.withColumnRenamed("_pos", "_lo").withColumnRenamed("_v", "_vlo")
    hi = picked.withColumnRenamed("_pos", "_hi").withColumnRenamed("_v", "_vhi")
    resolved = (
        targets.join(lo, by + ["_lo"]).join(hi, by + ["_hi"])
        .withColumn("_qv", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
        .groupBy(*by)
        .agg(*[F.max(F.when(F.col("_qi") == i, F.col("_qv"))).alias(name) for i, name in enumerate(names)])
    )
    return stats.drop("_cuts").join(resolved, by, "left")
