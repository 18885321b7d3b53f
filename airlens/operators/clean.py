"""Filtering, de-duplication, outlier clipping and derived flags."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import POLLUTANT_CODES, col, is_number
from airlens.sources.stages import materialize

# A plain decimal or exponent number, after trimming blanks.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c) -> Column:
    """Text → double; blanks, 'n/a', thousands separators and other text become NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_number(c) for c in cols})


def filter_valid_readings(df: DataFrame, parameter: str = "parameter", value: str = "value",
                          parameters: Sequence[str] = POLLUTANT_CODES, lo: float = 0.0,
                          hi: float = 5000.0) -> DataFrame:
    """Keep wanted parameters (lower-cased, not trimmed) with a number in [lo, hi]."""
    return (
        df.where(F.col(value).between(lo, hi) & ~F.isnan(value))
        .where(F.lower(parameter).isin(list(parameters)))
        .withColumn(parameter, F.lower(parameter))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the columns of the row with the largest `order` tuple (later columns break ties).

    Runs as an aggregate (max_by over a struct), so partial aggregation bounds each task's work.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest `order` tuple."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*")


# Group statistics are broadcast to the rows when a counted table holds at most this many groups.
BROADCAST_GROUPS = 500_000
# Above that, rows and statistics meet in tasks of about this many rows, so that a task's memory does not grow with the table.
ROWS_PER_TASK = 1_000_000


def clip_with_profile(df: DataFrame, by: Sequence[str], value: str, k: float = 3.0) -> tuple[DataFrame, int]:
    """One pass of k-sigma clipping per group, and an upper bound of the distinct values in any group.

    The per-group mean, population σ and distinct-count sketch come from one partial
    aggregation and are materialised once.  The rows then meet them in a broadcast
    join when the counted number of groups is small enough.  Else they are dealt by
    group over as many tasks as their number asks for, and a later aggregation of the
    same groups needs no further shuffle.
    """
    by = list(by)
    g = materialize(df.groupBy(*by).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"),
                                        F.approx_count_distinct(value, 0.05).alias("_nd"), F.count("*").alias("_n")))
    summary = g.agg(F.count("*").alias("groups"), F.max("_nd").alias("widest"), F.sum("_n").alias("rows")).first()
    side, rows = g.drop("_nd", "_n"), df
    if summary["groups"] <= BROADCAST_GROUPS:
        side = F.broadcast(side)
    else:
        tasks = math.ceil(summary["rows"] / ROWS_PER_TASK)
        rows, side = df.repartition(tasks, *by), side.repartition(tasks, *by).hint("shuffle_hash")
    kept = (
        rows.join(side, by)
        .where((F.col("_sd") == 0) | (F.abs(F.col(value) - F.col("_mean")) <= k * F.col("_sd")))
        .select(*df.columns)
    )
    return kept, int(summary["widest"] or 0)


def sigma_clip(df: DataFrame, by: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """One pass of k-sigma clipping per group: keep |x − mean| ≤ k·σ (population σ); σ = 0 keeps all."""
    return clip_with_profile(df, by, value, k)[0]


def zscore_filter(df: DataFrame, by: Sequence[str], value: str, k: float = 3.0, min_n: int = 5) -> DataFrame:
    """Drop rows with |z| ≥ k per group (population σ); groups under min_n rows or with σ = 0 pass whole."""
    by = list(by)
    g = df.groupBy(*by).agg(F.count("*").alias("_n"), F.avg(value).alias("_mean"),
                            F.stddev_pop(value).alias("_sd"))
    z = F.abs((F.col(value) - F.col("_mean")) / F.col("_sd"))
    return (
        df.join(g, by)
        .where((F.col("_n") < min_n) | (F.col("_sd") == 0) | (z < k))
        .select(*df.columns)
    )


def count_present(cols: Sequence[str]) -> Column:
    """Number of non-null columns of a row."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def quality_flags(df: DataFrame, pollution_cols: Sequence[str], population: str = "urban_population_total",
                  cities: str = "n_cities") -> DataFrame:
    """Adds n_pollutants, complete (all present) and quality_score 0–3."""
    n = count_present(pollution_cols)
    score = ((n >= 3).cast("int") + F.col(population).isNotNull().cast("int")
             + F.col(cities).isNotNull().cast("int"))
    return df.withColumns({"n_pollutants": n, "complete": n == len(pollution_cols), "quality_score": score})


def min_max_index(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Row mean of the non-null min-max scaled columns (scales over the whole table)."""
    bounds = df.agg(*[F.min(c).alias(f"_mn_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_mx_{i}") for i, c in enumerate(cols)])
    scaled = [
        F.when(F.col(f"_mx_{i}") != F.col(f"_mn_{i}"),
               (F.col(c) - F.col(f"_mn_{i}")) / (F.col(f"_mx_{i}") - F.col(f"_mn_{i}")))
        for i, c in enumerate(cols)
    ]
    total = sum((F.coalesce(s, F.lit(0.0)) for s in scaled), F.lit(0.0))
    count = sum((s.isNotNull().cast("int") for s in scaled), F.lit(0))
    out = df.crossJoin(F.broadcast(bounds)).withColumn(name, F.when(count > 0, total / count))
    return out.drop(*[f"_mn_{i}" for i in range(len(cols))], *[f"_mx_{i}" for i in range(len(cols))])


def quantile_classes(df: DataFrame, value: str, name: str, labels: Sequence[str]) -> DataFrame:
    """Classes at interpolated quantile edges, upper edge included; NULL for all when edges collide
    or fewer values than classes."""
    k = len(labels)
    probs = [i / k for i in range(1, k)]
    edges = df.agg(F.percentile(value, probs).alias("_edges"), F.count(value).alias("_nv"))
    v = F.col(value)
    e = F.col("_edges")
    distinct_ok = F.size(F.array_distinct(e)) == len(probs)
    expr = F.when(v.isNull() | (F.col("_nv") < k) | ~distinct_ok, None)
    for i, lab in enumerate(labels[:-1]):
        expr = expr.when(v <= e[i], F.lit(lab))
    expr = expr.otherwise(F.lit(labels[-1]))
    return df.crossJoin(F.broadcast(edges)).withColumn(name, expr).drop("_edges", "_nv")


__all__ = [
    "parse_number", "coerce_numeric", "filter_valid_readings", "latest_per_key", "first_per_key",
    "sigma_clip", "zscore_filter", "count_present", "quality_flags", "min_max_index", "quantile_classes",
    "is_number",
]


def select_rename(df: DataFrame, keep: Sequence[str] = (), prefixes: Sequence[str] = (),
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Keep the listed columns and those starting with a prefix, in table order, skipping absent ones;
    then rename."""
    wanted = set(keep)
    cols = [c for c in df.columns if c in wanted or any(c.startswith(p) for p in prefixes)]
    return df.select(*cols).withColumnsRenamed({k: v for k, v in (rename or {}).items() if k in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str], how: str = "any", thresh: int | None = None,
                    years: Sequence[int] | None = None, year: str = "year") -> DataFrame:
    """Drop rows missing any (or all, or more than len(cols) − thresh) of `cols`; optionally keep listed years."""
    out = df.dropna(how=how, thresh=thresh, subset=list(cols))
    return out.where(F.col(year).isin(list(years))) if years is not None else out


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; a column absent from a table is NULL there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def prune_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str | None = None,
                  mode: str = "cascade") -> DataFrame:
    """Repair rows whose foreign key has no parent: drop them ('cascade') or set the key NULL ('set_null')."""
    keys = parent.select(F.col(pk or fk).alias(fk)).distinct()
    if mode == "cascade":
        return child.join(keys, fk, "left_semi")
    if mode == "set_null":
        flagged = keys.withColumn("_has_parent", F.lit(True))
        return child.join(flagged, fk, "left").withColumn(
            fk, F.when(F.col("_has_parent"), F.col(fk))).drop("_has_parent").select(*child.columns)
    raise ValueError(f"unknown mode {mode}")
