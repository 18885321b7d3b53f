"""Long ↔ wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(df: DataFrame, ids: Sequence[str], prefix: str = "YR") -> DataFrame:
    """`<prefix>yyyy` columns → (ids…, year, value) rows; NULL and NaN values are dropped."""
    year_cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    long = df.unpivot(list(ids), year_cols, "_year_col", "value")
    return (
        long.withColumn("year", F.substring("_year_col", len(prefix) + 1, 8).cast("int"))
        .drop("_year_col")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def pivot_values(df: DataFrame, keys: Sequence[str], variable: str, value: str, variables: Sequence[str],
                 name=lambda v: v, agg=F.avg) -> DataFrame:
    """One column per listed variable (a stable schema from the value list), aggregated per key."""
    wide = df.groupBy(*keys).pivot(variable, list(variables)).agg(agg(value))
    return wide.select(*keys, *[F.col(f"`{v}`").cast("double").alias(name(v)) for v in variables])


def to_map(df: DataFrame, keys: Sequence[str], name: str, value: str, alias: str) -> DataFrame:
    """Collect (name → value) pairs per key into a map column."""
    return df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(name), F.col(value).cast("double")))).alias(alias)
    )
