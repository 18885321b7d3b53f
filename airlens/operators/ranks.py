"""Average ranks within groups, computed over distinct values.

Ties are collapsed first (one row per group and distinct value, with its
count, combined map-side), so the ordered pass runs over distinct values only.
The rank of a value is the number of smaller values in its group plus the mean
of the positions its ties span: 10, 20, 20, 30 rank 1, 2.5, 2.5, 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_table(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """(by…, value, name) with one row per distinct non-null value of each group."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_k"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_k").over(w), F.lit(0))
    return counts.select(*by, value, (before + (F.col("_k") + 1) / 2.0).cast("double").alias(name))


def average_rank(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds the 1-based average rank of `value` within its group (NULL values get a NULL rank)."""
    by = list(by)
    return df.join(rank_table(df, by, value, name), by + [value], "left").select(*df.columns, name)


def global_positions(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in the order of `order` (ties broken by the columns given).

    A range-partitioned sort spreads the rows over many tasks; each partition numbers
    its own rows, and the offsets of the partitions (one count per partition, a small
    table) are added.  The sorted rows are materialised first, so the counts and the
    numbering see the same partitions.
    """
    from airlens.sources.stages import materialize

    order = list(order)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_pid", F.spark_partition_id())
    sorted_rows = materialize(sorted_rows)
    counts = sorted_rows.groupBy("_pid").agg(F.count("*").alias("_c"))
    offsets = counts.select("_pid", (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(*order)
    return sorted_rows.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.row_number().over(local)).alias(name))
