"""Shards that all carry the corpus mixture: rows of every source are interleaved in proportion.

Rows of each source are put in a seeded random order.  A row's fractional rank is its place in that order over
the size of its source.  All rows sorted by fractional rank mix the sources evenly at every point, so cutting that
order into equal runs gives shards with the corpus mixture and row counts at most one apart.

Ranks are exact and never need one task per source: rows fall into buckets of a known order, small tables of
bucket counts give each bucket its offset, and only the rows of one bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.tables import corpus

SPREAD = 1 << 40
ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 256


def number(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """rows with `name`: their place from 0 within `group`, by `bucket` and then by `order`, without one task per group."""
    counts = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(group, "bucket").orderBy(*order)
    placed = rows.withColumn("place", F.row_number().over(inside) - 1).join(offsets, [group, "bucket"])
    return placed.withColumn(name, F.col("offset") + F.col("place")).drop("offset", "place", "bucket")


def interleave(
    docs: DataFrame, shards: int, payload: dict[str, Column], stratum: str = "source", id_col: str = "doc_id", seed: int = 17,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Every row of docs with its shard and its slot there (from 0, without gaps).

    Returns id_col, the payload columns, shard and slot; other columns of docs are not read.  Rows without a
    stratum form one of their own.  Repeated rows and null ids each get a slot of their own; rows equal in id and
    payload are interchangeable, so the result is still determined.  With fewer rows than shards some shards
    stay empty; an empty table gives an empty result.
    """
    total = docs.count()
    buckets = max(LEAST_BUCKETS, total // rows_per_bucket)
    key = F.struct(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("value"), F.col(stratum).isNull().alias("none"))
    rows = docs.select(
        F.col(id_col).alias("id"), key.alias("stratum"), F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SPREAD)).alias("at"),
        F.struct(*[column.alias(name) for name, column in payload.items()]).alias("payload"),
    )
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    rows = rows.withColumn("bucket", F.floor(F.col("at") * F.lit(buckets) / F.lit(SPREAD)))
    ranked = number(rows, "stratum", ["at", "id", "payload"], "rank").join(sizes, "stratum")

    ranked = ranked.withColumn("share", (F.col("rank") + F.lit(0.5)) / F.col("stratum_rows"))
    ranked = ranked.withColumn("bucket", F.floor(F.col("share") * buckets)).withColumn("whole", F.lit(0))
    placed = number(ranked, "whole", ["share", "stratum", "at", "id", "payload"], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard)
    return placed.select(F.col("id").alias(id_col), "payload.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def mixture_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents dealt to shards with the corpus mixture of sources; row counts differ by one at most."""
    payload = {
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long"),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    }
    dealt = interleave(corpus(spark, root), shards, payload)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
