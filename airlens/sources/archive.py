"""The reading archive: files laid out by station, year and month folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.sources.stages import broadcast_if_small

DEFAULT_MONTHS = (1, 4, 7, 10)
# Chosen-file tables up to this many rows are broadcast to the archive rows (a counted bound).
CHOSEN_FILES_BROADCAST = 5_000_000
DEFAULT_YEARS = tuple(range(2018, 2024))


def read_reading_archive(spark: SparkSession, path: str, years: Sequence[int] = DEFAULT_YEARS,
                         months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """Scan the archive for the wanted year and month folders only.

    The year/month predicates prune partition folders when the archive is laid
    out by folder and are pushed to the Parquet reader otherwise.  Files that
    cannot be read are skipped.
    """
    df = spark.read.option("ignoreCorruptFiles", "true").parquet(path)
    return df.where(F.col("year").isin(list(years)) & F.col("month").isin(list(months)))


def first_files(df: DataFrame, files_per_month: int = 5) -> DataFrame:
    """Keep rows of the first `files_per_month` distinct file keys (binary order) per station and month."""
    keys = ["location_id", "year", "month"]
    files = df.select(*keys, "file_key").distinct()
    w = Window.partitionBy(*keys).orderBy("file_key")
    chosen = files.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= files_per_month).drop("_r")
    return df.join(broadcast_if_small(chosen, CHOSEN_FILES_BROADCAST), keys + ["file_key"], "left_semi")
