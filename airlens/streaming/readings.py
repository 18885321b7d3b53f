"""Readings read as a stream and kept as station-month value histograms.

The state is one row per (station, pollutant, folder year and month, value)
with a count.  Each batch adds its own counts, which reading sums up, so a late row counts in
the folder it arrived under whenever it comes and a repeated row counts every
time.  Exact statistics, the median included (a frequency-weighted
percentile), are computed from the histogram, which holds distinct values only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.columns import round_half_away
from airlens.operators.clean import ROWS_PER_TASK
from airlens.plans.panel import MONTHLY_STATION_STATS_SQL, station_side, tag_valid_readings
from airlens.sources.tables import POLLUTANTS, READINGS, STATIONS, load, path_exists, table_path
from airlens.sources.sinks import write_table
from airlens.sources.stages import table_home
from airlens.streaming import versions

KEYS = ["location_id", "parameter", "year", "month"]


def histogram(valid: DataFrame) -> DataFrame:
    return valid.groupBy(*KEYS, "value").agg(F.count("*").alias("k"))


def merge_histograms(h: DataFrame) -> DataFrame:
    return h.groupBy(*KEYS, "value").agg(F.sum("k").alias("k"))


def histogram_stats(h: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Station-month statistics from value counts, rounded to 2 decimals, with annual-limit flags.

    A value may have several counts, as from several batches.  The counts are dealt by station-month once, for both
    the mean and the spread around it, over as many tasks as their number asks for.
    """
    h = h.repartition(max(1, math.ceil(h.count() / ROWS_PER_TASK)), *KEYS)
    first = h.groupBy(*KEYS).agg(
        F.sum("k").alias("n_readings"), (F.sum(F.col("value") * F.col("k")) / F.sum("k")).alias("_mean"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.percentile("value", F.lit(0.5), F.col("k")).alias("_median"))
    found = ["n_readings", "_mean", "_min", "_max", "_median"]
    s = h.join(first.hint("shuffle_hash"), KEYS).groupBy(*KEYS).agg(
        F.sqrt(F.sum(F.col("k") * (F.col("value") - F.col("_mean")) ** 2) / F.first("n_readings")).alias("_std"),
        *[F.first(c).alias(c) for c in found])
    limits = pollutants.select(F.col("code").alias("parameter"), "annual_limit")
    s = s.join(limits, "parameter", "left").withColumn("mean", round_half_away("_mean", 2))
    return s.select(
        "location_id", "parameter", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("n_readings").cast("long"), "mean", round_half_away("_median", 2).alias("median"),
        round_half_away("_min", 2).alias("min"), round_half_away("_max", 2).alias("max"),
        round_half_away("_std", 2).alias("std"),
        F.when(F.col("annual_limit").isNotNull(), F.col("mean") > F.col("annual_limit")).alias("exceeds"),
        round_half_away(F.try_divide(F.col("mean"), F.col("annual_limit")), 2).alias("ratio"))


def run_reading_stream(spark: SparkSession, root: str, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream readings from `source` into histograms under `work`, one per batch; return the statistics of all.

    A later call with the same folder reads the files that came since."""
    listings = load(spark, root, STATIONS)
    stations = station_side(listings)
    schema = load(spark, root, READINGS).schema
    state_root = f"{work}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versions.committed(spark, state_root):
            return
        h = histogram(tag_valid_readings(batch, listings, stations))
        versions.commit(h, state_root, batch_id, merge_histograms)

    query = (versions.file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    done = versions.committed(spark, state_root)
    final = versions.changes(spark, state_root)
    if final is None:
        final = histogram(tag_valid_readings(spark.createDataFrame([], schema), listings, stations))
    # The table is written once per state version, so a rerun reads it instead of replacing files in use.
    table = f"{work}/station_month_stats/batch={done[-1] if done else -1:012d}"
    if path_exists(spark, table):
        return spark.read.parquet(table)
    return write_table(histogram_stats(final, load(spark, root, POLLUTANTS)), table)


def reading_stream_monthly_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Readings arriving as a stream, kept as station-month statistics equal to the batch result.

    The default work folder stays the same when readings arrive, so that only new files are read.
    """
    work = work or table_home(spark, "reading_stream_monthly_stats", root, (STATIONS, POLLUTANTS))
    return run_reading_stream(spark, root, table_path(root, READINGS), work)


# The final state equals the batch station-month statistics, so they share their reference SQL.
READING_STREAM_MONTHLY_STATS_SQL = MONTHLY_STATION_STATS_SQL
