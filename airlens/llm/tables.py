"""Corpus tables by folder, and lineage cuts that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.sources.tables import table_path


def corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One corpus table; an unreadable file is an error, never a silent gap."""
    return spark.read.parquet(table_path(root, name))


def settle(df: DataFrame) -> DataFrame:
    """df computed once and written to the session's shared checkpoint folder.

    Only a session that names no folder gets one, under its SQL warehouse.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"
        context.setCheckpointDir(shared)
    return df.checkpoint(eager=True)
