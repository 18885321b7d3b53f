"""Indicator revisions read as a stream and upserted into the indicator table batch by batch.

Each batch keeps, per key, its revision with the latest (published_at,
revision_id).  That rule is associative and commutative, so any batching and any
arrival order give the same table as the batch upsert once the batches' winners
are upserted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.plans.store import (INDICATOR_REVISION_UPSERT_SQL, KEY, STORE_COLUMNS, eligible_revisions,
                                  indicator_target, pick_revision, upsert)
from airlens.sources.tables import COUNTRIES, INDICATOR_REVISIONS, load, table_path
from airlens.sources.stages import table_home
from airlens.streaming import versions


def run_revision_stream(spark: SparkSession, root: str, source: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream revisions from `source` (Parquet files) into winners per batch under `work`; return the indicator table.

    A later call with the same folder reads the files that came since.
    """
    countries = load(spark, root, COUNTRIES)
    schema = load(spark, root, INDICATOR_REVISIONS).schema
    state_root = f"{work}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versions.committed(spark, state_root):
            return
        versions.commit(pick_revision(eligible_revisions(batch, countries)), state_root, batch_id, pick_revision)

    query = (versions.file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    winners, target = versions.changes(spark, state_root), indicator_target(spark, root)
    return (upsert(target, pick_revision(winners)) if winners is not None else target).select(*STORE_COLUMNS)


def indicator_revision_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Streaming upsert of indicator revisions; after the whole stream it equals the batch upsert.

    The default work folder stays the same when revisions arrive, so that only new files are read.
    """
    work = work or table_home(spark, "indicator_revision_stream", root, (COUNTRIES,))
    return run_revision_stream(spark, root, table_path(root, INDICATOR_REVISIONS), work)


# The final state equals the batch upsert, so they share their reference SQL.
INDICATOR_REVISION_STREAM_SQL = INDICATOR_REVISION_UPSERT_SQL
