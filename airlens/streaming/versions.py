"""What a stream has changed, kept as one table per micro-batch.

Each micro-batch writes its own changes to a folder named by the batch id, so a
batch costs what arrived with it and not what came before.  Every MERGE_EVERY
batches the changes so far are merged into one table, so reading them stays cheap
as well.  A batch that already committed its folder is skipped when replayed after
a restart, and one that failed half way is written again, so no batch is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 50
BATCH_BYTES = 2 << 30


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(root: str, batch_id: int, kind: str = "batch") -> str:
    return f"{root.rstrip('/')}/{kind}={batch_id:012d}"


def committed(spark: SparkSession, root: str, kind: str = "batch") -> list[int]:
    """Ids of the batches (or of the merged tables) whose folder is complete, ascending."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    ids = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(f"{kind}=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            ids.append(int(name[len(kind) + 1:]))
    return sorted(ids)


def changes(spark: SparkSession, root: str) -> DataFrame | None:
    """The changes of all committed batches (the newest merged table and the batches after it), or None."""
    merged = committed(spark, root, "merged")[-1:]
    later = [i for i in committed(spark, root) if not merged or i > merged[0]]
    paths = [version_path(root, i, "merged") for i in merged] + [version_path(root, i) for i in later]
    return spark.read.parquet(*paths) if paths else None


def commit(df: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the changes of one batch; merge(changes) gives the same state from fewer rows."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
    if (batch_id + 1) % MERGE_EVERY == 0:
        merge(changes(df.sparkSession, root)).write.mode("overwrite").parquet(version_path(root, batch_id, "merged"))


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over `path`: a folder of files, or one file (its folder, filtered to its name).

    Without files_per_batch a batch takes files up to BATCH_BYTES together, so many files do not make many batches.
    """
    hpath, fs = _fs(spark, path)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
