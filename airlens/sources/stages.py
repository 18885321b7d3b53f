"""Job tables in the shared work folder, and lineage cuts.

A job that many queries read (the country panel, the wide tables) is written as
Parquet under the folder named by ``spark.checkpoint.dir``, at a path that
fingerprints the input files it was built from (their paths, sizes and
modification times), the job's name and its version.  Later queries
read the written table instead of rebuilding it, which also cuts their lineage,
so a lost executor recomputes from the table rather than from the raw readings.
Changed inputs give a new fingerprint and so a new table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.sources.tables import table_path, work_dir

def _checkpoint_dir(spark: SparkSession) -> str:
    return work_dir(spark)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, root: str, tables: Sequence[str], extra: str = "") -> str:
    """Hash of the listed tables' files (path, size, modification time) under root."""
    h = hashlib.sha1(f"{extra}|{root}".encode())
    for name in sorted(tables):
        hpath, fs = _fs(spark, table_path(root, name))
        if not fs.exists(hpath):
            h.update(f"{name}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        h.update("|".join(sorted(entries)).encode())
    return h.hexdigest()[:20]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df in the work folder's checkpoint area, cutting its lineage (the context's checkpoint
    folder is set from the work folder only when the session has none)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{_checkpoint_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """A small intermediate that several steps read, computed once and read back from its checkpoint."""
    return checkpoint(df)


def table_home(spark: SparkSession, name: str, root: str, tables: Sequence[str], version: int = 1) -> str:
    """The default folder where job `name` writes its tables for these inputs.

    A rerun over the same inputs finds (and replaces or resumes) the same tables, also with a later release of the
    library.  A job whose results change gets a new `version`, and so a new folder.
    """
    base = _checkpoint_dir(spark)
    return f"{base}/airlens-tables/{name}-{fingerprint(spark, root, tables, f"{name}|{version}")}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """df marked for broadcast when, materialised and counted, it has at most max_rows rows; else as it is,
    left to a shuffle join (with adaptive skew handling) on the other side's keys."""
    small = materialize(df)
    return F.broadcast(small) if small.count() <= max_rows else small
