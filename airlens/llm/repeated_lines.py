"""Removal of lines that many documents share, such as menus, licences and footers.

How many documents hold a line is kept in sorted runs, which grow with the corpus batch by batch:

* A batch counts its own lines, passes over those that the runs already know as frequent (a merge anti-join), and is
  written as a run of the lowest level, sorted by line hash.
* Four runs of a level are merged into one of the next, where the counts of a line add up.  So each line is rewritten
  once per level, and a corpus of any number of batches has few runs.

A run is a Parquet table, and the list of runs is all the state there is: keep it, and later batches go on from there.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import corpus
from airlens.sources.stages import broadcast_if_small
from airlens.sources.tables import fresh_dir

BLANKS = "\t\n\x0b\x0c\r "
MERGED = 4
LEAST_DOCS = 10
BATCHES = 8
SMALL_ROWS = 500_000
ADDED = ("kept", "n_lines", "n_dropped")


class Run(NamedTuple):
    level: int
    path: str


def lines(text: str | Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def keys(text: str | Column) -> Column:
    """Hashes of the lines without blanks at their ends and with A-Z in lower case; null for a line without text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare != "", F.unhex(F.md5(bare)))

    return F.transform(lines(lowered), key)


def _merged(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """line and docs over several runs, each line once."""
    tables = [spark.read.parquet(run.path) for run in runs]
    return reduce(DataFrame.union, tables).groupBy("line").agg(F.sum("docs").alias("docs"))


def _write(counts: DataFrame, level: int, home: str, number: int) -> Run:
    run = Run(level, f"{home}/{level}-{number}")
    counts.sortWithinPartitions("line").write.parquet(run.path)
    return run


def add(runs: list[Run], batch: DataFrame, home: str, text_col: str = "text", least_docs: int = LEAST_DOCS) -> list[Run]:
    """The runs after a batch of documents has come in; `home` is a folder for new runs.

    Every row of the batch is a document of its own.  Runs that were merged into another stay on disk, for readers that
    still use them.
    """
    spark, number = batch.sparkSession, sum(MERGED**run.level for run in runs)
    found = batch.select(F.explode(F.array_distinct(keys(text_col))).alias("line")).where("line IS NOT NULL")
    counts = found.groupBy("line").agg(F.count("*").alias("docs"))
    if runs:
        known = reduce(DataFrame.union, [spark.read.parquet(run.path).where(F.col("docs") >= least_docs).select("line") for run in runs])
        counts = counts.join(known, "line", "left_anti")
    runs = [*runs, _write(counts, 0, home, number)]
    while len(top := [run for run in runs if run.level == runs[-1].level]) == MERGED:
        runs = [run for run in runs if run not in top] + [_write(_merged(spark, top), top[0].level + 1, home, number)]
    return runs


def frequent(spark: SparkSession, runs: list[Run], least_docs: int = LEAST_DOCS) -> DataFrame:
    """Hashes of the lines that at least so many documents hold."""
    return _merged(spark, runs).where(F.col("docs") >= least_docs).select("line")


def without(docs: DataFrame, unwanted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of docs, with `kept`, the text without the unwanted lines, and the counts n_lines and n_dropped.

    The other lines stay as they are, in their order.  A text that loses all its lines becomes empty, and so does null.
    Rows may repeat and ids may be null.  Columns of docs that bear the names of the new ones give way to them.
    """
    held = docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(keys(text_col))).alias("line"))
    held = held.join(broadcast_if_small(unwanted, SMALL_ROWS), "line", "left_semi")
    gone = held.groupBy("id").agg(F.collect_set("line").alias("gone"))
    text, row = F.col(f"row.{text_col}"), F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row).join(gone, F.col(f"row.{id_col}").eqNullSafe(F.col("id")), "left")

    pairs = F.arrays_zip(lines(text).alias("text"), keys(text).alias("key"))
    stay = F.transform(F.filter(pairs, lambda x: ~F.coalesce(F.array_contains("gone", x["key"]), F.lit(False))), lambda x: x["text"])
    rows = rows.select("row", F.when(F.col("gone").isNull(), lines(text)).otherwise(stay).alias("stay"))
    total = F.size(lines(text)).cast("long")
    old = [F.col(f"row.{c}") for c in docs.columns if c not in ADDED]
    return rows.select(*old, F.array_join("stay", "\n").alias("kept"), total.alias("n_lines"), (total - F.size("stay")).alias("n_dropped"))


def batches(spark: SparkSession, root: str, number: int = BATCHES) -> list[DataFrame]:
    """The documents in up to so many batches of whole files."""
    files = sorted(corpus(spark, root).inputFiles())
    return [spark.read.parquet(*files[k::number]) for k in range(min(number, len(files)))]


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of what is left of every document once lines of ten documents or more are gone."""
    home, runs = fresh_dir(spark, "line-runs"), []
    for batch in batches(spark, root):
        runs = add(runs, batch, home)
    done = without(corpus(spark, root), frequent(spark, runs))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
