"""Writers for stage tables, CSV exports and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.sources.stages import materialize
from airlens.sources.tables import fresh_dir, path_exists


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet stage table and return it re-read, which also cuts lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """df written as a table to the shared folder and read back, for the steps of a loop.

    Unlike a checkpoint the table has a known size.  Estimates carried from step to step would multiply until planning
    takes longer than the work.
    """
    return write_table(df, fresh_dir(df.sparkSession, "step"))


def reuse_or_write(spark: SparkSession, path: str, build) -> tuple[DataFrame, bool]:
    """Return the table at path if a completed write is there, else build, write and return it.

    The flag tells whether the table was reused, which is how restarts skip done work.
    """
    if path_exists(spark, path):
        return spark.read.parquet(path), True
    return write_table(build(), path), False


# Quotes inside a field are doubled, blanks belong to the text, and an empty field is null while "" is empty text.
CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MALFORMED = "malformed_line"


def write_table_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV table (one folder of part files)."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def _text_rows(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in [*columns, MALFORMED])
    reader = spark.read.schema(schema).options(**CSV_FORMAT, multiLine="true", columnPruning="false", columnNameOfCorruptRecord=MALFORMED)
    return reader.option("nullValue", "\0").csv(path)  # a mark that no text holds; else "" would be read as null


def read_table_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A headed CSV table whose columns are all text, exactly as given; types are for the caller to parse.

    A line with too few or too many fields is no row of the table; see malformed_lines.
    """
    return _text_rows(spark, path, columns).where(F.col(MALFORMED).isNull()).select(*columns)


def malformed_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The lines of a headed CSV table that read_table_csv leaves out, whole, to be counted and mended."""
    return materialize(_text_rows(spark, path, columns).where(F.col(MALFORMED).isNotNull())).select(MALFORMED)


def flat_records(df: DataFrame, rename: dict[str, str] | None = None,
                 false_when_null: tuple[str, ...] = (), zero_when_null: tuple[str, ...] = ()) -> DataFrame:
    """Result rows as JSON records have them: NaN becomes null, fields may be renamed, and listed flags (or numbers) that are null are written as false (or 0)."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        if name in false_when_null:
            c = F.coalesce(c, F.lit(False))
        if name in zero_when_null:
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias((rename or {}).get(name, name)))
    return df.select(*cols)


def export_records_json(df: DataFrame, path: str, rename: dict[str, str] | None = None,
                        false_when_null: tuple[str, ...] = (), zero_when_null: tuple[str, ...] = ()) -> None:
    """Write result rows as JSON records (see flat_records); null fields are kept rather than dropped."""
    records = flat_records(df, rename, false_when_null, zero_when_null)
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def publish(build, output: str | None, home: str | None, last: str | None = None):
    """Write a job's tables and return the result read back.

    An explicit `output` is always rewritten, replacing an earlier table.  The default
    `home` depends only on the inputs and the code, so when its last table (`last`, a
    sub-folder, or the folder itself) is complete the result is read instead of being
    rebuilt, and tables that other readers may hold open are never replaced.
    `build(path)` writes under path and returns the result DataFrame; None writes nothing.
    """
    if output:
        return build(output)
    if home is None:
        return build(None)
    from airlens.sources.tables import fresh_dir, path_exists

    done = f"{home}/{last}" if last else home
    spark = SparkSession.active()
    if path_exists(spark, done):
        return spark.read.parquet(done)
    return build(home)
