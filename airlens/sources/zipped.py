"""Tables shipped as ZIP archives holding a headed CSV file.

Each archive is read as one binary record and unpacked inside its task
(mapInPandas), so a folder of many archives is read in parallel.  All columns
come back as text exactly as written: empty fields stay empty strings and
codes such as 'NA' are never read as missing values.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def _first_csv(content: bytes) -> pd.DataFrame | None:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = sorted(n for n in z.namelist() if n.lower().endswith(".csv") and not n.endswith("/"))
        if not names:
            return None
        with z.open(names[0]) as f:
            return pd.read_csv(f, dtype=str, keep_default_na=False, na_filter=False)


def read_zipped_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The first .csv member (by name) of every ZIP archive under `path`, as text columns `columns`.

    Archives that cannot be read, or have no CSV member, give no rows.  Columns missing
    from a file are NULL; extra columns are dropped.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                try:
                    table = _first_csv(bytes(content))
                except (zipfile.BadZipFile, UnicodeDecodeError, pd.errors.ParserError):
                    continue
                if table is None:
                    continue
                table = table.reindex(columns=columns)
                yield table.astype(object).where(table.notna(), None)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(path).select("content"))
    return files.mapInPandas(unpack, schema)

