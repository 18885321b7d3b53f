"""Loading the landed tables and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of the study, each stored as <root>/<name>.parquet.
READINGS = "air_readings"
STATIONS = "station_listings"
STATION_SITES = "station_sites"
CITIES = "city_records"
COUNTRIES = "countries"
REGIONS = "geo_regions"
POLLUTANTS = "pollutants"
INDICATOR_CATALOG = "indicator_catalog"
INDICATOR_VALUES = "indicator_values"
INDICATOR_REVISIONS = "indicator_revisions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table.  A file that cannot be read is an error, so no rows go missing unseen."""
    return spark.read.parquet(table_path(root, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Job tables and lineage cuts go there so that they survive the loss of an
    executor.  A session that names none uses a folder in its SQL warehouse,
    which a cluster also keeps on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/airlens-work"
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the work folder for one run's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (a committed write) is present at path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a file: scheme so that Python's os functions can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "READINGS", "STATIONS", "STATION_SITES", "CITIES", "COUNTRIES", "REGIONS", "POLLUTANTS",
    "INDICATOR_CATALOG", "INDICATOR_VALUES", "INDICATOR_REVISIONS",
    "table_path", "load", "work_dir", "fresh_dir", "path_exists", "local_path",
]
