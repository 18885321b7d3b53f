"""URL filter lists as they stood when a page was fetched.

Lists change: an entry is added one day and removed another.  Dated entries become intervals in which they are active,
and every capture is judged by the entries active at its own fetch time, so a later change never rewrites the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)"
PATH = r"^(?i:[a-z][a-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def intervals(entries: DataFrame) -> DataFrame:
    """When list entries are active: list, pattern, since and until (null: still active).

    entries has list, pattern, listed_at and active (false: removed then).  A pattern is a host, which covers its
    subdomains, or a host with the first folders of a path.  Of several entries at one time the active one holds.
    Rows with a null in any of these columns say nothing.
    """
    rows = entries.select("list", F.lower("pattern").alias("pattern"), F.col("listed_at").alias("since"), "active").dropna()
    rows = rows.groupBy("list", "pattern", "since").agg(F.max("active").alias("active"))
    history = Window.partitionBy("list", "pattern").orderBy("since")
    return rows.withColumn("until", F.lead("since").over(history)).where("active").drop("active")


def patterns_of(url: Column) -> Column:
    """All patterns that cover a URL: its host and parent domains, and the host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda x: x != "")
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """id_col, url, fetched_at, lists (those that listed the capture when it was fetched, sorted) and kept.

    Captures without a URL, host or fetch time are on no list.  Repeated rows stay.  Most patterns of a corpus are on
    no list, and the join drops them before captures are put together again.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    active = intervals(entries)
    # Each distinct URL and time is judged once, so a page fetched again and again costs one row.
    asked = rows.select("url", "at").dropna().distinct()
    keys = asked.select("url", "at", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    during = (keys["pattern"] == active["pattern"]) & (keys["at"] >= active["since"]) & (active["until"].isNull() | (keys["at"] < active["until"]))
    hits = keys.join(active, during).groupBy("url", "at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    found = rows.join(hits, ["url", "at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), lists.alias("lists"), (F.size(lists) == 0).alias("kept"))
