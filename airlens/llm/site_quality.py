"""Document quality that borrows strength from the document's site.

A classifier over the quality measurements judges each document by itself.  Its site tells more: documents of one host,
and of one path there, tend to be alike.  A hierarchical empirical Bayes model pools the classifier's evidence by
grouped sums; every level's posterior is drawn towards that of the level above, the more so the fewer documents it
has, and hosts are drawn towards the whole corpus.  How strongly is read from the spread between sites.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.quality_rules import measure
from airlens.llm.tables import corpus, settle

LABELLED_ROWS = 20_000
RIDGE = 1.0
EDGE = 1e-4

# What the classifier sees, from the measurements of the quality rules; each stays within a few units.
EVIDENCE = {
    "size": "ln(1 + n_words) / 5",
    "word_length": "least(word_chars / greatest(n_words, 1), 20) / 5",
    "symbols": "least(n_symbols / greatest(n_words, 1), 3)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "short": "if(n_words < 20, 1, 0)",
}


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Weights of a logistic classifier, the constant first, from at most `rows` labels (id_col, quality).

    Labels are drawn by a hash of the id.  Without labels of both kinds the weights say nothing (all 0).
    """
    drawn = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("id"), "quality").orderBy(F.xxhash64(id_col), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    seen = measure(texts.select(F.struct("id", "quality").alias("row"), "text"), "row")
    table = seen.selectExpr("CAST(row.quality AS DOUBLE) AS quality", *[f"CAST({e} AS DOUBLE) AS {name}" for name, e in EVIDENCE.items()]).toPandas().to_numpy(float)
    y, x = table[:, 0], np.column_stack([np.ones(len(table)), table[:, 1:]])
    w = np.zeros(x.shape[1])
    if len(set(y)) < 2:
        return w.tolist()
    for _ in range(25):  # Newton steps on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(w)), x.T @ (y - p) - RIDGE * w)
    return w.tolist()


def _logit(p: Column) -> Column:
    inside = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), p))
    return F.ln(inside / (1 - inside))


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents the prior is worth: small when sites differ much from it, by the method of moments."""
    n, spread, noise = groups.agg(
        F.sum("n"), F.sum(F.col("n") * (F.col("total") / F.col("n") - F.col(prior)) ** 2), F.sum(F.col(prior) * (1 - F.col(prior))),
    ).first()
    if not n:
        return 1.0
    between = max((spread - noise) / n, 1e-4)
    return float(min(max(noise / max(groups.count(), 1) / between, 1.0), 1e4))


def score(docs: DataFrame, weights: list[float], host_col: str, path_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, document_score (the text alone), site_score (posterior of its path without it) and quality (both).

    Rows without host or path form sites of their own.  A null text is judged as an empty one.  Repeated rows count
    as often as they come.  Other columns are not read.
    """
    row = F.struct(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"))
    seen = measure(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row")
    total = F.lit(weights[0])
    for w, e in zip(weights[1:], EVIDENCE.values(), strict=True):
        total = total + F.lit(w) * F.expr(e)
    key = [F.struct(F.coalesce(F.col(c).cast("string"), F.lit("")).alias("v"), F.col(c).isNull().alias("none")).alias(n) for c, n in (("row.host", "host"), ("row.path", "path"))]
    judged = settle(seen.select("row.id", *key, (1 / (1 + F.exp(-total))).alias("p")))

    paths = settle(judged.groupBy("host", "path").agg(F.sum("p").alias("total"), F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = settle(hosts.withColumn("prior", F.lit(float(whole))))
    k = _strength(hosts, "prior")
    hosts = hosts.select("host", ((F.col("total") + k * F.col("prior")) / (F.col("n") + k)).alias("host_score"))
    paths = settle(paths.join(hosts, "host"))
    k = _strength(paths, "host_score")
    site = (F.col("total") - F.col("p") + k * F.col("host_score")) / (F.col("n") - 1 + k)
    joined = judged.join(paths, ["host", "path"]).withColumn("site_score", site)
    both = _logit(F.col("p")) + _logit(F.col("site_score")) - _logit(F.lit(float(whole)))
    return joined.select(F.col("id").alias(id_col), F.col("p").alias("document_score"), "site_score", (1 / (1 + F.exp(-both))).alias("quality"))


def quality_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, pooled over its source and the language section there."""
    docs = corpus(spark, root)
    scored = score(docs, fit(docs, corpus(spark, root, "labels")), "source", "lang")
    return scored.withColumn("kept", F.col("quality") >= 0.5)
