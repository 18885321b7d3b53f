"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its decisions take effect at once.  `run` writes every
stage as Parquet under the session's shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import packing, pii, quality_rules, similar_texts, toxicity
from airlens.llm.tables import corpus
from airlens.sources.tables import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, by a model of these documents and the corpus's labels."""
    model = toxicity.fit(docs, corpus(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return docs.where(toxicity.scorer(spark, model)("text") < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked texts: the one with the smallest id.

    Rows that repeat an id are the same document and stay together; rows without an id stay.
    """
    groups = similar_texts.similar_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets; n_chars follows the new text."""
    return pii.pseudonymize(docs, "surrogates").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one length, one row per piece of a document."""
    return packing.packed_sequences(spark, sf_dir, docs=docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("private values", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir; returns the packed pieces."""
    docs, home = corpus(spark, sf_dir), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{home}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
