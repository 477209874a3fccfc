"""Turns a folder of raw documents into token ids ready for training.

Each stage reads what the stage before it kept, as Parquet, and all but the last return rows
with the columns of ``documents``. ``run`` applies them one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm import bpe, host_rules, mixing, simhash, toxicity
from depthbook.llm.labelled import fold
from depthbook.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that mostly does."""
    return host_rules.good_documents(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxic passage, by a network trained on the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    net = toxicity.fit(docs, labels, fold("doc_id", 4) != 2)
    return docs.where(toxicity.toxicity("text", net) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id; null ids come last."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix lengths, languages and sources to their target weights; a document that is read
    in several epochs has a row for each."""
    return mixing.mixed(docs, mixing.document_levels(), mixing.LANGUAGE_WEIGHTS).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", bpe.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; each result is written below the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
