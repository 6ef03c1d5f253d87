"""Cleaning of a document corpus in stages, each written before the next one reads it.

A stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
their columns; the last one returns the kept documents as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import byte_bpe, decontaminate, language, simhash, toxicity
from dockpulse.llm.common import table, written


def civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_civil(docs, table(spark, folder, "labels"))


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs, docs)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    tokens = byte_bpe.encode_documents(docs, byte_bpe.vocabulary_path(), keep=["lang", "source", "text"])
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("toxicity", civil),
    ("language", identified),
    ("near_duplicates", distinct),
    ("decontamination", unseen),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
