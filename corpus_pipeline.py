"""Preparing a training corpus from the documents table, stage by stage.

Each stage takes all documents that the one before it kept.  Toxic ones go,
one document of each group of near duplicates stays, passages that earlier
documents have are cut out, documents are repeated until each language has its
share, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, mixing, repeats, similar, toxicity
from logweave.llm.words import stored
from logweave.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labels table does not find toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each class of similar ones."""
    return similar.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return repeats.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages reach their shares of all tokens.

    The rates let the most abundant language keep its documents, so rows are
    repeated rather than lost.
    """
    labelled = mixing.labelled_languages(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return mixing.repeat_by_rate(docs, mixing.mix_documents(docs, labelled, mixing.LANGUAGE_SHARES))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("language balance", balance_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
