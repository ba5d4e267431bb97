"""Prepares a text corpus for training: each stage works on what the one before it kept.

Toxic documents go, then near copies, then repeated passages; the sources are
mixed to their target weights, and the mix is turned into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import byte_bpe, jaccard_join, mixing, repeats, toxicity
from vitrine.llm.storage import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; it learns from all labels."""
    labelled, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(labelled, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return jaccard_join.first_of_groups(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, long ones likelier; a repeated document is a repeated row."""
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs), preference=mixing.by_length())
    return mixing.mixed(docs, plan, mixing.by_length())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row, as little-endian 32-bit integers, and their number."""
    encoded = byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return encoded.selectExpr("doc_id", "cast(octet_length(ids) div 4 as long) as n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
