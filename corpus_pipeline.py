"""From raw documents to tokens: drop toxic documents, shared lines and near duplicates, mix the sources, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnstrail.llm import byte_pairs, line_dedup, mixing, simhash, toxicity
from dnstrail.llm.queries import rank_file
from dnstrail.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected severity is low, by a model trained on the labelled ones among them."""
    model = toxicity.train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_civil(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in shards and at random places there."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its shard and its place there."""
    return byte_pairs.tokenize_documents(docs, rank_file(), keep=["_shard", "_place"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
