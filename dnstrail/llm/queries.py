"""Ready-made jobs: each applies one operator, with production parameters, to the whole of its table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dnstrail.llm import (byte_pairs, fill_middle, line_dedup, minhash, mixing, quality, repeats, secret_scan, sharding,
                          simhash, toxicity, vector_search, whitening)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return sharding.shard_documents(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages of 200 bytes or more that occur more than once."""
    return repeats.repeat_report(_documents(spark, folder))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, from a model trained on the labelled ones."""
    docs = _documents(spark, folder)
    return toxicity.score_toxicity(docs, toxicity.train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_pairs.token_report(_documents(spark, folder), rank_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals and the verdict of a classifier trained on the labelled documents."""
    docs = _documents(spark, folder)
    return quality.judge_quality(docs, quality.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    return line_dedup.line_report(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.scan_secrets(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    return mixing.mixing_plan(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal axes, each scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut in three for fill-in-the-middle training, and proof that the text can be restored."""
    return fill_middle.fill_report(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share at least 80 % of their word pairs, for every document."""
    return minhash.near_duplicates(_documents(spark, folder))
