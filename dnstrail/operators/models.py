"""Learned views of the history: who will stop resolving, and which domains look alike.

Features are built with DataFrame aggregations and windows per (domain, run);
the models are Spark ML estimators, whose training is a distributed
aggregation over the partitions, so neither the features nor the training
data pass through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.functions.status import is_error
from dnstrail.schemas import DEFAULT_RECORD_TYPES

RUN_FEATURES = [
    "ok_share",
    "error_share",
    "timeout_share",
    "nxdomain",
    "answer_rows",
    "answered_types",
    "log_mean_ttl",
    "prev_error_share",
    "runs_so_far",
    "ok_streak",
]


def domain_run_features(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per (domain, run): outcome shares, answers, TTLs and recent history, plus ``ok``."""
    outcomes = log.groupBy("domain_id", "run_id").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_if(is_error("status")).alias("_err"),
        F.count_if(F.col("status") == "timeout").alias("_to"),
        F.max(F.when(F.col("status") == "nxdomain", 1).otherwise(0)).alias("nxdomain"),
    )
    answers = records.groupBy("domain_id", "run_id").agg(
        F.count("*").alias("answer_rows"),
        F.countDistinct("record_type").alias("answered_types"),
        F.avg("ttl").alias("_ttl"),
    )
    w = Window.partitionBy("domain_id").orderBy("run_id")
    feats = (
        outcomes.join(answers, ["domain_id", "run_id"], "left")
        .select(
            "domain_id",
            "run_id",
            (F.col("_ok") > 0).alias("ok"),
            (F.col("_ok") / F.col("_n")).alias("ok_share"),
            (F.col("_err") / F.col("_n")).alias("error_share"),
            (F.col("_to") / F.col("_n")).alias("timeout_share"),
            F.col("nxdomain").cast("double").alias("nxdomain"),
            F.coalesce("answer_rows", F.lit(0)).cast("double").alias("answer_rows"),
            F.coalesce("answered_types", F.lit(0)).cast("double").alias("answered_types"),
            F.log1p(F.coalesce("_ttl", F.lit(0.0))).alias("log_mean_ttl"),
        )
        .withColumn("prev_error_share", F.coalesce(F.lag("error_share").over(w), F.lit(0.0)))
        .withColumn("runs_so_far", F.row_number().over(w).cast("double"))
    )
    # Length of the unbroken run of ok runs ending here (gaps and islands on ok).
    grp = F.sum(F.when(F.col("ok"), 0).otherwise(1)).over(w)
    streak_w = Window.partitionBy("domain_id", "_grp").orderBy("run_id")
    return (
        feats.withColumn("_grp", grp)
        .withColumn("ok_streak", F.when(F.col("ok"), F.row_number().over(streak_w)).otherwise(0).cast("double"))
        .drop("_grp")
    )


def stop_examples(features: DataFrame) -> DataFrame:
    """Labelled examples: runs in which a domain was ok and that have a next logged run.

    ``label`` is 1 when the next logged run has no ok lookup.
    """
    w = Window.partitionBy("domain_id").orderBy("run_id")
    return (
        features.withColumn("_next_ok", F.lead("ok").over(w))
        .filter(F.col("ok") & F.col("_next_ok").isNotNull())
        .withColumn("label", F.when(F.col("_next_ok"), 0.0).otherwise(1.0))
        .drop("_next_ok")
    )


def _classifier() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=RUN_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_stop_model(examples: DataFrame):
    return _classifier().fit(examples)


def held_out_auc(examples: DataFrame, split_run: int) -> float:
    """Area under the ROC curve of a model trained on runs before ``split_run``, tested on the rest."""
    model = fit_stop_model(examples.filter(F.col("run_id") < split_run))
    scored = model.transform(examples.filter(F.col("run_id") >= split_run))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def stop_resolving_model(log: DataFrame, records: DataFrame, domains: DataFrame) -> DataFrame:
    """Score every active registered domain with the chance that its next run has no ok lookup.

    Trained on the whole history's labelled runs. Active domains are those
    with an ok lookup in their latest logged run, scored on that run's features.
    """
    features = domain_run_features(log, records)
    model = fit_stop_model(stop_examples(features))
    w = Window.partitionBy("domain_id").orderBy(F.desc("run_id"))
    latest = (
        features.withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") == 1) & F.col("ok"))
        .drop("_rn")
        .join(domains.select(F.col("id").alias("domain_id")), "domain_id", "left_semi")
    )
    return model.transform(latest).select(
        "domain_id",
        F.col("run_id").alias("scored_run"),
        vector_to_array("probability")[1].alias("stop_probability"),
    )


PROFILE_FEATURES = [f"share_{t.lower()}" for t in DEFAULT_RECORD_TYPES] + [
    "log_mean_ttl",
    "log_nameservers",
    "log_addresses",
    "error_share",
]


def domain_profiles(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per domain: its record-type mix, TTL level, provider spread and error share."""
    mix = records.groupBy("domain_id").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col("record_type") == t).alias(f"_n_{t.lower()}") for t in DEFAULT_RECORD_TYPES],
        F.avg("ttl").alias("_ttl"),
        F.countDistinct(F.when(F.col("record_type") == "NS", F.col("value"))).alias("_ns"),
        F.countDistinct(F.when(F.col("record_type").isin("A", "AAAA"), F.col("value"))).alias("_addr"),
    )
    errors = log.groupBy("domain_id").agg(
        (F.count_if(is_error("status")) / F.count("*")).alias("error_share")
    )
    return mix.join(errors, "domain_id", "left").select(
        "domain_id",
        *[(F.col(f"_n_{t.lower()}") / F.col("_rows")).alias(f"share_{t.lower()}") for t in DEFAULT_RECORD_TYPES],
        F.log1p(F.coalesce("_ttl", F.lit(0.0))).alias("log_mean_ttl"),
        F.log1p("_ns").alias("log_nameservers"),
        F.log1p("_addr").alias("log_addresses"),
        F.coalesce("error_share", F.lit(0.0)).alias("error_share"),
    )


def domain_similarity_clusters(log: DataFrame, records: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster domains with answers by their standardised DNS profile (k-means).

    Returns ``domain_id``, ``cluster`` and the profile columns, ready for
    downstream models.
    """
    profiles = domain_profiles(log, records)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(profiles)
    return model.transform(profiles).select("domain_id", "cluster", *PROFILE_FEATURES)
