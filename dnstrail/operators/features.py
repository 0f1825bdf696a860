"""What was known of each domain after each run, as a feature table for models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def domain_run_features(log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (domain, run) in the log; only the label ``stops_next`` looks at later runs.

    * types, ok_types, failed_types: record types looked up, with an ``ok``, and with neither ``ok`` nor ``noanswer``
    * answers, new_answers: distinct (type, value) pairs, and those the domain had in no earlier run
    * min_ttl: smallest TTL of the answers
    * runs_since_ok: the domain's runs since its latest one with an ``ok``; NULL before the first
    * ns_domains: how many domains share its most shared nameserver in the run
    * stops_next: whether a run with an ``ok`` is followed by one without; NULL if there is no ``ok`` or no next run
    """
    per_type = log.groupBy("domain_id", "run_id", "record_type").agg(
        F.coalesce(F.bool_or(F.col("status") == "ok"), F.lit(False)).alias("ok"),
        F.coalesce(F.bool_or(F.col("status").isin("ok", "noanswer")), F.lit(False)).alias("fine"),
    )
    typed = F.col("record_type").isNotNull()
    per_run = per_type.groupBy("domain_id", "run_id").agg(
        F.count("record_type").alias("types"),
        F.count_if(F.col("ok") & typed).alias("ok_types"),
        F.count_if(~F.col("fine") & typed).alias("failed_types"),
        F.bool_or("ok").alias("ok"),
    )
    history = Window.partitionBy("domain_id").orderBy("run_id")
    place = F.row_number().over(history)
    next_ok = F.lead("ok").over(history)
    runs = (
        per_run.withColumn("place", place)
        .withColumn("runs_since_ok", (F.col("place") - F.max(F.when(F.col("ok"), F.col("place"))).over(history)).cast("bigint"))
        .withColumn("stops_next", F.when(F.col("ok"), ~next_ok))
    )

    answers = records.groupBy("domain_id", "run_id", "record_type", "value").agg(F.min("ttl").alias("ttl"))
    first_run = F.min("run_id").over(Window.partitionBy("domain_id", "record_type", "value"))
    shared = answers.filter(F.col("record_type") == "NS").groupBy("run_id", "value").agg(F.count("*").alias("ns_domains"))
    per_answer = answers.withColumn("new", F.col("run_id") == first_run).join(
        shared.withColumn("record_type", F.lit("NS")), ["run_id", "record_type", "value"], "left"
    )
    known = per_answer.groupBy("domain_id", "run_id").agg(
        F.count("*").alias("answers"),
        F.count_if("new").alias("new_answers"),
        F.min("ttl").alias("min_ttl"),
        F.max("ns_domains").alias("ns_domains"),
    )
    none = F.lit(0).cast("bigint")
    return runs.join(known, ["domain_id", "run_id"], "left").select(
        "domain_id", "run_id", "types", "ok_types", "failed_types",
        F.coalesce("answers", none).alias("answers"), F.coalesce("new_answers", none).alias("new_answers"),
        "min_ttl", "runs_since_ok", F.coalesce("ns_domains", none).alias("ns_domains"), "stops_next",
    )
