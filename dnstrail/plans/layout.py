"""Jobs that write derived tables: run-partitioned facts, silver layers, quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail import schemas
from dnstrail.operators.history import dedupe_records
from dnstrail.operators.infra import parse_records
from dnstrail.operators.targets import classify_targets
from dnstrail.sources.store import Store, read_table
from pyspark.sql import types as T

PARSED_RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("mx_priority", T.IntegerType()),
        T.StructField("mx_host", T.StringType()),
        T.StructField("txt_content", T.StringType()),
    ]
)

QUARANTINED_TARGETS = T.StructType(
    [
        T.StructField("raw", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def partition_store_by_run(target: Store, log: DataFrame, records: DataFrame) -> DataFrame:
    """Rewrite both fact tables into ``target`` partitioned by ``run_id`` and read them back.

    Returns ``(table_name, id, run_id)`` for every row read back from the new
    layout, so it can be checked against the source row for row. A report on
    one run then reads only that run's folder. Rows are rebalanced by run: a
    large run is written by several tasks, a small one into a single file.
    """
    for name, df in (("resolution_log", log), ("dns_records", records)):
        df.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(target.path(name))
    back_log = target.table("resolution_log").select(F.lit("resolution_log").alias("table_name"), "id", "run_id")
    back_rec = target.table("dns_records").select(F.lit("dns_records").alias("table_name"), "id", "run_id")
    return back_log.unionByName(back_rec)


def rewrite_run(target: Store, name: str, rows: DataFrame, run_id: int) -> None:
    """Replace one run's partition of a fact table, leaving every other run's files alone."""
    target.replace_run(name, rows.filter(F.col("run_id") == run_id), run_id)


def write_parsed_records(target: Store, records: DataFrame) -> DataFrame:
    """Write the parsed silver table beside ``dns_records`` and return it as read back."""
    path = target.path("dns_records_parsed")
    parse_records(records).write.mode("overwrite").parquet(path)
    return read_table(target.spark, path, PARSED_RECORDS)


def write_deduped_records(target: Store, records: DataFrame) -> DataFrame:
    """Write a clean copy of the answer history without repeated lookups, by run.

    The source stays append-only; the copy is a separate table.
    """
    path = target.path("dns_records_clean")
    dedupe_records(records).hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(path)
    return read_table(target.spark, path, schemas.DNS_RECORDS)


def quarantine_targets(target: Store, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw target lines: invalid ones are written to ``quarantine/targets``.

    Returns (valid lines as a ``domain`` column, the quarantined lines read back).
    """
    classified = classify_targets(targets)
    path = target.path("quarantine/targets")
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
    valid = classified.filter(F.col("reason").isNull()).select(F.col("raw").alias("domain"))
    return valid, read_table(target.spark, path, QUARANTINED_TARGETS)


def write_features(target: Store, features: DataFrame) -> DataFrame:
    """Write the feature table of domains and runs, by run, and return it as read back."""
    path = target.path("domain_run_features")
    features.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(path)
    return target.spark.read.schema(features.schema).parquet(path).select(*features.columns)
