"""The answer history as validity intervals: from which run until which run a value was an answer.

Most answers stay the same from run to run. Instead of a daily copy, the history keeps two appended tables: values that
appeared (``answer_starts``) and values that went (``answer_ends``), each partitioned by the run that showed it. A new
run is compared with the intervals that are still open; it writes only what changed, and no earlier fact is read again.

A lookup that timed out or failed says nothing about the answers, so it neither starts nor ends an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.operators.history import LOOKUP, PAIR, conclusive_lookups
from dnstrail.sources.store import Store, read_table

_VALUE = [*PAIR, "value"]
_STARTS = "domain_id bigint, record_type string, value string, run_id bigint"
_ENDS = "domain_id bigint, record_type string, value string, from_run bigint, run_id bigint"


def answer_intervals(log: DataFrame, records: DataFrame) -> DataFrame:
    """Intervals of a whole history at once: domain_id, record_type, value, from_run and until_run.

    One row per value and unbroken stretch of conclusive lookups that returned it. ``until_run`` is the first conclusive
    lookup after the stretch, NULL if there is none.
    """
    history = Window.partitionBy(*PAIR).orderBy("run_id")
    lookups = conclusive_lookups(log).withColumns(
        {"place": F.row_number().over(history), "next_run": F.lead("run_id").over(history)})
    seen = records.select(*LOOKUP, "value").distinct().join(lookups, LOOKUP)
    stretch = F.col("place") - F.row_number().over(Window.partitionBy(*_VALUE).orderBy("run_id"))
    return seen.withColumn("stretch", stretch).groupBy(*_VALUE, "stretch").agg(
        F.min("run_id").alias("from_run"), F.max_by("next_run", "run_id").alias("until_run")).drop("stretch")


def _read(store: Store, name: str, columns: str) -> DataFrame:
    schema = store.spark.createDataFrame([], columns).schema
    rows = read_table(store.spark, store.path(name), schema)
    return store.spark.createDataFrame([], schema) if rows is None else rows


def _write(store: Store, name: str, rows: DataFrame) -> None:
    rows.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(store.path(name))


def build(store: Store) -> None:
    """Write the interval tables anew from all facts in the store."""
    every = answer_intervals(store.table("resolution_log"), store.table("dns_records"))
    _write(store, "answer_starts", every.select(*_VALUE, F.col("from_run").alias("run_id")))
    _write(store, "answer_ends", every.filter("until_run IS NOT NULL").select(*_VALUE, "from_run", F.col("until_run").alias("run_id")))


def read(store: Store, before: int | None = None) -> DataFrame:
    """The intervals, or those that were known before the run ``before``."""
    starts, ends = _read(store, "answer_starts", _STARTS), _read(store, "answer_ends", _ENDS)
    if before is not None:
        starts, ends = starts.filter(F.col("run_id") < before), ends.filter(F.col("run_id") < before)
    return starts.withColumnRenamed("run_id", "from_run").join(
        ends.withColumnRenamed("run_id", "until_run"), [*_VALUE, "from_run"], "left")


def as_of(store: Store, run_id: int) -> DataFrame:
    """The answers that were current after a run: domain_id, record_type and value."""
    return read(store, before=run_id + 1).filter("until_run IS NULL").select(*_VALUE)


def add_run(store: Store, run_id: int) -> None:
    """Add the newest run to the interval tables, or replace it if it is there already.

    Reads the facts of this run only. Runs are added in order: a ValueError says that later ones are there. After late
    rows for an older run, ``build`` writes the tables anew.
    """
    later = F.col("run_id") > run_id
    if not (_read(store, "answer_starts", _STARTS).filter(later).isEmpty() and _read(store, "answer_ends", _ENDS).filter(later).isEmpty()):
        raise ValueError(f"the history already has runs after {run_id}")
    this = F.col("run_id") == run_id
    asked = conclusive_lookups(store.table("resolution_log").filter(this)).select(*PAIR)
    found = store.table("dns_records").filter(this).select(*_VALUE).distinct().join(asked, PAIR, "left_semi")
    open_before = read(store, before=run_id).filter("until_run IS NULL").drop("until_run")
    new = found.join(open_before, _VALUE, "left_anti")
    gone = open_before.join(asked, PAIR, "left_semi").join(found, _VALUE, "left_anti")
    for name, rows in (("answer_starts", new), ("answer_ends", gone)):
        # the run's own folder is written even without rows, so nothing of an earlier try stays
        rows.write.mode("overwrite").parquet(store.path(f"{name}/run_id={int(run_id)}"))
