"""Alerts for open runs that fall silent: no lookup for half an hour means that the job has crashed or hangs.

The stream keeps, per run and half hour, the first and the last lookup and their number. Lookups in one half hour are never
further apart than the alarm allows, so these few rows show every silence exactly, and late rows simply correct them.

Silence is the absence of rows, so no row can raise the alert. :func:`raise_alerts` compares the kept rows with the clock:
call it every minute or so. What it has raised is stored, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnstrail.sources.store import Store
from dnstrail.streaming import monitors
from dnstrail.streaming.sinks import run_to_end

PATIENCE = "30 minutes"
_KEY = ["run_id", "half_hour"]
_SIGNS = "run_id bigint, half_hour timestamp, first timestamp, last timestamp, lookups bigint"
_ALERTS = "run_id bigint, silent_since timestamp, lookups bigint"


def signs_of_life(log_stream: DataFrame) -> DataFrame:
    """First and last lookup and their number per run and half hour."""
    half_hour = F.window("resolved_at", PATIENCE)["start"].alias("half_hour")
    return log_stream.groupBy("run_id", half_hour).agg(
        F.min("resolved_at").alias("first"), F.max("resolved_at").alias("last"), F.count("*").alias("lookups"))


def start(log_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start following a log stream; its signs of life go to a changelog at ``sink``."""
    return monitors.start(signs_of_life(log_stream), sink, checkpoint, available_now)


def silent_runs(spark: SparkSession, sink: str, runs: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Runs that are or were silent while open: run_id, silent_since and the lookups until then.

    A run's start is its first sign of life. Lookups after its end, or of unknown runs, do not count.
    """
    clock = F.current_timestamp() if now is None else F.lit(now)
    patience = F.expr(f"INTERVAL {PATIENCE}")
    signs = monitors.current(spark, sink, spark.createDataFrame([], _SIGNS).schema, _KEY)
    opened = runs.select(F.col("id").alias("run_id"), "started_at", F.least("finished_at", clock).alias("ended"))
    alive = signs.join(opened, "run_id").filter("last >= started_at AND first <= ended").select(
        "run_id", "ended", F.greatest("first", "started_at").alias("first"), "last", "lookups")
    begun = opened.select("run_id", "ended", F.col("started_at").alias("first"), F.col("started_at").alias("last"),
                          F.lit(0).cast("bigint").alias("lookups"))
    order = Window.partitionBy("run_id").orderBy("last", "first", "lookups")
    following = F.coalesce(F.lead("first").over(order), F.col("ended"))
    gaps = alive.unionByName(begun).select(
        "run_id", "last", following.alias("following"), "ended", F.sum("lookups").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("lookups"))
    return gaps.filter((F.col("following") > F.col("last") + patience) & (F.col("ended") > F.col("last") + patience)).groupBy("run_id").agg(
        F.min(F.struct(F.col("last").alias("silent_since"), "lookups")).alias("s")).select("run_id", "s.*")


def raise_alerts(store: Store, sink: str, now: dt.datetime | None = None) -> DataFrame:
    """Alerts that are new since the last call, for the runs of ``store``; they are kept in its ``silence_alerts``."""
    raised = store.read("silence_alerts", store.spark.createDataFrame([], _ALERTS).schema)
    new = silent_runs(store.spark, sink, store.runs(), now).join(raised.select("run_id", "silent_since"), ["run_id", "silent_since"], "left_anti")
    rows = store.spark.createDataFrame(new.collect(), _ALERTS)  # one row per silent run at most
    if not rows.isEmpty():
        store.append("silence_alerts", rows.coalesce(1))
    return rows


def run_silence_monitor(log_stream: DataFrame, runs: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Drain the log stream and return the runs that fell silent."""
    run_to_end(start(log_stream, sink, checkpoint))
    return silent_runs(log_stream.sparkSession, sink, runs)
