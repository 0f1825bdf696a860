"""Stop-resolving alerts raised as log rows stream in.

The stream keeps one flag per (domain, run): whether any lookup was ``ok``. Alerts
are derived from the current flags when they are read, so a late ``ok`` that
disproves an alert removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dnstrail.operators.history import domain_run_ok, stopped_from_flags
from dnstrail.streaming import monitors
from dnstrail.streaming.sinks import run_to_end

FLAGS = T.StructType(
    [
        T.StructField("domain_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def start(log_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start following a log stream; its flags go to a changelog at ``sink``."""
    return monitors.start(domain_run_ok(log_stream), sink, checkpoint, available_now)


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts standing now: domains with an ``ok`` run followed by a run without one."""
    return stopped_from_flags(monitors.current(spark, sink, FLAGS, ["domain_id", "run_id"]))


def run_alerts(log_stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    run_to_end(start(log_stream, sink, checkpoint))
    return current_alerts(log_stream.sparkSession, sink)
