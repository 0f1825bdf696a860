"""Continuous ingestion of staged lookups, exactly once.

Staged rows arrive as a stream in any batching. Copies are dropped with
streaming deduplication on the lookup key, whose state survives restarts in
the checkpoint, so a copy is dropped however far apart the two arrive. An
invalid row does not stand in the way of a valid one for the same lookup.

Each micro-batch is one load (:mod:`dnstrail.plans.loads`) under its batch's name:
written once, then validated and appended from there. A replayed batch is
recognised, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.operators.lookups import staged_problem
from dnstrail.plans.loads import PAIR, load_facts
from dnstrail.sources.store import Store
from dnstrail.streaming.sinks import run_to_end


def start(attempts_stream: DataFrame, store: Store, sink: Store, checkpoint: str, available_now: bool = True):
    """Start loading a stream of staged rows into ``sink``, with ids above those of ``store``."""
    target = Store(store.spark, sink.root, base=store)
    checked = attempts_stream.withColumn("reason", staged_problem()).dropDuplicates([*PAIR, "reason"])
    writer = checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: load_facts(target, batch, f"{checkpoint}#{number}") and None
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded(sink: Store) -> DataFrame:
    """One row per loaded lookup with its status and the answer rows written for it."""
    counts = sink.table("dns_records").groupBy(*PAIR).agg(F.count("*").alias("answers"))
    return sink.table("resolution_log").join(counts, PAIR, "left").select(
        *PAIR, "status", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers")
    )


def run_loader(attempts_stream: DataFrame, store: Store, sink: Store, checkpoint: str) -> DataFrame:
    run_to_end(start(attempts_stream, store, sink, checkpoint))
    return loaded(sink)
