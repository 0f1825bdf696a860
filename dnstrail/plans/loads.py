"""Facts written from staged lookups, each lookup once, whatever stops in between.

A load first writes its lookups to ``staged/load=N``. Only then is it entered in
``loads``, with the ids its rows will start from. Answers are appended next, the
log after them, and at last the load is entered as finished. So a logged lookup
always has its answers.

A load that was stopped is finished by the next one, from the same staged rows and
with the same ids; rows that had already arrived are recognised by their id and
not appended again. Pairs that a run has already logged are left out, so a
staging may be loaded twice, or overlap with earlier ones.

Ids continue from the last finished load. Only the first load of a store reads the id
columns, so once a store has loads, whoever appends facts by other means has to call
:func:`enter_rows` afterwards.
``loads`` has two small rows per load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail.operators.ids import assign_ids, next_id
from dnstrail.schemas import ATTEMPTS
from dnstrail.sources.store import Store

PAIR = ["run_id", "domain_id", "record_type"]

LOADS = T.StructType(
    [
        T.StructField("load", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("runs", T.ArrayType(T.LongType())),
        T.StructField("next_log_id", T.LongType()),
        T.StructField("next_record_id", T.LongType()),
        T.StructField("finished", T.BooleanType()),
    ]
)

STAGED_LOAD = T.StructType(
    ATTEMPTS.fields + [T.StructField("reason", T.StringType()), T.StructField("load", T.LongType())]
)


@dataclass
class Load:
    """One entered load: its number, its runs and the first ids of its rows."""

    number: int
    runs: list[int]
    log_id: int
    record_id: int
    batch: str | None = None


def _enter(store: Store, load: Load, finished: bool) -> None:
    row = (load.number, load.batch, load.runs, load.log_id, load.record_id, finished)
    store.append("loads", store.spark.createDataFrame([row], LOADS).coalesce(1))


def next_fact_ids(store: Store) -> tuple[int, int]:
    """The next free ids of the log and of the answers: behind the last load and all that merges have reserved.

    Before the first load, they are above all stored ids.
    """
    last = store.read("loads", LOADS).agg(F.max("next_log_id"), F.max("next_record_id")).first()
    if last[0] is None:
        return store.free_id("resolution_log"), store.free_id("dns_records")
    return max(last[0], store.reserved_until("resolution_log")), max(last[1], store.reserved_until("dns_records"))


def enter_rows(store: Store) -> None:
    """Let later loads start above all stored rows, after facts were appended by other means."""
    number = store.read("loads", LOADS).agg(F.max("load")).first()[0] or 0
    ids = next_id(store.table("resolution_log")), next_id(store.table("dns_records"))
    _enter(store, Load(number + 1, [], *ids), finished=True)


def staged_rows(store: Store, number: int) -> DataFrame:
    """The lookups staged for a load, with a ``reason`` where one cannot be loaded."""
    return store.read("staged", STAGED_LOAD).filter(F.col("load") == number).drop("load")


def log_rows(attempts: DataFrame, first_id: int) -> DataFrame:
    """One log row per staged lookup, numbered in the order run, name, type."""
    return assign_ids(attempts.drop("records"), ["run_id", "name", "type_pos", "domain_id"], first_id).select(
        "id", "run_id", "domain_id", "record_type", "status", "resolved_at"
    )


def record_rows(attempts: DataFrame, first_id: int) -> DataFrame:
    """One row per answer of each ``ok`` lookup, numbered like the log and in answer order."""
    answers = attempts.filter(F.col("status") == "ok").select(
        "run_id", "domain_id", "name", "record_type", "type_pos", "resolved_at",
        F.posexplode("records").alias("answer_pos", "answer"),
    )
    return assign_ids(answers, ["run_id", "name", "type_pos", "domain_id", "answer_pos"], first_id).select(
        "id", "run_id", "domain_id", "record_type", "answer.value", "answer.ttl", F.col("resolved_at").alias("collected_at")
    )


def _append(store: Store, name: str, rows: DataFrame, load: Load, first_id: int, again: bool) -> int:
    """Append a load's rows, without those a stopped try has left, and return the next free id."""
    own = F.col("run_id").isin(load.runs) & (F.col("id") >= first_id)
    if again:
        rows = rows.join(store.table(name).filter(own).select("id"), "id", "left_anti")
    store.append(name, rows)
    return max(first_id, next_id(store.table(name).filter(own)))


def _not_logged(store: Store, staged: DataFrame, load: Load) -> DataFrame:
    """Staged lookups whose pair the run had not logged before this load."""
    logged = store.table("resolution_log").filter(F.col("run_id").isin(load.runs) & (F.col("id") < load.log_id))
    known = logged.select(*[F.col(c).alias(f"_{c}") for c in PAIR])
    return staged.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR], "left_anti")


def _finish(store: Store, load: Load, again: bool, new_runs: bool = False) -> None:
    staged = staged_rows(store, load.number)
    invalid = staged.filter(F.col("reason").isNotNull())
    invalid.write.mode("overwrite").parquet(store.path(f"quarantine/attempts/load={load.number}"))
    fresh = staged.filter(F.col("reason").isNull())
    if load.batch is None and not new_runs:
        fresh = _not_logged(store, fresh, load)
    next_record = _append(store, "dns_records", record_rows(fresh, load.record_id), load, load.record_id, again)
    next_log = _append(store, "resolution_log", log_rows(fresh, load.log_id), load, load.log_id, again)
    _enter(store, Load(load.number, load.runs, next_log, next_record, load.batch), finished=True)


def finish_stopped_loads(store: Store) -> None:
    """Complete loads that were entered but not finished."""
    rows = store.read("loads", LOADS).collect()
    done = {r["load"] for r in rows if r["finished"]}
    for r in sorted((r for r in rows if r["load"] not in done), key=lambda r: r["load"]):
        _finish(store, Load(r["load"], r["runs"], r["next_log_id"], r["next_record_id"], r["batch"]), again=True)


def load_facts(store: Store, checked: DataFrame, batch: str | None = None, new_runs: bool = False) -> Load | None:
    """Stage and load lookups: the columns of ``attempts`` and ``reason``, NULL where a row is valid.

    Each lookup must be there once. Invalid rows go to ``quarantine/attempts``. A ``batch`` name marks input
    that shares no lookup with other loads but may be handed over again as a whole: if it has been entered before,
    nothing is loaded and None returned. ``new_runs`` says that no lookup of these runs has been logged before.
    """
    finish_stopped_loads(store)
    before = store.read("loads", LOADS).collect()
    if batch is not None and any(r["batch"] == batch for r in before):
        return None
    number = max((r["load"] for r in before), default=0) + 1
    checked.select(*ATTEMPTS.fieldNames(), "reason").write.mode("overwrite").parquet(store.path(f"staged/load={number}"))
    runs = [r["run_id"] for r in staged_rows(store, number).filter("reason IS NULL").select("run_id").distinct().collect()]
    log_id, record_id = next_fact_ids(store)
    load = Load(number, sorted(r for r in runs if r is not None), log_id, record_id, batch)
    _enter(store, load, finished=False)
    _finish(store, load, again=False, new_runs=new_runs)
    return load
