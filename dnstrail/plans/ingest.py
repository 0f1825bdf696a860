"""The lookup job: from a target list to appended log and answer rows.

One run, in write order::

    targets -> normalise, distinct -> open run (start row, its names)
            -> register unseen names (domains append) -> attach domain ids
            -> x record types -> resolve with retry
            -> WRITE the staged lookups, read them back
                 |-> dns_records (one row per answer, answer order kept)
                 '-> resolution_log (one row per pair)
            -> close run (finish row)

Staging is written before any fact is derived, so every pair is asked at most
twice and the log and the answers come from the same responses. If anything
fails the run stays open (``finished_at`` NULL) and the rows already written
stay; the next load completes them (:mod:`dnstrail.plans.loads`). One writer
at a time per store is assumed, as the run ids are max + 1.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.operators.ids import assign_ids
from dnstrail.operators.lookups import stage_lookups, staged_outcomes, staged_problem
from dnstrail.operators.planning import due_lookups
from dnstrail.operators.targets import normalize_targets, plan_lookups
from dnstrail.plans.loads import finish_stopped_loads, load_facts, staged_rows
from dnstrail.schemas import DEFAULT_RECORD_TYPES, DOMAINS
from dnstrail.session import cut_lineage
from dnstrail.sources.store import Store


def new_domain_rows(names: DataFrame, domains: DataFrame, first_id: int) -> DataFrame:
    """Rows for names not yet registered: ids from ``first_id`` on, in name order.

    Strings compare by code point, so ids increase with the name in code-point
    order. ``created_at`` is the job's time.
    """
    unseen = names.select("name").join(domains.select("name"), "name", "left_anti")
    return assign_ids(unseen, ["name"], first_id).select(
        "id", "name", F.current_timestamp().alias("created_at")
    )


def register_domains(store: Store, names: DataFrame) -> DataFrame:
    """Append unseen normalised names to ``domains`` and return the whole table.

    Known names keep their id and ``created_at``. The new rows are
    checkpointed before the append, so the anti join against the table is
    not re-evaluated after the table has grown. A second call with the same
    names appends nothing.
    """
    fresh = new_domain_rows(names, store.table("domains"), store.free_id("domains"))
    store.append("domains", fresh.select(*DOMAINS.fieldNames()))
    return store.table("domains")


def _run_outcome(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        "run_id",
        "name",
        "record_type",
        "status",
        F.when(F.col("status") == "ok", F.size("records")).otherwise(0).cast("bigint").alias("answers"),
    )


def _look_up_and_load(store: Store, run_id: int, plan: DataFrame, resolver, new_run: bool = True) -> DataFrame:
    staged = stage_lookups(plan, resolver).withColumn("run_id", F.lit(run_id).cast("bigint"))
    load = load_facts(store, staged.withColumn("reason", F.lit(None).cast("string")), new_runs=new_run)
    store.close_runs([run_id])
    return _run_outcome(staged_rows(store, load.number))


def _open_run(store: Store, names: DataFrame) -> int:
    """Open a run and save the names it sets out to look up."""
    run_id = store.open_run()
    store.append("run_targets", names.select(F.lit(run_id).cast("bigint").alias("run_id"), "name"))
    return run_id


def ingest_run(
    store: Store,
    targets: DataFrame,
    resolver,
    record_types: Iterable[str] = DEFAULT_RECORD_TYPES,
) -> DataFrame:
    """Run the lookup job once over ``targets`` and return one row per looked-up pair.

    Columns: run_id, name, record_type, status, answers (answer rows written,
    0 unless ``ok``). The run id is the largest run id plus one.
    """
    names = normalize_targets(targets)
    run_id = _open_run(store, names)
    domains = register_domains(store, names)
    with_ids = names.join(domains.select(F.col("id").alias("domain_id"), "name"), "name")
    plan = plan_lookups(with_ids, record_types)
    return _look_up_and_load(store, run_id, plan, resolver)


def incremental_ingest(
    store: Store,
    targets: DataFrame,
    resolver,
    as_of,
    record_types: Iterable[str] = DEFAULT_RECORD_TYPES,
) -> DataFrame:
    """A delta run: like :func:`ingest_run`, but only due pairs are looked up and written.

    Due pairs are those :func:`due_lookups` returns at ``as_of``, with the
    reason kept in the result.
    """
    names = normalize_targets(targets)
    full = plan_lookups(names, record_types)
    # Fix the due set before this run writes anything: re-evaluated afterwards
    # it would no longer list the pairs this run looked up.
    due = cut_lineage(
        due_lookups(full, store.table("domains"), store.table("resolution_log"), store.table("dns_records"), as_of)
    )
    run_id = _open_run(store, names)
    domains = register_domains(store, names)
    ids = domains.select(F.col("id").alias("domain_id"), "name")
    plan = full.join(due, ["name", "record_type"], "left_semi").join(ids, "name")
    out = _look_up_and_load(store, run_id, plan, resolver)
    return out.join(due, ["name", "record_type"])


def latest_open_run(store: Store) -> int:
    """The newest run that has log rows and was never closed."""
    logged = store.table("resolution_log").select(F.col("run_id").alias("id")).distinct()
    open_runs = store.runs().filter(F.col("finished_at").isNull()).join(logged, "id", "left_semi")
    top = open_runs.agg(F.max("id")).first()[0]
    if top is None:
        raise ValueError("no unfinished run with logged lookups")
    return int(top)


def run_domains(store: Store, run_id: int) -> DataFrame:
    """The registered domains a run was meant to cover.

    These are the names saved when the run opened. For a run without saved names they are the domains that the last
    finished run before it looked up, and those it logged itself.
    """
    domains = store.table("domains").select(F.col("id").alias("domain_id"), "name")
    saved = store.table("run_targets").filter(F.col("run_id") == run_id)
    if saved.limit(1).count():
        return domains.join(saved, "name", "left_semi")
    earlier = store.runs().filter((F.col("id") < run_id) & F.col("finished_at").isNotNull())
    before = earlier.agg(F.max("id")).first()[0]
    wanted = F.col("run_id").isin([r for r in (run_id, before) if r is not None])
    return domains.join(store.table("resolution_log").filter(wanted), "domain_id", "left_semi")


def resume_partial_run(
    store: Store, run_id: int, resolver, record_types: Iterable[str] = DEFAULT_RECORD_TYPES
) -> DataFrame:
    """Finish an unfinished run: look up only the pairs it never logged, then close it.

    The run's own rows stay as they are. If a resume stops half-way, the next one first completes what had been
    staged, and looks up only what is still missing. Returns the pairs looked up by this call.
    """
    if store.runs().filter((F.col("id") == run_id) & F.col("finished_at").isNotNull()).limit(1).count():
        raise ValueError(f"run {run_id} is already finished")
    finish_stopped_loads(store)
    logged = store.table("resolution_log").filter(F.col("run_id") == run_id).select("domain_id", "record_type")
    plan = plan_lookups(run_domains(store, run_id), record_types).join(
        logged, ["domain_id", "record_type"], "left_anti"
    )
    return _look_up_and_load(store, run_id, plan, resolver, new_run=False)


def load_staged_run(store: Store, attempts: DataFrame) -> DataFrame:
    """Load staged lookups of interrupted runs: validate, deduplicate, quarantine, append, close.

    Exact copies count once. Invalid rows (unknown or NULL status, ``ok`` without answers, answers without ``ok``) go
    to ``quarantine/attempts`` with a reason. A run may come in several parts: each adds the lookups that the run has
    not logged yet, so loading a staging again, or after a stop half-way, leaves the same rows. Runs are closed after
    all writes. Returns one row per valid staged lookup with its status and answer count.
    """
    load = load_facts(store, attempts.dropDuplicates().withColumn("reason", staged_problem()))
    store.close_runs(load.runs)
    return staged_outcomes(staged_rows(store, load.number).filter("reason IS NULL"))
