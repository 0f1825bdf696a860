"""Ready-to-run jobs: each takes a session and a store folder and returns a DataFrame.

These bind the operators to the tables of a store, read with their declared
schemas. Jobs that write (ingestion, layouts, quarantines, streams) write to a
new store layered over the given one, in a fresh folder below the session's
checkpoint root; the given folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnstrail import schemas
from dnstrail.operators import (backtest, clusters, communities, exposure, features, history, infra, lookalikes, models,
                                planning, quality, ranges, reports, runs, sketches, survival, targets)
from dnstrail.operators.lookups import flatten_answers as _flatten_answers
from dnstrail.operators.lookups import stage_lookups as _stage_lookups
from dnstrail.plans import ingest, intervals, layout, merge, repair, suite, summaries
from dnstrail.session import scratch_path
from dnstrail.sources.resolvers import ScriptedResolver
from dnstrail.sources.store import Store
from dnstrail.sources.streams import table_stream
from dnstrail.streaming import alerts, loader, monitors, silence

# Default parameters of the packaged jobs.
SNAPSHOT_RUN = 19
MAX_AVG_TTL = 300
AS_OF = planning.DEFAULT_AS_OF
MAX_FILES = 1000  # of one micro-batch of a loading stream


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)


def _t(spark: SparkSession, root: str, *names: str):
    store = _store(spark, root)
    tables = [store.table(n) for n in names]
    return tables[0] if len(tables) == 1 else tables


def _layer(spark: SparkSession, root: str, label: str) -> Store:
    """A new writable store over the read-only one at ``root``."""
    return Store(spark, scratch_path(spark, label), base=_store(spark, root))


# -- the six reports ---------------------------------------------------------------


def record_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.record_count_by_type(_t(spark, root, "dns_records"))


def records_per_domain(spark: SparkSession, root: str) -> DataFrame:
    return reports.records_per_domain(*_t(spark, root, "domains", "dns_records"))


def shared_nameservers(spark: SparkSession, root: str) -> DataFrame:
    return reports.shared_nameservers(*_t(spark, root, "domains", "dns_records"))


def nameserver_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.nameserver_members(*_t(spark, root, "domains", "dns_records"))


def ipv6_readiness(spark: SparkSession, root: str) -> DataFrame:
    return reports.ipv6_readiness(*_t(spark, root, "domains", "dns_records"))


def ttl_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return reports.ttl_by_domain(*_t(spark, root, "domains", "dns_records"))


def resolution_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.resolution_outcomes(*_t(spark, root, "domains", "resolution_log"))


def low_ttl_domains(spark: SparkSession, root: str, max_avg_ttl: float = MAX_AVG_TTL) -> DataFrame:
    return reports.low_ttl_domains(*_t(spark, root, "domains", "dns_records"), max_avg_ttl=max_avg_ttl)


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "reports")
    return suite.run_reports(_store(spark, root), out)


# -- history -----------------------------------------------------------------------


def last_seen(spark: SparkSession, root: str) -> DataFrame:
    return history.last_seen(_t(spark, root, "dns_records"))


def current_records(spark: SparkSession, root: str) -> DataFrame:
    return history.current_records(*_t(spark, root, "resolution_log", "dns_records"))


def record_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.record_changes(*_t(spark, root, "resolution_log", "dns_records"))


def stopped_resolving(spark: SparkSession, root: str) -> DataFrame:
    return history.stopped_resolving(_t(spark, root, "resolution_log"))


def nameserver_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.nameserver_changes(*_t(spark, root, "resolution_log", "dns_records"))


def record_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return history.record_lifetimes(_t(spark, root, "dns_records"))


def value_intervals(spark: SparkSession, root: str) -> DataFrame:
    return history.value_intervals(_t(spark, root, "dns_records"))


def flapping_lookups(spark: SparkSession, root: str) -> DataFrame:
    return history.flapping_lookups(_t(spark, root, "resolution_log"))


def new_domains_per_run(spark: SparkSession, root: str) -> DataFrame:
    return history.new_domains_per_run(_t(spark, root, "resolution_log"))


def domain_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return history.domain_lifecycle(*_t(spark, root, "domains", "resolution_log"))


def latest_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_status_matrix(*_t(spark, root, "domains", "resolution_log"))


def run_snapshot(spark: SparkSession, root: str, run_id: int = SNAPSHOT_RUN) -> DataFrame:
    return history.run_snapshot(_t(spark, root, "dns_records"), run_id)


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    return layout.write_deduped_records(_layer(spark, root, "dedupe"), _t(spark, root, "dns_records"))


# -- runs --------------------------------------------------------------------------


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_summary(*_t(spark, root, "resolution_log", "dns_records"))


def partial_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.partial_runs(*_t(spark, root, "runs", "resolution_log"))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_throughput(*_t(spark, root, "runs", "resolution_log"))


def status_by_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.status_by_run(_t(spark, root, "resolution_log"))


def domains_per_run_status(spark: SparkSession, root: str) -> DataFrame:
    return runs.domains_per_run_status(_t(spark, root, "resolution_log"))


def type_coverage_by_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.type_coverage_by_run(*_t(spark, root, "resolution_log", "dns_records"))


def ttl_by_type_and_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.ttl_by_type_and_run(_t(spark, root, "dns_records"))


def answers_per_lookup(spark: SparkSession, root: str) -> DataFrame:
    return runs.answers_per_lookup(_t(spark, root, "dns_records"))


# -- quality -----------------------------------------------------------------------


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_audit(*_t(spark, root, "runs", "domains", "dns_records", "resolution_log"))


def out_of_window_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_window_rows(*_t(spark, root, "runs", "resolution_log", "dns_records"))


def domains_without_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.domains_without_records(*_t(spark, root, "domains", "dns_records"))


def unlooked_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.unlooked_domains(*_t(spark, root, "domains", "resolution_log"))


def missing_record_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_record_types(_t(spark, root, "dns_records"))


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    return quality.failed_lookups(_t(spark, root, "resolution_log"))


def success_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.success_rate(*_t(spark, root, "domains", "resolution_log"))


def domain_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_lookup_report(*_t(spark, root, "domains", "resolution_log"))


# -- infrastructure ----------------------------------------------------------------


def shared_addresses(spark: SparkSession, root: str) -> DataFrame:
    return infra.shared_addresses(_t(spark, root, "dns_records"))


def top_nameservers(spark: SparkSession, root: str) -> DataFrame:
    return infra.top_nameservers(_t(spark, root, "dns_records"))


def mx_providers(spark: SparkSession, root: str) -> DataFrame:
    return infra.mx_providers(_t(spark, root, "dns_records"))


def cname_targets(spark: SparkSession, root: str) -> DataFrame:
    return infra.cname_targets(_t(spark, root, "dns_records"))


def fast_flux_candidates(spark: SparkSession, root: str) -> DataFrame:
    return infra.fast_flux_candidates(_t(spark, root, "dns_records"))


def errors_by_nameserver(spark: SparkSession, root: str) -> DataFrame:
    return infra.errors_by_nameserver(*_t(spark, root, "resolution_log", "dns_records"))


def infrastructure_groups(spark: SparkSession, root: str) -> DataFrame:
    return infra.infrastructure_groups(*_t(spark, root, "resolution_log", "dns_records"))


def null_mx_domains(spark: SparkSession, root: str) -> DataFrame:
    return infra.null_mx_domains(*_t(spark, root, "resolution_log", "dns_records"))


def spf_policy(spark: SparkSession, root: str) -> DataFrame:
    return infra.spf_policy(*_t(spark, root, "resolution_log", "dns_records"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    return layout.write_parsed_records(_layer(spark, root, "parsed"), _t(spark, root, "dns_records"))


# -- sketches ----------------------------------------------------------------------


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_values(_t(spark, root, "dns_records"))


def ttl_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.ttl_quantiles(_t(spark, root, "dns_records"))


def heavy_hitter_values(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_values(_t(spark, root, "dns_records"))


# -- targets and planning ------------------------------------------------------------


def normalize_targets(spark: SparkSession, root: str) -> DataFrame:
    return targets.normalize_targets(_t(spark, root, "targets"))


def work_plan(spark: SparkSession, root: str) -> DataFrame:
    return targets.work_plan(_t(spark, root, "targets"))


def invalid_targets(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "targets")
    _, quarantined = layout.quarantine_targets(layer, _t(spark, root, "targets"))
    return quarantined.groupBy("raw", "reason").count().withColumnRenamed("count", "lines")


def dropped_domains(spark: SparkSession, root: str) -> DataFrame:
    return targets.dropped_domains(*_t(spark, root, "domains", "targets"))


def due_lookups(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    tg, domains, log, records = _t(spark, root, "targets", "domains", "resolution_log", "dns_records")
    return planning.due_lookups(targets.work_plan(tg), domains, log, records, as_of)


# -- lookups and ingestion -------------------------------------------------------------


def _resolver(spark: SparkSession, root: str) -> ScriptedResolver:
    return ScriptedResolver(_t(spark, root, "lookup_responses"))


def stage_lookups(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "staging")
    plan = targets.work_plan(_t(spark, root, "targets"))
    staged = _stage_lookups(plan, _resolver(spark, root))
    path = layer.path("staged")
    staged.write.mode("overwrite").parquet(path)
    back = spark.read.schema(staged.schema).parquet(path)
    return back.select("name", "record_type", "type_pos", "status", "records", "calls")


def flatten_answers(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_answers(_t(spark, root, "attempts"))


def register_domains(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "register")
    return ingest.register_domains(layer, targets.normalize_targets(layer.table("targets")))


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "ingest")
    return ingest.ingest_run(layer, layer.table("targets"), _resolver(spark, root))


def incremental_ingest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    layer = _layer(spark, root, "delta")
    return ingest.incremental_ingest(layer, layer.table("targets"), _resolver(spark, root), as_of)


def load_staged_run(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "load")
    return ingest.load_staged_run(layer, layer.table("attempts"))


def partition_store_by_run(spark: SparkSession, root: str) -> DataFrame:
    target = Store(spark, scratch_path(spark, "by-run"))
    return layout.partition_store_by_run(target, *_t(spark, root, "resolution_log", "dns_records"))


def resume_partial_run(spark: SparkSession, root: str) -> DataFrame:
    layer = _layer(spark, root, "resume")
    return ingest.resume_partial_run(layer, ingest.latest_open_run(layer), _resolver(spark, root))


# -- streams -----------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "status-counts")
    agg = monitors.status_counts(table_stream(spark, root, "resolution_log"))
    return monitors.run_monitor(agg, sink, ckpt, monitors.STATUS_COUNTS, ["run_id", "status"])


def stream_lookup_rate(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "lookup-rate")
    agg = monitors.lookup_rate(table_stream(spark, root, "resolution_log"))
    return monitors.run_monitor(agg, sink, ckpt, monitors.LOOKUP_RATE, ["window_start"])


def stream_first_seen_values(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "first-seen")
    agg = monitors.first_seen_values(table_stream(spark, root, "dns_records"))
    return monitors.run_monitor(agg, sink, ckpt, monitors.FIRST_SEEN, ["domain_id", "record_type", "value"])


def stream_stopped_resolving(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "stop-alerts")
    return alerts.run_alerts(table_stream(spark, root, "resolution_log"), sink, ckpt)


def stream_load_attempts(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "stream-load")
    store = _store(spark, root)
    return loader.run_loader(table_stream(spark, root, "attempts", MAX_FILES), store, Store(spark, sink), ckpt)


def infrastructure_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.infrastructure_clusters(_t(spark, root, "dns_records"))


def infrastructure_communities(spark: SparkSession, root: str) -> DataFrame:
    return communities.infrastructure_communities(_t(spark, root, "dns_records"))


def merge_stores(spark: SparkSession, root: str) -> DataFrame:
    """The ``watch_*`` tables, a second site's store, merged into the main one."""
    layer = _layer(spark, root, "merge")
    second = {"runs": "watch_runs", "domains": "watch_domains", "dns_records": "watch_records", "resolution_log": "watch_log"}
    return merge.merge_store(layer, "watch", {t: layer.read(name, schemas.TABLES[t]) for t, name in second.items()})


# Reports of the packaged SQL suite. Two are wrong on purpose: they show how a failure is reported.
SQL_REPORTS = [
    ("types", "SELECT record_type, count(*) AS total FROM dns_records GROUP BY record_type"),
    ("open_runs", "SELECT id FROM runs WHERE finished_at IS NULL"),
    ("broken", "SELECT no_such_column FROM domains"),
    ("drop", "DROP VIEW domains"),
    ("names", "SELECT name FROM domains"),
]


def sql_reports(spark: SparkSession, root: str, queries=SQL_REPORTS) -> DataFrame:
    return suite.run_sql_reports(_store(spark, root), scratch_path(spark, "sql-reports"), queries)


# -- models ------------------------------------------------------------------------


def stop_resolving_model(spark: SparkSession, root: str) -> DataFrame:
    return models.stop_resolving_model(*_t(spark, root, "resolution_log", "dns_records", "domains"))


def domain_similarity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.domain_similarity_clusters(*_t(spark, root, "resolution_log", "dns_records"))


def domain_run_features(spark: SparkSession, root: str) -> DataFrame:
    found = features.domain_run_features(*_t(spark, root, "resolution_log", "dns_records"))
    return layout.write_features(_layer(spark, root, "features"), found)


# -- the history kept up to date ---------------------------------------------------


def report_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The six reports' figures, from a summary of each run."""
    layer = _layer(spark, root, "summaries")
    summaries.summarise_runs(layer)
    return summaries.report_figures(layer)


def answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of all answers, written as tables that later runs are added to."""
    layer = _layer(spark, root, "intervals")
    intervals.build(layer)
    return intervals.read(layer)


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_store(_store(spark, root), Store(spark, scratch_path(spark, "repaired")))


def stream_silent_runs(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "silence")
    return silence.run_silence_monitor(table_stream(spark, root, "resolution_log"), _t(spark, root, "runs"), sink, ckpt)


# -- foresight and infrastructure --------------------------------------------------


def _second_site(spark: SparkSession, root: str) -> list[DataFrame]:
    """Lookup log and answers of the second site, which watches short-lived domains."""
    store = _store(spark, root)
    return [store.read(n, schemas.TABLES[t]) for n, t in (("watch_log", "resolution_log"), ("watch_records", "dns_records"))]


def stop_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.stop_model_backtest(*_second_site(spark, root))


def budgeted_lookups(spark: SparkSession, root: str) -> DataFrame:
    return backtest.budgeted_lookups(*_t(spark, root, "resolution_log", "dns_records"))


def domain_survival(spark: SparkSession, root: str) -> DataFrame:
    return survival.domain_survival(*_second_site(spark, root))


def flux_exposure(spark: SparkSession, root: str) -> DataFrame:
    return exposure.flux_exposure(_t(spark, root, "dns_records"))


def busy_address_ranges(spark: SparkSession, root: str) -> DataFrame:
    return ranges.busy_address_ranges(_t(spark, root, "dns_records"))


def lookalike_names(spark: SparkSession, root: str) -> DataFrame:
    return lookalikes.lookalike_names(*_t(spark, root, "targets", "domains"))
