"""Reports kept current from summaries stored per run.

Every report over the whole history reads every fact again. Here each run leaves small mergeable parts instead: sums,
extremes and distinct links per domain, and sketches of the values seen. A report merges the parts of all runs, so after
a new run only that run's facts have to be read.

Parts are stored by run. Summarising a run again replaces its parts, so late rows are counted and none counts twice; the
order of runs does not matter. Summaries belong to the store layer they were written to.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.sources.store import Store, read_table

#: The parts of a run's summary and their columns.
PARTS = {
    "answers": "domain_id bigint, record_type string, answers bigint, ttl_sum bigint, ttls bigint, min_ttl int, max_ttl int, run_id bigint",
    "nameservers": "nameserver string, domain_id bigint, run_id bigint",
    "outcomes": "domain_id bigint, status string, lookups bigint, run_id bigint",
    "value_sketches": "record_type string, sketch binary, run_id bigint",
}


def summarise_runs(store: Store, run_ids: Iterable[int] | None = None) -> None:
    """Write the summaries of some runs, or of all runs in the store; only the facts of these runs are read."""
    records, log = store.table("dns_records"), store.table("resolution_log")
    if run_ids is not None:
        wanted = F.col("run_id").isin([int(r) for r in run_ids])
        records, log = records.filter(wanted), log.filter(wanted)
    parts = {
        "answers": records.groupBy("run_id", "domain_id", "record_type").agg(
            F.count("*").alias("answers"), F.sum("ttl").alias("ttl_sum"), F.count("ttl").alias("ttls"),
            F.min("ttl").alias("min_ttl"), F.max("ttl").alias("max_ttl")),
        "nameservers": records.filter("record_type = 'NS'").select("run_id", F.col("value").alias("nameserver"), "domain_id").distinct(),
        "outcomes": log.groupBy("run_id", "domain_id", "status").agg(F.count("*").alias("lookups")),
        "value_sketches": records.groupBy("run_id", "record_type").agg(F.hll_sketch_agg("value").alias("sketch")),
    }
    for name, rows in parts.items():
        rows.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id").parquet(store.path(f"summaries/{name}"))


def _part(store: Store, name: str) -> DataFrame:
    schema = store.spark.createDataFrame([], PARTS[name]).schema
    rows = read_table(store.spark, store.path(f"summaries/{name}"), schema)
    return store.spark.createDataFrame([], schema) if rows is None else rows


def _figures(report: str, item: str, columns: dict[str, str]):
    """One (report, item, measure, value) per measure; ``columns`` names the column of each."""
    return [F.struct(F.lit(report).alias("report"), F.col(item).alias("item"), F.lit(measure).alias("measure"),
                     F.col(column).cast("double").alias("value")) for measure, column in columns.items()]


def report_figures(store: Store) -> DataFrame:
    """The figures of the six history reports: report, item, measure and value, from the stored summaries alone.

    ``item`` is the record type, domain name or nameserver a figure is about. Domains come from the current ``domains``
    table, so one registered later appears with its zeros; domains of one name are taken together.
    """
    answers, names = _part(store, "answers"), store.table("domains").select(F.col("id").alias("domain_id"), "name")
    types = answers.groupBy("record_type").agg(F.sum("answers").alias("total"))

    per_id = answers.groupBy("domain_id").agg(
        F.sum("answers").alias("rows"), F.sum(F.when(F.col("record_type") == "AAAA", F.col("answers"))).alias("aaaa"),
        F.sum("ttl_sum").alias("ttl_sum"), F.sum("ttls").alias("ttls"), F.min("min_ttl").alias("min_ttl"), F.max("max_ttl").alias("max_ttl"))
    per_name = names.join(per_id, "domain_id", "left").groupBy("name").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("aaaa"), F.lit(0)).alias("aaaa"),
        F.round(F.sum("ttl_sum") / F.sum("ttls")).alias("avg_ttl"), F.min("min_ttl").alias("min_ttl"), F.max("max_ttl").alias("max_ttl"))
    counts = _figures("records_per_domain", "name", {"record_count": "rows"}) + _figures("ipv6_readiness", "name", {"aaaa_count": "aaaa"})
    ttls = _figures("ttl_by_domain", "name", {m: m for m in ("avg_ttl", "min_ttl", "max_ttl")})
    domains = per_name.select(F.explode(F.when(F.col("rows") > 0, F.array(*counts, *ttls)).otherwise(F.array(*counts))).alias("f"))

    shared = _part(store, "nameservers").select("nameserver", "domain_id").distinct().join(names, "domain_id").select(
        "nameserver", "name").distinct().groupBy("nameserver").agg(F.count("*").alias("n")).filter("n > 1")
    outcomes = _part(store, "outcomes").groupBy("domain_id", "status").agg(F.sum("lookups").alias("n")).join(
        names, "domain_id").groupBy("name", "status").agg(F.sum("n").cast("double").alias("value"))
    return (
        types.select(*[f.alias("f") for f in _figures("record_count_by_type", "record_type", {"total": "total"})])
        .unionByName(domains)
        .unionByName(shared.select(*[f.alias("f") for f in _figures("shared_nameservers", "nameserver", {"domain_count": "n"})]))
        .select("f.*")
        .unionByName(outcomes.select(F.lit("resolution_outcomes").alias("report"), F.col("name").alias("item"),
                                     F.col("status").alias("measure"), "value"))
    )


def distinct_values(store: Store) -> DataFrame:
    """Approximate number of distinct answer values per record type over all summarised runs, merged from their sketches."""
    return _part(store, "value_sketches").groupBy("record_type").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"))
