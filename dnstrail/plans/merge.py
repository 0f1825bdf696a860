"""Bring the store of another site, with ids of its own, into a store.

Before anything else is written, ``merges`` reserves as many ids in each table as the site can need. Every other job takes
ids behind them. The new ids follow from the first reserved ones and from the site's own tables, so a merge that was stopped
can be run again, also after other jobs have written: rows that had arrived are recognised by their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.operators.ids import assign_ids
from dnstrail.plans.loads import enter_rows, finish_stopped_loads, next_fact_ids
from dnstrail.schemas import TABLES
from dnstrail.sources.store import MERGES, Store

FACTS = ("dns_records", "resolution_log")


def _reserve(store: Store, site: str, tables: dict[str, DataFrame]) -> tuple[dict[str, int], dict[str, int], bool]:
    """The first reserved id per table, the next one behind them, and whether this site's merge had begun before."""
    names = ("runs", "domains", *FACTS)
    for r in store.read("merges", MERGES).filter(F.col("site") == site).collect():
        return {t: r[f"first_{t}"] for t in names}, {t: r[f"next_{t}"] for t in names}, True
    log_id, record_id = next_fact_ids(store)
    first = {"runs": store.free_id("runs"), "domains": store.free_id("domains"), "dns_records": record_id, "resolution_log": log_id}
    following = {t: first[t] + tables[t].count() for t in ("runs", "domains")}
    for t in FACTS:
        low, high = tables[t].agg(F.min("id"), F.max("id")).first()
        following[t] = first[t] + (0 if low is None else high - low + 1)
    store.append("merges", store.spark.createDataFrame([(site, *first.values(), *(following[t] for t in names))], MERGES).coalesce(1))
    return first, following, False


def _new_domains(store: Store, domains: DataFrame, first: int, following: int) -> DataFrame:
    """The site's domains as (old_domain_id, name, created_at, new_domain_id): known names keep the smallest known id."""
    known = store.table("domains").filter((F.col("id") < first) | (F.col("id") >= following)).groupBy("name").agg(
        F.min("id").alias("new_domain_id"))
    unseen = assign_ids(domains.select("name").distinct().join(known, "name", "left_anti"), ["name"], first, "new_domain_id")
    ids = known.unionByName(unseen.select("name", "new_domain_id"))
    return domains.withColumnRenamed("id", "old_domain_id").join(ids, "name")


def merge_store(store: Store, site: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Append another site's ``runs``, ``domains``, ``dns_records`` and ``resolution_log`` under new ids.

    Each of its runs becomes a new run, in order of its old id, with its times unchanged. A domain whose name is
    registered takes that id; other names are registered in name order with their earliest ``created_at``. Facts keep
    all other values and the order of their ids, repeated facts included; ids that were unique stay so. Facts whose
    run or domain the site does not have go to ``quarantine/merges/site=<site>`` with the reason.

    Returns per fact taken over: table_name, old_id, id, run_id, domain_id and the domain's name.
    """
    finish_stopped_loads(store)
    first, following, again = _reserve(store, site, tables)
    runs = assign_ids(tables["runs"].dropDuplicates(["id"]).withColumnRenamed("id", "old_run_id"), ["old_run_id"], first["runs"])
    mapped = store.path(f"merged_domains/site={site}")
    own_ids = lambda column: F.col(column).between(first["domains"], following["domains"] - 1)
    if store.table("domains").filter(own_ids("id")).isEmpty():  # else their ids are settled and saved
        _new_domains(store, tables["domains"], first["domains"], following["domains"]).write.mode("overwrite").parquet(mapped)
    domains = store.spark.read.parquet(mapped)
    registered = domains.filter(own_ids("new_domain_id")).groupBy(F.col("new_domain_id").alias("id"), "name").agg(
        F.min("created_at").alias("created_at"))

    def append(name: str, target: str, rows: DataFrame) -> None:
        if again:
            rows = rows.join(store.table(name).filter(F.col("id") >= first[name]).select("id"), "id", "left_anti")
        store.append(target, rows.select(*TABLES[name].fieldNames()))

    append("runs", "run_starts", runs)
    append("domains", "domains", registered)
    run_ids = runs.select("old_run_id", F.col("id").alias("new_run_id"))
    domain_ids = domains.select("old_domain_id", "new_domain_id", "name").dropDuplicates(["old_domain_id"])
    taken = []
    for name in FACTS:
        lowest = tables[name].agg(F.min("id")).first()[0] or 0
        facts = (
            tables[name].withColumnsRenamed({"id": "old_id", "run_id": "old_run_id", "domain_id": "old_domain_id"})
            .join(run_ids, "old_run_id", "left").join(domain_ids, "old_domain_id", "left")
            .withColumn("reason", F.when(F.col("new_run_id").isNull(), "missing_run")
                        .when(F.col("new_domain_id").isNull(), "missing_domain"))
            .withColumns({"id": F.col("old_id") + (first[name] - lowest), "run_id": F.col("new_run_id"),
                          "domain_id": F.col("new_domain_id")})
        )
        left_out = facts.filter("reason IS NOT NULL").select(
            *[F.col(f"old_{c}").alias(c) for c in ("id", "run_id", "domain_id")],
            *[c for c in TABLES[name].fieldNames() if c not in ("id", "run_id", "domain_id")], "reason")
        left_out.write.mode("overwrite").parquet(store.path(f"quarantine/merges/site={site}/{name}"))
        good = facts.filter("reason IS NULL")
        append(name, name, good.hint("rebalance", "run_id"))
        taken.append(good.select(F.lit(name).alias("table_name"), "old_id", "id", "run_id", "domain_id", "name"))
    enter_rows(store)
    return taken[0].unionByName(taken[1])
