"""A clean copy of a store: no orphans, no name registered twice, no lookup written twice.

The source is only read. Every row left out goes to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.operators.history import LOOKUP
from dnstrail.session import cut_lineage
from dnstrail.sources.store import Store


def _judged(facts: DataFrame, runs: DataFrame, ids: DataFrame, same: list[str], preferred: list) -> DataFrame:
    """``facts`` under their settled domain ids, with ``outcome``; of the rows equal in ``same`` the first preferred is kept."""
    known = facts.join(runs, "run_id", "left").join(ids, "domain_id", "left")
    moved = known.withColumn("domain_id", F.coalesce("settled_id", "domain_id"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(*preferred, "id"))
    return moved.withColumn("place", place).withColumn(
        "outcome", F.when(F.col("run_known").isNull(), "missing_run").when(F.col("settled_id").isNull(), "missing_domain")
        .when(F.col("place") > 1, "repeated").otherwise("kept")).select(*facts.columns, "outcome")


def repair_store(source: Store, target: Store) -> DataFrame:
    """Write a clean copy of the four tables of ``source`` to ``target``, and return what became of every fact.

    Domains of one name become one, under the smallest id, and their facts move to it. Facts of unknown runs or domains are
    left out. Of the log rows of one lookup, an ``ok`` one is kept before others, then the smallest id; of its equal answers
    the smallest id. Rows: table_name, id, domain_id after the move, and outcome: ``missing_run``, ``missing_domain``,
    ``repeated`` or ``kept``. Rows left out go to ``quarantine/repair``, domains with the reason ``double_name``.
    """
    domains, runs = source.table("domains"), source.runs()
    settled = domains.groupBy("name").agg(F.min("id").alias("settled_id"))
    named = domains.join(settled, "name")
    ids = named.select(F.col("id").alias("domain_id"), "settled_id")
    target.append("run_starts", runs)
    target.append("domains", named.filter("id = settled_id").select(*domains.columns))
    named.filter("id != settled_id").select(*domains.columns, F.lit("double_name").alias("reason")).write.mode(
        "overwrite").parquet(target.path("quarantine/repair/domains"))
    known_runs = runs.select(F.col("id").alias("run_id"), F.lit(True).alias("run_known"))
    outcomes = []
    for name, same, preferred in (("resolution_log", LOOKUP, [F.coalesce(F.col("status") != "ok", F.lit(True))]),
                                  ("dns_records", [*LOOKUP, "value"], [])):
        judged = cut_lineage(_judged(source.table(name), known_runs, ids, same, preferred))
        target.append(name, judged.filter("outcome = 'kept'").drop("outcome").hint("rebalance", "run_id"))
        judged.filter("outcome != 'kept'").withColumnRenamed("outcome", "reason").write.mode(
            "overwrite").parquet(target.path(f"quarantine/repair/{name}"))
        outcomes.append(judged.select(F.lit(name).alias("table_name"), "id", "domain_id", "outcome"))
    return outcomes[0].unionByName(outcomes[1])
