"""The six standard reports over the whole history.

Every report covers all runs, finished or not, and counts repeated lookups each
time: it describes the store as written. Each one aggregates the fact table by
``domain_id`` before joining the domain names, so the join sees one row per
domain (or per domain and value) instead of one per answer, and a hot key is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(domains: DataFrame) -> DataFrame:
    return domains.select(F.col("id").alias("domain_id"), "name")


def record_count_by_type(records: DataFrame) -> DataFrame:
    """Answer rows per record type, largest first; absent types are not listed.

    Types are compared exactly, so ``ns`` and ``NS`` are separate rows.
    """
    return (
        records.groupBy("record_type")
        .agg(F.count("*").alias("total"))
        .orderBy(F.desc("total"), "record_type")
    )


def _rows_per_domain(domains: DataFrame, records: DataFrame, out: str) -> DataFrame:
    per_id = records.groupBy("domain_id").agg(F.count("id").alias("_n"))
    return (
        _names(domains)
        .join(per_id, "domain_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(out))
        .orderBy(F.desc(out), "name")
    )


def records_per_domain(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Answer rows per registered domain, zero included, largest first.

    Answers of unregistered domain ids are ignored.
    """
    return _rows_per_domain(domains, records, "record_count")


NAMESERVER_MEMBERS_SQL = """
SELECT r.value AS nameserver, d.name, count(*) AS rows
FROM dns_records r JOIN domains d ON d.id = r.domain_id
WHERE r.record_type = 'NS'
GROUP BY r.value, d.name
"""


def nameserver_members(domains: DataFrame, records: DataFrame) -> DataFrame:
    """NS value, member name and number of answer rows linking them.

    This long form is what the shared-nameserver report is built from; it has
    no per-group size limit, so it is the form to use for very large hosts.
    """
    ns = (
        records.filter(F.col("record_type") == "NS")
        .groupBy("domain_id", "value")
        .agg(F.count("*").alias("_n"))
    )
    return (
        ns.join(_names(domains), "domain_id")
        .groupBy(F.col("value").alias("nameserver"), "name")
        .agg(F.sum("_n").alias("rows"))
    )


def shared_nameservers(domains: DataFrame, records: DataFrame) -> DataFrame:
    """NS values used by more than one registered domain, with their members.

    Groups are by the raw value, so letter case and trailing dots split them.
    ``domains`` holds the name of every matching answer row over all runs,
    repeats kept and sorted, so its length is the number of rows; the count
    is of distinct names. Rows are first reduced to one per (value, name)
    with a repeat count, so each group collects one entry per member name,
    and the repeats are expanded afterwards.
    """
    members = nameserver_members(domains, records)
    grouped = members.groupBy("nameserver").agg(
        F.count("*").alias("domain_count"),
        F.sort_array(F.collect_list(F.struct("name", "rows"))).alias("_members"),
    )
    return (
        grouped.filter(F.col("domain_count") > 1)
        .select(
            "nameserver",
            "domain_count",
            F.flatten(
                F.transform("_members", lambda m: F.array_repeat(m["name"], m["rows"].cast("int")))
            ).alias("domains"),
        )
        .orderBy(F.desc("domain_count"), "nameserver")
    )


def ipv6_readiness(domains: DataFrame, records: DataFrame) -> DataFrame:
    """AAAA answer rows per registered domain, zero included: a count, not a flag."""
    return _rows_per_domain(
        domains, records.filter(F.col("record_type") == "AAAA"), "aaaa_count"
    )


def ttl_by_domain(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Rounded mean, minimum and maximum TTL per domain that has answers.

    The mean weighs every answer row once across types and runs, skips NULL
    TTLs, and rounds halves away from zero (60.5 gives 61.0). A domain whose
    TTLs are all NULL gets three NULLs and sorts last.
    """
    per_id = records.groupBy("domain_id").agg(
        F.sum("ttl").alias("_sum"),
        F.count("ttl").alias("_cnt"),
        F.min("ttl").alias("_min"),
        F.max("ttl").alias("_max"),
    )
    return (
        per_id.join(_names(domains), "domain_id")
        .groupBy("name")
        .agg(
            F.round(F.sum("_sum") / F.sum("_cnt")).alias("avg_ttl"),
            F.min("_min").alias("min_ttl"),
            F.max("_max").alias("max_ttl"),
        )
        .orderBy(F.asc_nulls_last("avg_ttl"), "name")
    )


def resolution_outcomes(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Lookups per registered domain and status over all runs, repeats counted."""
    per_id = log.groupBy("domain_id", "status").agg(F.count("*").alias("_n"))
    return (
        per_id.join(_names(domains), "domain_id")
        .groupBy("name", "status")
        .agg(F.sum("_n").alias("attempts"))
        .orderBy("name", "status")
    )



def low_ttl_domains(domains: DataFrame, records: DataFrame, max_avg_ttl: float = 300) -> DataFrame:
    """Fast-flux candidates: the TTL report's rows with a mean at or below ``max_avg_ttl``."""
    report = ttl_by_domain(domains, records)
    return report.filter(F.col("avg_ttl").isNotNull() & (F.col("avg_ttl") <= max_avg_ttl))


REPORTS = (
    "record_count_by_type",
    "records_per_domain",
    "shared_nameservers",
    "ipv6_readiness",
    "ttl_by_domain",
    "resolution_outcomes",
)
