"""Per-run statistics of the lookup job.

All of these group facts by ``run_id`` (and maybe type or status), which has
few distinct values, so they rely on map-side partial aggregation: each task
sends one row per group, however many rows a run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.functions.status import is_error

RUN_SUMMARY_SQL = """
WITH l AS (
  SELECT run_id, count(DISTINCT domain_id) AS domains, count(DISTINCT record_type) AS record_types,
         count(*) AS lookups,
         count(*) FILTER (WHERE status NOT IN ('ok', 'noanswer') OR status IS NULL) AS errors
  FROM resolution_log GROUP BY run_id),
r AS (SELECT run_id, count(*) AS records FROM dns_records GROUP BY run_id)
SELECT l.run_id, l.domains, l.record_types, l.lookups, coalesce(r.records, 0) AS records, l.errors
FROM l LEFT JOIN r USING (run_id)
"""


def run_summary(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per logged run: domains, record types, lookups, answer rows and failed lookups.

    ``nxdomain`` counts as a failure, as the lookup job counts it; repeated
    log rows of one lookup are all counted.
    """
    per_type = log.groupBy("run_id", "record_type").agg(
        F.count("*").alias("lookups"), F.count_if(is_error("status")).alias("errors")
    )
    # types and domains are counted apart: their combinations are nearly as many as the log rows
    per_domain = log.select("run_id", "domain_id").distinct()
    totals = per_type.unionByName(per_domain, allowMissingColumns=True).groupBy("run_id").agg(
        F.count("domain_id").alias("domains"),
        F.count("record_type").alias("record_types"),
        F.sum("lookups").alias("lookups"),
        F.sum("errors").alias("errors"),
    )
    answers = records.groupBy("run_id").agg(F.count("*").alias("records"))
    return totals.join(answers, "run_id", "left").select(
        "run_id",
        "domains",
        "record_types",
        "lookups",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "errors",
    )


PARTIAL_RUNS_SQL = """
SELECT r.id AS run_id, r.started_at, count(l.id) AS lookups,
       count(DISTINCT l.domain_id) AS domains, max(l.resolved_at) AS last_resolved_at
FROM runs r LEFT JOIN resolution_log l ON l.run_id = r.id
WHERE r.finished_at IS NULL
GROUP BY r.id, r.started_at
"""


def partial_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Unfinished runs and how far each got: lookups, domains and the last lookup time."""
    open_runs = runs.filter(F.col("finished_at").isNull()).select(
        F.col("id").alias("run_id"), "started_at"
    )
    reached = (
        log.join(open_runs.select("run_id"), "run_id", "left_semi")
        .groupBy("run_id", "domain_id")
        .agg(F.count("*").alias("_n"), F.max("resolved_at").alias("_last"))
        .groupBy("run_id")
        .agg(
            F.sum("_n").alias("lookups"),
            F.count("*").alias("domains"),
            F.max("_last").alias("last_resolved_at"),
        )
    )
    return open_runs.join(reached, "run_id", "left").select(
        "run_id",
        "started_at",
        F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups"),
        F.coalesce("domains", F.lit(0)).cast("bigint").alias("domains"),
        "last_resolved_at",
    )


RUN_THROUGHPUT_SQL = """
SELECT r.id AS run_id, count(l.id) AS lookups,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS seconds,
       CASE WHEN epoch_us(r.finished_at) = epoch_us(r.started_at) THEN NULL
            ELSE count(l.id) / ((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6) END
         AS lookups_per_second
FROM runs r LEFT JOIN resolution_log l ON l.run_id = r.id
WHERE r.finished_at IS NOT NULL
GROUP BY r.id, r.started_at, r.finished_at
"""


def run_throughput(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Duration in seconds and lookups per second of every finished run."""
    done = runs.filter(F.col("finished_at").isNotNull())
    counts = log.groupBy("run_id").agg(F.count("*").alias("lookups"))
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (
        done.select(F.col("id").alias("run_id"), seconds.alias("seconds"))
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups"),
            "seconds",
            F.when(F.col("seconds") != 0, F.coalesce("lookups", F.lit(0)) / F.col("seconds")).alias(
                "lookups_per_second"
            ),
        )
    )


STATUS_BY_RUN_SQL = """
SELECT run_id, status, count(*) AS lookups,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM resolution_log GROUP BY run_id, status
"""


def status_by_run(log: DataFrame) -> DataFrame:
    """Lookups per run and status, with the status's share of the run's lookups."""
    counts = log.groupBy("run_id", "status").agg(F.count("*").alias("lookups"))
    w = Window.partitionBy("run_id")
    return counts.withColumn("share", F.col("lookups") / F.sum("lookups").over(w))


DOMAINS_PER_RUN_STATUS_SQL = """
WITH d AS (
  SELECT run_id, domain_id, count(*) AS n,
         count(*) FILTER (WHERE status NOT IN ('ok', 'noanswer') OR status IS NULL) AS f
  FROM resolution_log GROUP BY run_id, domain_id)
SELECT run_id,
       CASE WHEN f = n THEN 'all_failed' WHEN f = 0 THEN 'none_failed' ELSE 'some_failed' END AS outcome,
       count(*) AS domains
FROM d GROUP BY 1, 2
"""


def domains_per_run_status(log: DataFrame) -> DataFrame:
    """Per run, how many domains had all, some or none of their lookups fail."""
    per_domain = log.groupBy("run_id", "domain_id").agg(
        F.count("*").alias("_n"), F.count_if(is_error("status")).alias("_f")
    )
    outcome = (
        F.when(F.col("_f") == F.col("_n"), "all_failed")
        .when(F.col("_f") == 0, "none_failed")
        .otherwise("some_failed")
    )
    return per_domain.groupBy("run_id", outcome.alias("outcome")).agg(F.count("*").alias("domains"))


TYPE_COVERAGE_BY_RUN_SQL = """
WITH l AS (
  SELECT run_id, record_type, count(DISTINCT domain_id) AS looked_up
  FROM resolution_log GROUP BY run_id, record_type),
r AS (
  SELECT run_id, record_type, count(DISTINCT domain_id) AS answered, count(*) AS records
  FROM dns_records GROUP BY run_id, record_type)
SELECT l.run_id, l.record_type, l.looked_up, coalesce(r.answered, 0) AS answered,
       coalesce(r.records, 0) AS records
FROM l LEFT JOIN r USING (run_id, record_type)
"""


def type_coverage_by_run(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per logged run and type: domains looked up, domains answered and answer rows."""
    looked = (
        log.select("run_id", "record_type", "domain_id")
        .distinct()
        .groupBy("run_id", "record_type")
        .agg(F.count("*").alias("looked_up"))
    )
    answered = (
        records.groupBy("run_id", "record_type", "domain_id")
        .agg(F.count("*").alias("_n"))
        .groupBy("run_id", "record_type")
        .agg(F.count("*").alias("answered"), F.sum("_n").alias("records"))
    )
    return looked.join(answered, ["run_id", "record_type"], "left").select(
        "run_id",
        "record_type",
        "looked_up",
        F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


TTL_BY_TYPE_AND_RUN_SQL = """
SELECT run_id, record_type, count(*) AS rows, count(*) FILTER (WHERE ttl IS NULL) AS null_ttl,
       avg(ttl) AS avg_ttl, min(ttl) AS min_ttl, max(ttl) AS max_ttl
FROM dns_records GROUP BY run_id, record_type
"""


def ttl_by_type_and_run(records: DataFrame) -> DataFrame:
    """TTL statistics per run and type, to follow caching behaviour over time."""
    return records.groupBy("run_id", "record_type").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("ttl").isNull()).alias("null_ttl"),
        (F.sum("ttl") / F.count("ttl")).alias("avg_ttl"),
        F.min("ttl").alias("min_ttl"),
        F.max("ttl").alias("max_ttl"),
    )


ANSWERS_PER_LOOKUP_SQL = """
SELECT run_id, domain_id, record_type, count(*) AS answers
FROM dns_records GROUP BY run_id, domain_id, record_type
"""


def answers_per_lookup(records: DataFrame) -> DataFrame:
    """Answer rows of every lookup that returned any; a lookup written twice counts both."""
    return records.groupBy("run_id", "domain_id", "record_type").agg(F.count("*").alias("answers"))
