"""Change detection: which planned lookups are due.

A pair is due when it has never been looked up, its latest lookup failed, or
its latest answers have outlived their smallest TTL. Looking up only due pairs
turns the daily full run into a delta run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.functions.status import is_error
from dnstrail.operators.targets import NORMALIZE_TARGETS_SQL


def latest_lookups(log: DataFrame) -> DataFrame:
    """The latest log row of every (domain, type): largest run, then latest time, then id."""
    w = Window.partitionBy("domain_id", "record_type").orderBy(
        F.desc("run_id"), F.desc("resolved_at"), F.desc("id")
    )
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


DUE_LOOKUPS_SQL = f"""
WITH plan AS (
  SELECT n.name, t.record_type FROM ({NORMALIZE_TARGETS_SQL}) n
  CROSS JOIN (VALUES ('A'), ('AAAA'), ('MX'), ('TXT'), ('NS'), ('CNAME')) t(record_type)),
l AS (
  SELECT d.name, l.record_type, l.run_id, l.domain_id, l.status, l.resolved_at,
         row_number() OVER (PARTITION BY d.name, l.record_type
                            ORDER BY l.run_id DESC, l.resolved_at DESC, l.id DESC) AS rn
  FROM resolution_log l JOIN domains d ON d.id = l.domain_id),
ttl AS (
  SELECT run_id, domain_id, record_type, min(ttl) AS min_ttl
  FROM dns_records GROUP BY run_id, domain_id, record_type),
j AS (
  SELECT p.name, p.record_type, l.status, l.resolved_at, ttl.min_ttl, l.run_id IS NOT NULL AS seen
  FROM plan p
  LEFT JOIN (SELECT * FROM l WHERE rn = 1) l USING (name, record_type)
  LEFT JOIN ttl ON ttl.run_id = l.run_id AND ttl.domain_id = l.domain_id AND ttl.record_type = l.record_type)
SELECT name, record_type,
       CASE WHEN NOT seen THEN 'new'
            WHEN status NOT IN ('ok', 'noanswer') OR status IS NULL THEN 'failed'
            ELSE 'expired' END AS reason
FROM j
WHERE NOT seen
   OR status NOT IN ('ok', 'noanswer') OR status IS NULL
   OR (status = 'ok' AND (min_ttl IS NULL
        OR epoch_us(TIMESTAMPTZ '2026-03-21 03:00:00+00') > epoch_us(resolved_at) + CAST(min_ttl AS BIGINT) * 1000000))
"""

# The as-of time of the packaged due-lookups job: a day after the last run of the
# sample history it ships with. Pass ``as_of`` to use another.
DEFAULT_AS_OF = dt.datetime(2026, 3, 21, 3, 0, tzinfo=dt.timezone.utc)


def due_lookups(
    plan: DataFrame, domains: DataFrame, log: DataFrame, records: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Planned (name, type) pairs that are due at ``as_of``, with the reason.

    ``new``: no log row. ``failed``: the latest status is an error.
    ``expired``: the latest status is ``ok`` and ``as_of`` is past its time
    plus the smallest non-NULL TTL of its answers (or it has none).
    ``noanswer`` and unexpired ``ok`` pairs are not due.
    """
    names = domains.select(F.col("id").alias("domain_id"), "name")
    per_id = latest_lookups(log).join(names, "domain_id").select(
        "name", "record_type", "run_id", "domain_id", "status", "resolved_at", "id"
    )
    # Several domain rows may share a name; keep the latest lookup per name.
    w = Window.partitionBy("name", "record_type").orderBy(
        F.desc("run_id"), F.desc("resolved_at"), F.desc("id")
    )
    latest = per_id.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "id")
    # Only the answers of these lookups count, so older ones leave before the aggregation.
    answered = latest.filter(F.col("status") == "ok").select("run_id", "domain_id", "record_type")
    ttl = (
        records.join(answered, ["run_id", "domain_id", "record_type"], "left_semi")
        .groupBy("run_id", "domain_id", "record_type")
        .agg(F.min("ttl").alias("min_ttl"))
    )
    j = plan.select("name", "record_type").join(latest, ["name", "record_type"], "left").join(
        ttl, ["run_id", "domain_id", "record_type"], "left"
    )
    seen = F.col("run_id").isNotNull()
    failed = is_error("status")
    expiry = F.unix_micros("resolved_at") + F.col("min_ttl").cast("bigint") * 1_000_000
    expired = (F.col("status") == "ok") & (
        F.col("min_ttl").isNull() | (F.unix_micros(F.lit(as_of).cast("timestamp")) > expiry)
    )
    reason = F.when(~seen, "new").when(failed, "failed").when(expired, "expired")
    return j.select("name", "record_type", reason.alias("reason")).filter(F.col("reason").isNotNull())
