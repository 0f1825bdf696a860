"""Analyses of the append-only history: latest, current and changing answers.

The store keeps a full snapshot per run, so "what does this domain hold now"
and "what changed" are questions over windows of runs. Windows are always
partitioned by a domain-level key (domain, type and maybe value); each window
group holds at most one row per run, so no group grows with the number of
domains, however hot a value is.

A *lookup* is one (run_id, domain_id, record_type). It is *conclusive* when
one of its log rows is ``ok``, ``noanswer`` or ``nxdomain``; timeouts and
errors say nothing about what the domain holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.functions.status import is_conclusive, is_error

LOOKUP = ["run_id", "domain_id", "record_type"]
PAIR = ["domain_id", "record_type"]
TRIPLE = ["domain_id", "record_type", "value"]

LAST_SEEN_SQL = """
SELECT id, run_id, domain_id, record_type, value, ttl, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY domain_id, record_type, value
                               ORDER BY collected_at DESC, id DESC) AS rn
  FROM dns_records)
WHERE rn = 1
"""


def last_seen(records: DataFrame) -> DataFrame:
    """The latest row of every (domain, type, value): when each answer was last seen.

    Latest by ``collected_at``, ties to the larger id. Values that later
    disappeared are kept; see :func:`current_records` for the current state.
    """
    w = Window.partitionBy(*TRIPLE).orderBy(F.desc("collected_at"), F.desc("id"))
    return (
        records.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def conclusive_lookups(log: DataFrame) -> DataFrame:
    """Distinct lookups with at least one conclusive log row."""
    return log.filter(is_conclusive("status")).select(*LOOKUP).distinct()


def latest_conclusive(log: DataFrame) -> DataFrame:
    """Per (domain, type), the run of its latest conclusive lookup."""
    return (
        log.filter(is_conclusive("status"))
        .groupBy(*PAIR)
        .agg(F.max("run_id").alias("run_id"))
    )


CURRENT_RECORDS_SQL = """
WITH latest AS (
  SELECT domain_id, record_type, max(run_id) AS run_id
  FROM resolution_log WHERE status IN ('ok', 'noanswer', 'nxdomain')
  GROUP BY domain_id, record_type)
SELECT DISTINCT r.domain_id, r.record_type, r.value, r.run_id
FROM dns_records r JOIN latest l USING (domain_id, record_type, run_id)
"""


def current_records(log: DataFrame, records: DataFrame) -> DataFrame:
    """The answers of the latest conclusive lookup of each (domain, type).

    Later timeouts and errors do not remove answers; a later ``noanswer`` or
    ``nxdomain`` does, since that lookup has no answer rows.
    """
    latest = latest_conclusive(log)
    return (
        records.select(*LOOKUP, "value")
        .join(latest, LOOKUP, "left_semi")
        .select("domain_id", "record_type", "value", "run_id")
        .distinct()
    )


def lookup_value_sets(records: DataFrame) -> DataFrame:
    """Distinct values of every lookup that has answers, sorted."""
    return records.groupBy(*LOOKUP).agg(F.array_sort(F.collect_set("value")).alias("vals"))


RECORD_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT run_id, domain_id, record_type FROM resolution_log
  WHERE status IN ('ok', 'noanswer', 'nxdomain')),
s AS (
  SELECT run_id, domain_id, record_type, list_sort(list(DISTINCT value)) AS vals
  FROM dns_records GROUP BY run_id, domain_id, record_type),
j AS (
  SELECT c.run_id, c.domain_id, c.record_type, coalesce(s.vals, []::VARCHAR[]) AS vals
  FROM c LEFT JOIN s USING (run_id, domain_id, record_type)),
w AS (
  SELECT *, lag(run_id) OVER (PARTITION BY domain_id, record_type ORDER BY run_id) AS prev_run_id,
            lag(vals) OVER (PARTITION BY domain_id, record_type ORDER BY run_id) AS prev
  FROM j),
d AS (
  SELECT domain_id, record_type, run_id, prev_run_id,
         list_sort(list_filter(vals, lambda x: NOT list_contains(prev, x))) AS added,
         list_sort(list_filter(prev, lambda x: NOT list_contains(vals, x))) AS removed
  FROM w WHERE prev_run_id IS NOT NULL)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0
"""


def record_changes(log: DataFrame, records: DataFrame) -> DataFrame:
    """Values added and removed between consecutive conclusive lookups of a (domain, type).

    A ``noanswer`` or ``nxdomain`` lookup has the empty set, so it removes
    everything; a timeout is skipped, so it removes nothing.
    """
    sets = conclusive_lookups(log).join(lookup_value_sets(records), LOOKUP, "left")
    sets = sets.withColumn("vals", F.coalesce("vals", F.array().cast("array<string>")))
    w = Window.partitionBy(*PAIR).orderBy("run_id")
    return (
        sets.withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("prev", F.lag("vals").over(w))
        .filter(F.col("prev_run_id").isNotNull())
        .select(
            *PAIR,
            "run_id",
            "prev_run_id",
            F.array_sort(F.array_except("vals", "prev")).alias("added"),
            F.array_sort(F.array_except("prev", "vals")).alias("removed"),
        )
        .filter((F.size("added") > 0) | (F.size("removed") > 0))
    )


def domain_run_ok(log: DataFrame) -> DataFrame:
    """Per (domain, run) with log rows: whether any lookup there was ``ok``."""
    return log.groupBy("domain_id", "run_id").agg(
        F.coalesce(F.bool_or(F.col("status") == "ok"), F.lit(False)).alias("ok")
    )


STOPPED_RESOLVING_SQL = """
WITH d AS (
  SELECT domain_id, run_id, coalesce(bool_or(status = 'ok'), false) AS ok
  FROM resolution_log GROUP BY domain_id, run_id),
w AS (
  SELECT *, lead(run_id) OVER (PARTITION BY domain_id ORDER BY run_id) AS next_run,
            lead(ok) OVER (PARTITION BY domain_id ORDER BY run_id) AS next_ok
  FROM d)
SELECT domain_id, run_id AS last_ok_run, next_run FROM w
WHERE ok AND next_run IS NOT NULL AND NOT next_ok
"""


def stopped_from_flags(flags: DataFrame) -> DataFrame:
    """Stop-resolving signals from per-(domain, run) ``ok`` flags."""
    w = Window.partitionBy("domain_id").orderBy("run_id")
    return (
        flags.withColumn("next_run", F.lead("run_id").over(w))
        .withColumn("next_ok", F.lead("ok").over(w))
        .filter(F.col("ok") & F.col("next_run").isNotNull() & ~F.col("next_ok"))
        .select("domain_id", F.col("run_id").alias("last_ok_run"), "next_run")
    )


def stopped_resolving(log: DataFrame) -> DataFrame:
    """Domains with an ``ok`` lookup in one run and none in their next logged run."""
    return stopped_from_flags(domain_run_ok(log))


NAMESERVER_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT domain_id, run_id FROM resolution_log
  WHERE record_type = 'NS' AND status = 'ok'),
s AS (
  SELECT domain_id, run_id, list_sort(list(DISTINCT value)) AS vals
  FROM dns_records WHERE record_type = 'NS' GROUP BY domain_id, run_id),
j AS (
  SELECT r.domain_id, r.run_id, coalesce(s.vals, []::VARCHAR[]) AS vals
  FROM r LEFT JOIN s USING (domain_id, run_id)),
w AS (
  SELECT *, lag(run_id) OVER (PARTITION BY domain_id ORDER BY run_id) AS prev_run_id,
            lag(vals) OVER (PARTITION BY domain_id ORDER BY run_id) AS old_set
  FROM j)
SELECT domain_id, run_id, prev_run_id, old_set, vals AS new_set
FROM w WHERE prev_run_id IS NOT NULL AND old_set <> vals
"""


def nameserver_changes(log: DataFrame, records: DataFrame) -> DataFrame:
    """Runs whose NS set differs from that of the domain's previous successful NS lookup.

    Sets are compared as exact text, so a change of letter case is a change.
    """
    runs = (
        log.filter((F.col("record_type") == "NS") & (F.col("status") == "ok"))
        .select("domain_id", "run_id")
        .distinct()
    )
    sets = (
        records.filter(F.col("record_type") == "NS")
        .groupBy("domain_id", "run_id")
        .agg(F.array_sort(F.collect_set("value")).alias("vals"))
    )
    j = runs.join(sets, ["domain_id", "run_id"], "left").withColumn(
        "vals", F.coalesce("vals", F.array().cast("array<string>"))
    )
    w = Window.partitionBy("domain_id").orderBy("run_id")
    return (
        j.withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("old_set", F.lag("vals").over(w))
        .filter(F.col("prev_run_id").isNotNull() & (F.col("old_set") != F.col("vals")))
        .select("domain_id", "run_id", "prev_run_id", "old_set", F.col("vals").alias("new_set"))
    )


RECORD_LIFETIMES_SQL = """
SELECT domain_id, record_type, value, min(run_id) AS first_run, max(run_id) AS last_run,
       count(DISTINCT run_id) AS runs_seen, min(collected_at) AS first_seen_at
FROM dns_records GROUP BY domain_id, record_type, value
"""


def record_lifetimes(records: DataFrame) -> DataFrame:
    """First and last run of every (domain, type, value), and in how many runs it was seen."""
    per_run = records.groupBy(*TRIPLE, "run_id").agg(F.min("collected_at").alias("_first"))
    return per_run.groupBy(*TRIPLE).agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count("*").alias("runs_seen"),
        F.min("_first").alias("first_seen_at"),
    )


VALUE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT domain_id, record_type, value, run_id FROM dns_records),
g AS (
  SELECT *, run_id - row_number() OVER (PARTITION BY domain_id, record_type, value ORDER BY run_id) AS grp
  FROM d)
SELECT domain_id, record_type, value, min(run_id) AS start_run, max(run_id) AS end_run,
       max(run_id) - min(run_id) + 1 AS runs
FROM g GROUP BY domain_id, record_type, value, grp
"""


def value_intervals(records: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive run numbers in which a value was present.

    Gaps and islands: within a value, run number minus its rank is constant
    along an unbroken stretch.
    """
    runs = records.select(*TRIPLE, "run_id").distinct()
    w = Window.partitionBy(*TRIPLE).orderBy("run_id")
    return (
        runs.withColumn("_grp", F.col("run_id") - F.row_number().over(w))
        .groupBy(*TRIPLE, "_grp")
        .agg(F.min("run_id").alias("start_run"), F.max("run_id").alias("end_run"))
        .select(
            *TRIPLE,
            "start_run",
            "end_run",
            (F.col("end_run") - F.col("start_run") + 1).alias("runs"),
        )
    )


FLAPPING_LOOKUPS_SQL = """
WITH d AS (
  SELECT domain_id, record_type, run_id,
         coalesce(bool_or(status IN ('ok', 'noanswer')), false) AS good
  FROM resolution_log GROUP BY domain_id, record_type, run_id),
w AS (
  SELECT *, lag(good) OVER (PARTITION BY domain_id, record_type ORDER BY run_id) AS prev FROM d)
SELECT domain_id, record_type, count(*) AS runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> good) AS flips
FROM w GROUP BY domain_id, record_type
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> good) >= 2
"""


def flapping_lookups(log: DataFrame, min_flips: int = 2) -> DataFrame:
    """(domain, type) pairs whose outcome switches between good and bad at least ``min_flips`` times."""
    per_run = log.groupBy(*PAIR, "run_id").agg(
        F.coalesce(F.bool_or(~is_error("status")), F.lit(False)).alias("good")
    )
    w = Window.partitionBy(*PAIR).orderBy("run_id")
    flips = per_run.withColumn("_prev", F.lag("good").over(w))
    return (
        flips.groupBy(*PAIR)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("good"))).alias("flips"),
        )
        .filter(F.col("flips") >= min_flips)
    )


NEW_DOMAINS_PER_RUN_SQL = """
WITH d AS (SELECT DISTINCT domain_id, run_id FROM resolution_log),
f AS (SELECT domain_id, min(run_id) AS first_run FROM d GROUP BY domain_id)
SELECT t.run_id, coalesce(n.new_domains, 0) AS new_domains, t.total_domains
FROM (SELECT run_id, count(*) AS total_domains FROM d GROUP BY run_id) t
LEFT JOIN (SELECT first_run AS run_id, count(*) AS new_domains FROM f GROUP BY first_run) n USING (run_id)
"""


def new_domains_per_run(log: DataFrame) -> DataFrame:
    """Domains looked up for the first time in each run, and all domains of the run."""
    pairs = log.select("domain_id", "run_id").distinct()
    first = (
        pairs.groupBy("domain_id")
        .agg(F.min("run_id").alias("run_id"))
        .groupBy("run_id")
        .agg(F.count("*").alias("new_domains"))
    )
    total = pairs.groupBy("run_id").agg(F.count("*").alias("total_domains"))
    return total.join(first, "run_id", "left").select(
        "run_id",
        F.coalesce("new_domains", F.lit(0)).cast("bigint").alias("new_domains"),
        "total_domains",
    )


DOMAIN_LIFECYCLE_SQL = """
SELECT d.id, d.name, min(l.run_id) AS first_run, max(l.run_id) AS last_run,
       min(l.run_id) FILTER (WHERE l.status = 'ok') AS first_ok_run,
       max(l.run_id) FILTER (WHERE l.status = 'ok') AS last_ok_run,
       count(DISTINCT l.run_id) AS runs
FROM domains d LEFT JOIN resolution_log l ON l.domain_id = d.id
GROUP BY d.id, d.name
"""


def domain_lifecycle(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Per registered domain: first and last run looked up and with success, and run count."""
    ok_run = F.when(F.col("status") == "ok", F.col("run_id"))
    per_run = log.groupBy("domain_id", "run_id").agg(F.max(ok_run).alias("_ok_run"))
    per_domain = per_run.groupBy("domain_id").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.min("_ok_run").alias("first_ok_run"),
        F.max("_ok_run").alias("last_ok_run"),
        F.count("*").alias("runs"),
    )
    return (
        domains.select("id", "name")
        .join(per_domain, domains["id"] == per_domain["domain_id"], "left")
        .select(
            "id",
            "name",
            "first_run",
            "last_run",
            "first_ok_run",
            "last_ok_run",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        )
    )


STANDARD_TYPES = ("A", "AAAA", "MX", "TXT", "NS", "CNAME")

LATEST_STATUS_MATRIX_SQL = """
WITH j AS (
  SELECT d.name, l.record_type, l.status, l.run_id, l.resolved_at, l.id
  FROM resolution_log l JOIN domains d ON d.id = l.domain_id),
t AS (
  SELECT name, record_type, arg_max(status, (run_id, resolved_at, id)) AS status
  FROM j GROUP BY name, record_type)
SELECT name,
       max(status) FILTER (WHERE record_type = 'A') AS a,
       max(status) FILTER (WHERE record_type = 'AAAA') AS aaaa,
       max(status) FILTER (WHERE record_type = 'MX') AS mx,
       max(status) FILTER (WHERE record_type = 'TXT') AS txt,
       max(status) FILTER (WHERE record_type = 'NS') AS ns,
       max(status) FILTER (WHERE record_type = 'CNAME') AS cname
FROM t GROUP BY name
"""


def latest_status_matrix(domains: DataFrame, log: DataFrame) -> DataFrame:
    """One row per looked-up domain with the latest status of each standard type side by side.

    Latest is the largest run, then the latest ``resolved_at``, then the
    larger id. The log is first reduced to the latest row per (domain, type).
    """
    order = F.struct("run_id", "resolved_at", "id")
    w = Window.partitionBy(*PAIR).orderBy(F.desc("run_id"), F.desc("resolved_at"), F.desc("id"))
    latest = (
        log.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("domain_id", "record_type", "status", order.alias("_order"))
    )
    named = latest.join(
        domains.select(F.col("id").alias("domain_id"), "name"), "domain_id"
    )
    cells = [
        F.max_by(
            F.when(F.col("record_type") == t, F.col("status")),
            F.when(F.col("record_type") == t, F.col("_order")),
        ).alias(t.lower())
        for t in STANDARD_TYPES
    ]
    return named.groupBy("name").agg(*cells)


DEDUPE_RECORDS_SQL = """
SELECT id, run_id, domain_id, record_type, value, ttl, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, domain_id, record_type, value ORDER BY id) AS rn
  FROM dns_records)
WHERE rn = 1
"""


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (run, domain, type, value), keeping the row with the smallest id.

    Within one lookup a value is never answered twice, so every removed row
    comes from a lookup written twice. Uses fixed-width ``min_by`` buffers,
    so the aggregation stays hash-based with a map-side partial step.
    """
    return records.groupBy("run_id", "domain_id", "record_type", "value").agg(
        F.min("id").alias("id"),
        F.min_by("ttl", "id").alias("ttl"),
        F.min_by("collected_at", "id").alias("collected_at"),
    ).select("id", "run_id", "domain_id", "record_type", "value", "ttl", "collected_at")


RUN_SNAPSHOT_SQL = "SELECT * FROM dns_records WHERE run_id = 19"


def run_snapshot(fact: DataFrame, run_id: int) -> DataFrame:
    """Rows of one run, identified by ``run_id`` and never by timestamps.

    On a store partitioned by run this reads only that run's files.
    """
    return fact.filter(F.col("run_id") == F.lit(run_id).cast("bigint"))
