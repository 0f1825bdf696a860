"""Integrity and data-quality checks of the store.

Parquet enforces no key or reference rule, so these return the rows that break
them instead of rejecting writes. One scan per fact table checks for NULLs and
looks up both parents. Only the search for repeated ids shuffles the facts by id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.functions.status import is_error

# Columns allowed to be NULL; every other stored column must be filled.
NULLABLE = {"runs": ("finished_at",), "dns_records": ("ttl",)}


def _broken_rows(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """NULL columns and missing parents of every row; ``parents`` has the ids that a column may refer to."""
    null = [F.when(F.col(c).isNull(), F.struct(F.lit("null_column").alias("rule"), F.lit(c).alias("detail")))
            for c in df.columns if c not in NULLABLE.get(table, ())]
    missing = []
    for column, ids in parents.items():
        known = ids.select(F.col("id").alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
        df = df.join(known, column, "left")
        rule = F.lit("missing_" + column.removesuffix("_id")).alias("rule")
        missing.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(),
                              F.struct(rule, F.col(column).cast("string").alias("detail"))))
    return (
        df.select(F.col("id").cast("string").alias("row_key"), F.explode(F.array_compact(F.array(*null, *missing))).alias("b"))
        .select(F.lit(table).alias("table_name"), "b.rule", "row_key", "b.detail")
    )


def _duplicates(table: str, df: DataFrame, column: str, rule: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.col(column).cast("string").alias("row_key"),
            F.lit(None).cast("string").alias("detail"),
        )
    )


INTEGRITY_AUDIT_SQL = """
SELECT 'runs' AS table_name, 'duplicate_id' AS rule, CAST(id AS VARCHAR) AS row_key, NULL AS detail
  FROM runs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'domains', 'duplicate_id', CAST(id AS VARCHAR), NULL
  FROM domains WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'dns_records', 'duplicate_id', CAST(id AS VARCHAR), NULL
  FROM dns_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'resolution_log', 'duplicate_id', CAST(id AS VARCHAR), NULL
  FROM resolution_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'domains', 'duplicate_name', name, NULL
  FROM domains WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'runs', 'null_column', CAST(id AS VARCHAR), c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END,
                     CASE WHEN started_at IS NULL THEN 'started_at' END]) AS c FROM runs) WHERE c IS NOT NULL
UNION ALL SELECT 'domains', 'null_column', CAST(id AS VARCHAR), c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
                     CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM domains) WHERE c IS NOT NULL
UNION ALL SELECT 'dns_records', 'null_column', CAST(id AS VARCHAR), c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN run_id IS NULL THEN 'run_id' END,
                     CASE WHEN domain_id IS NULL THEN 'domain_id' END,
                     CASE WHEN record_type IS NULL THEN 'record_type' END,
                     CASE WHEN value IS NULL THEN 'value' END,
                     CASE WHEN collected_at IS NULL THEN 'collected_at' END]) AS c FROM dns_records)
  WHERE c IS NOT NULL
UNION ALL SELECT 'resolution_log', 'null_column', CAST(id AS VARCHAR), c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN run_id IS NULL THEN 'run_id' END,
                     CASE WHEN domain_id IS NULL THEN 'domain_id' END,
                     CASE WHEN record_type IS NULL THEN 'record_type' END,
                     CASE WHEN status IS NULL THEN 'status' END,
                     CASE WHEN resolved_at IS NULL THEN 'resolved_at' END]) AS c FROM resolution_log)
  WHERE c IS NOT NULL
UNION ALL SELECT 'dns_records', 'missing_run', CAST(id AS VARCHAR), CAST(run_id AS VARCHAR)
  FROM dns_records f WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.id = f.run_id)
UNION ALL SELECT 'resolution_log', 'missing_run', CAST(id AS VARCHAR), CAST(run_id AS VARCHAR)
  FROM resolution_log f WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.id = f.run_id)
UNION ALL SELECT 'dns_records', 'missing_domain', CAST(id AS VARCHAR), CAST(domain_id AS VARCHAR)
  FROM dns_records f WHERE domain_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM domains d WHERE d.id = f.domain_id)
UNION ALL SELECT 'resolution_log', 'missing_domain', CAST(id AS VARCHAR), CAST(domain_id AS VARCHAR)
  FROM resolution_log f WHERE domain_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM domains d WHERE d.id = f.domain_id)
"""


def integrity_audit(runs: DataFrame, domains: DataFrame, records: DataFrame, log: DataFrame) -> DataFrame:
    """Every row that breaks a key, uniqueness, not-null or reference rule.

    Rules: ``duplicate_id`` (one row per repeated id), ``duplicate_name``
    (per repeated domain name), ``null_column`` (per row and column, detail
    is the column), ``missing_run`` and ``missing_domain`` (per fact row,
    detail is the missing id). A NULL foreign key is a ``null_column``
    violation only. Clean tables give no rows.
    """
    tables = {"runs": runs, "domains": domains, "dns_records": records, "resolution_log": log}
    parts = [_duplicates(t, df, "id", "duplicate_id") for t, df in tables.items()]
    parts.append(_duplicates("domains", domains, "name", "duplicate_name"))
    parts += [_broken_rows(t, df, {}) for t, df in (("runs", runs), ("domains", domains))]
    parts += [_broken_rows(t, tables[t], {"run_id": runs, "domain_id": domains}) for t in ("dns_records", "resolution_log")]
    return reduce(DataFrame.unionByName, parts)


OUT_OF_WINDOW_ROWS_SQL = """
WITH f AS (
  SELECT 'resolution_log' AS table_name, id, run_id, resolved_at AS ts FROM resolution_log
  UNION ALL SELECT 'dns_records', id, run_id, collected_at FROM dns_records)
SELECT f.table_name, f.id, f.run_id, f.ts,
       CASE WHEN f.ts < r.started_at THEN (epoch_us(r.started_at) - epoch_us(f.ts)) // 1000000
            ELSE (epoch_us(f.ts) - epoch_us(r.finished_at)) // 1000000 END AS seconds_outside
FROM f JOIN runs r ON r.id = f.run_id
WHERE f.ts < r.started_at OR (r.finished_at IS NOT NULL AND f.ts > r.finished_at)
"""


def out_of_window_rows(runs: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Fact rows stamped before their run started or after it finished.

    ``seconds_outside`` is the whole seconds, truncated, to the violated edge.
    Rows of unknown runs are ignored. ``runs`` has one row per job execution,
    so the join is planned as a broadcast once its size is known.
    """
    window = runs.select(F.col("id").alias("run_id"), "started_at", "finished_at")
    facts = log.select(
        F.lit("resolution_log").alias("table_name"), "id", "run_id", F.col("resolved_at").alias("ts")
    ).unionByName(
        records.select(
            F.lit("dns_records").alias("table_name"), "id", "run_id", F.col("collected_at").alias("ts")
        )
    )
    early = F.col("ts") < F.col("started_at")
    late = F.col("finished_at").isNotNull() & (F.col("ts") > F.col("finished_at"))
    micros = F.when(
        early, F.unix_micros("started_at") - F.unix_micros("ts")
    ).otherwise(F.unix_micros("ts") - F.unix_micros("finished_at"))
    return (
        facts.join(window, "run_id")
        .filter(early | late)
        .select("table_name", "id", "run_id", "ts", F.floor(micros / 1_000_000).cast("bigint").alias("seconds_outside"))
    )


DOMAINS_WITHOUT_RECORDS_SQL = """
SELECT id, name FROM domains d
WHERE NOT EXISTS (SELECT 1 FROM dns_records r WHERE r.domain_id = d.id)
"""


def domains_without_records(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Registered domains that never produced an answer row."""
    seen = records.select(F.col("domain_id").alias("id")).distinct()
    return domains.select("id", "name").join(seen, "id", "left_anti")


UNLOOKED_DOMAINS_SQL = """
SELECT id, name, created_at FROM domains d
WHERE NOT EXISTS (SELECT 1 FROM resolution_log l WHERE l.domain_id = d.id)
"""


def unlooked_domains(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Registered domains with no lookup in the log, such as those of a crashed run."""
    seen = log.select(F.col("domain_id").alias("id")).distinct()
    return domains.select("id", "name", "created_at").join(seen, "id", "left_anti")


MISSING_RECORD_TYPES_SQL = """
SELECT t.record_type FROM (VALUES ('A'), ('AAAA'), ('MX'), ('TXT'), ('NS'), ('CNAME')) t(record_type)
WHERE NOT EXISTS (SELECT 1 FROM dns_records r WHERE r.record_type = t.record_type)
"""


def missing_record_types(records: DataFrame, expected=("A", "AAAA", "MX", "TXT", "NS", "CNAME")) -> DataFrame:
    """Expected record types with no answer row at all, compared exactly."""
    spark = records.sparkSession
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(expected)], "record_type string")
    present = records.select("record_type").distinct()
    return wanted.join(present, "record_type", "left_anti")


FAILED_LOOKUPS_SQL = """
SELECT * FROM resolution_log WHERE status NOT IN ('ok', 'noanswer') OR status IS NULL
"""


def failed_lookups(log: DataFrame) -> DataFrame:
    """Every log row counted as an error: all statuses but ``ok`` and ``noanswer``."""
    return log.filter(is_error("status"))


SUCCESS_RATE_SQL = """
SELECT d.name, count(*) AS lookups,
       count(*) FILTER (WHERE l.status NOT IN ('ok', 'noanswer') OR l.status IS NULL) AS errors,
       (count(*) - count(*) FILTER (WHERE l.status NOT IN ('ok', 'noanswer') OR l.status IS NULL))
         / count(*) AS success_rate
FROM resolution_log l JOIN domains d ON d.id = l.domain_id
GROUP BY d.name
"""


def success_rate(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Share of each registered domain's lookups that were not errors."""
    per_id = log.groupBy("domain_id").agg(
        F.count("*").alias("_n"), F.count_if(is_error("status")).alias("_e")
    )
    return (
        per_id.join(domains.select(F.col("id").alias("domain_id"), "name"), "domain_id")
        .groupBy("name")
        .agg(F.sum("_n").alias("lookups"), F.sum("_e").alias("errors"))
        .select(
            "name",
            "lookups",
            "errors",
            ((F.col("lookups") - F.col("errors")) / F.col("lookups")).alias("success_rate"),
        )
    )


DOMAIN_LOOKUP_REPORT_SQL = """
SELECT d.name, l.record_type,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'noanswer') AS noanswer,
       count(*) FILTER (WHERE status = 'nxdomain') AS nxdomain,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('ok', 'noanswer', 'nxdomain', 'timeout', 'error'))
         AS other,
       count(*) AS total
FROM resolution_log l JOIN domains d ON d.id = l.domain_id
GROUP BY d.name, l.record_type
"""


def domain_lookup_report(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Per registered domain and type, the count of each outcome over all runs, pivoted."""
    from dnstrail.schemas import STATUSES

    counts = [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    other = F.count_if(F.coalesce(~F.col("status").isin(*STATUSES), F.lit(True))).alias("other")
    per_id = log.groupBy("domain_id", "record_type").agg(*counts, other, F.count("*").alias("total"))
    cols = list(STATUSES) + ["other", "total"]
    return (
        per_id.join(domains.select(F.col("id").alias("domain_id"), "name"), "domain_id")
        .groupBy("name", "record_type")
        .agg(*[F.sum(c).alias(c) for c in cols])
    )
