"""Staged lookups: resolving a work plan, validating it, and turning it into facts.

A staged row is one lookup of one (name, type) with its final status and its
answer list. Fact rows are derived only from staged rows that have been
written and read back, never from the lazy lookup plan itself: evaluating
that plan twice would ask the nameservers twice and could give different
answers to the log and to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.schemas import STATUSES


def stage_lookups(plan: DataFrame, resolver) -> DataFrame:
    """Give every planned (name, type) its final status and answers, with retry.

    Returns the plan's columns plus ``status``, ``records``, ``calls`` and
    ``resolved_at``. The result is lazy; persist it before deriving anything.
    """
    return resolver.resolve(plan)


FLATTEN_ANSWERS_SQL = """
SELECT run_id, domain_id, record_type, CAST(pos - 1 AS INTEGER) AS answer_pos,
       records[pos].value AS value, records[pos].ttl AS ttl
FROM (SELECT DISTINCT * FROM attempts WHERE status = 'ok') a,
     LATERAL (SELECT unnest(range(1, len(a.records) + 1)) AS pos)
"""


def flatten_answers(attempts: DataFrame) -> DataFrame:
    """One row per answer of every distinct ``ok`` staged lookup, in answer order.

    Exact copies of a staged row count once. An empty answer list gives no
    row (``posexplode``, not its outer form).
    """
    ok = attempts.filter(F.col("status") == "ok").dropDuplicates()
    return ok.select(
        "run_id",
        "domain_id",
        "record_type",
        F.posexplode("records").alias("answer_pos", "answer"),
    ).select(
        "run_id",
        "domain_id",
        "record_type",
        "answer_pos",
        F.col("answer.value").alias("value"),
        F.col("answer.ttl").alias("ttl"),
    )


def staged_problem(status="status", records="records"):
    """Why a staged row cannot be loaded, or NULL if it can.

    A status must be one of the five, ``ok`` must carry answers and every
    other status none.
    """
    s, r = F.col(status), F.col(records)
    n = F.coalesce(F.size(r), F.lit(0))
    return (
        F.when(s.isNull(), F.lit("null_status"))
        .when(~s.isin(*STATUSES), F.lit("unknown_status"))
        .when((s == "ok") & (n == 0), F.lit("ok_without_records"))
        .when((s != "ok") & (n > 0), F.lit("records_without_ok"))
    )


def split_staged(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct staged rows split into (valid, invalid with a ``reason``)."""
    distinct = attempts.dropDuplicates().withColumn("reason", staged_problem())
    valid = distinct.filter(F.col("reason").isNull()).drop("reason")
    invalid = distinct.filter(F.col("reason").isNotNull())
    return valid, invalid


LOAD_STAGED_RUN_SQL = """
SELECT DISTINCT run_id, domain_id, record_type, status, CAST(len(records) AS BIGINT) AS answers
FROM attempts
WHERE status IN ('ok', 'noanswer', 'nxdomain', 'timeout', 'error')
  AND ((status = 'ok' AND len(records) > 0) OR (status <> 'ok' AND len(records) = 0))
"""


def staged_outcomes(valid: DataFrame) -> DataFrame:
    """One row per valid staged lookup: its status and number of answers."""
    return valid.select(
        "run_id",
        "domain_id",
        "record_type",
        "status",
        F.size("records").cast("bigint").alias("answers"),
    )
