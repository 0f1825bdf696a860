"""The integrity audit and the time-window check on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.operators.quality import integrity_audit, out_of_window_rows

T0 = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)


def test_each_rule_finds_its_row(spark):
    """Made-up tables with one violation of every rule."""
    runs = spark.createDataFrame([(1, T0, None), (2, None, T0), (2, T0, T0)], schemas.RUNS)
    domains = spark.createDataFrame([(1, "a.test", T0), (2, "a.test", T0)], schemas.DOMAINS)
    records = spark.createDataFrame(
        [(1, 1, 1, "A", "x", None, T0), (2, 7, 1, "A", "x", 5, T0), (3, None, 8, "A", "x", 5, T0)], schemas.DNS_RECORDS)
    log = spark.createDataFrame([(4, 1, 1, "A", "ok", T0), (4, 2, 2, "A", None, T0)], schemas.RESOLUTION_LOG)
    assert sorted(spark_rows(integrity_audit(runs, domains, records, log)), key=repr) == sorted([
        ("runs", "duplicate_id", "2", None),
        ("runs", "null_column", "2", "started_at"),
        ("domains", "duplicate_name", "a.test", None),
        ("dns_records", "missing_run", "2", "7"),
        ("dns_records", "null_column", "3", "run_id"),
        ("dns_records", "missing_domain", "3", "8"),
        ("resolution_log", "duplicate_id", "4", None),
        ("resolution_log", "null_column", "4", "status"),
    ], key=repr)


def test_rows_outside_their_run(spark):
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    runs = spark.createDataFrame([(1, T0, T0 + hour), (2, T0, None)], schemas.RUNS)
    log = spark.createDataFrame(
        [(1, 1, 1, "A", "ok", T0), (2, 1, 1, "A", "ok", T0 - 90 * second), (3, 2, 1, "A", "ok", T0 + 9 * hour),
         (4, 5, 1, "A", "ok", T0 - hour)], schemas.RESOLUTION_LOG)
    records = spark.createDataFrame([(1, 1, 1, "A", "x", 5, T0 + hour + 1.5 * second)], schemas.DNS_RECORDS)
    got = spark_rows(out_of_window_rows(runs, log, records).drop("ts"))
    assert sorted(got) == [("dns_records", 1, 1, 1), ("resolution_log", 2, 1, 90)]
