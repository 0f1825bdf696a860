"""Reports on a small hand-built history whose results were worked out by hand.

Covers a repeated member in the shared-nameserver list, a nameserver that
differs only by case, rounding at .5, an all-NULL TTL, a domain with no
records, an unfinished run and every lookup status.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.operators import history, reports, runs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def edge(spark):
    domains = spark.createDataFrame(
        [(1, "a.example", T0), (2, "b.example", T0), (3, "c.example", T0), (4, "dead.example", T0)],
        schemas.DOMAINS,
    )
    records = spark.createDataFrame(
        [
            (1, 1, 1, "A", "192.0.2.1", 60, T0),
            (2, 1, 1, "NS", "ns1.example.", 3600, T0),
            (3, 1, 2, "AAAA", "2001:db8::1", 60, T0),
            (4, 1, 2, "NS", "ns1.example.", 61, T0),
            (5, 1, 3, "NS", "NS1.example.", None, T0),
            (6, 2, 1, "A", "192.0.2.2", 30, T0),
            (7, 2, 1, "NS", "ns1.example.", 3600, T0),
        ],
        schemas.DNS_RECORDS,
    )
    cells = {
        (1, 1): ("ok", "noanswer", "ok"),
        (1, 2): ("timeout", "ok", "ok"),
        (1, 3): ("error", "noanswer", "ok"),
        (1, 4): ("nxdomain", "nxdomain", "nxdomain"),
        (2, 1): ("ok", "noanswer", "ok"),
    }
    rows, i = [], 0
    for (run_id, domain_id), statuses in cells.items():
        for rtype, status in zip(("A", "AAAA", "NS"), statuses):
            i += 1
            rows.append((i, run_id, domain_id, rtype, status, T0))
    log = spark.createDataFrame(rows, schemas.RESOLUTION_LOG)
    return domains, records, log


def test_record_count_by_type(edge):
    _, records, _ = edge
    assert spark_rows(reports.record_count_by_type(records)) == [("NS", 4), ("A", 2), ("AAAA", 1)]


def test_records_per_domain_keeps_zero(edge):
    domains, records, _ = edge
    assert spark_rows(reports.records_per_domain(domains, records)) == [
        ("a.example", 4), ("b.example", 2), ("c.example", 1), ("dead.example", 0)
    ]


def test_shared_nameservers_keeps_repeats_and_splits_case(edge):
    domains, records, _ = edge
    assert spark_rows(reports.shared_nameservers(domains, records)) == [
        ("ns1.example.", 2, ("a.example", "a.example", "b.example"))
    ]


def test_ipv6_readiness_counts_rows(edge):
    domains, records, _ = edge
    assert spark_rows(reports.ipv6_readiness(domains, records)) == [
        ("b.example", 1), ("a.example", 0), ("c.example", 0), ("dead.example", 0)
    ]


def test_ttl_by_domain_rounds_half_up_and_sorts_null_last(edge):
    domains, records, _ = edge
    assert spark_rows(reports.ttl_by_domain(domains, records)) == [
        ("b.example", 61.0, 60, 61),
        ("a.example", 1823.0, 30, 3600),
        ("c.example", None, None, None),
    ]


def test_resolution_outcomes(edge):
    domains, _, log = edge
    assert spark_rows(reports.resolution_outcomes(domains, log)) == [
        ("a.example", "noanswer", 2), ("a.example", "ok", 4), ("b.example", "ok", 2),
        ("b.example", "timeout", 1), ("c.example", "error", 1), ("c.example", "noanswer", 1),
        ("c.example", "ok", 1), ("dead.example", "nxdomain", 3),
    ]


def test_run_summary_counts_types_and_domains_apart(spark, capsys):
    """Repeated rows, null fields and a null run; no step holds every combination of domain and type."""
    rows = [(1, 1, "A", "ok"), (1, 1, "A", "ok"), (1, 1, "a", "error"), (1, 2, "A", None), (1, None, None, "ok"), (None, 3, "NS", "ok")]
    log = spark.createDataFrame([(i, *r, T0) for i, r in enumerate(rows)], "id int, run_id int, domain_id int, record_type string, status string, at timestamp")
    records = spark.createDataFrame([(1,), (1,), (2,), (None,)], "run_id int")
    found = runs.run_summary(log, records)
    assert set(spark_rows(found)) == {(1, 2, 2, 5, 2, 2), (None, 1, 1, 1, 0, 0)}
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_run_summary_counts_nxdomain_as_error(edge):
    _, records, log = edge
    got = {r[0]: (r[4], r[5]) for r in spark_rows(runs.run_summary(log, records))}
    assert got == {1: (5, 5), 2: (2, 0)}


def test_last_seen_and_current_records(edge):
    _, records, log = edge
    assert sorted(r[0] for r in spark_rows(history.last_seen(records))) == [1, 3, 4, 5, 6, 7]
    current = spark_rows(history.current_records(log, records))
    assert sorted((r[0], r[1], r[2]) for r in current) == [
        (1, "A", "192.0.2.2"), (1, "NS", "ns1.example."), (2, "AAAA", "2001:db8::1"),
        (2, "NS", "ns1.example."), (3, "NS", "NS1.example."),
    ]


def test_record_changes(edge):
    _, records, log = edge
    assert spark_rows(history.record_changes(log, records)) == [
        (1, "A", 2, 1, ("192.0.2.2",), ("192.0.2.1",))
    ]


def test_second_identical_run_doubles_counts(spark, edge):
    domains, records, _ = edge
    from pyspark.sql import functions as F

    again = records.withColumn("run_id", F.col("run_id") + 2).withColumn("id", F.col("id") + 100)
    twice = records.unionByName(again)
    once = dict(spark_rows(reports.records_per_domain(domains, records)))
    double = dict(spark_rows(reports.records_per_domain(domains, twice)))
    assert double == {k: 2 * v for k, v in once.items()}
    shared = spark_rows(reports.shared_nameservers(domains, twice))
    assert shared[0][1] == 2 and len(shared[0][2]) == 6


def test_low_ttl_domains(edge):
    """a.example has a mean of 1822.5, b.example of 60.5, which rounds to 61, and c.example has no TTL at all."""
    domains, records = edge[:2]
    assert spark_rows(reports.low_ttl_domains(domains, records, 300)) == [("b.example", 61.0, 60, 61)]
    assert [len(spark_rows(reports.low_ttl_domains(domains, records, most))) for most in (60, 61, 1823)] == [0, 1, 2]
