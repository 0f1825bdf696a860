"""Silver parsing, run-partitioned rewrites and the report suite."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.operators.infra import parse_records, spf_policy
from dnstrail.plans import layout, suite
from dnstrail.sources.store import Store


def test_parse_mx_and_txt_edge_cases(spark):
    rows = [
        (1, "MX", "10 mx1.host.example."),
        (2, "MX", "0 ."),
        (3, "MX", "mx-without-priority"),
        (4, "MX", "99999999999 big.example."),
        (5, "TXT", '"v=spf1 include:_spf.x.example ~all"'),
        (6, "TXT", '"part1" "part2"'),
        (7, "TXT", '""'),
        (8, "TXT", "no quotes"),
        (9, "mx", "10 lower.example."),
        (10, "A", "192.0.2.1"),
    ]
    df = spark.createDataFrame(
        [(i, 1, 1, t, v, 60, None) for i, t, v in rows], schemas.DNS_RECORDS
    )
    got = {r[0]: r[3:] for r in spark_rows(parse_records(df))}
    assert got[1] == (10, "mx1.host.example.", None)
    assert got[2] == (0, ".", None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, "big.example.", None)
    assert got[5] == (None, None, "v=spf1 include:_spf.x.example ~all")
    assert got[6] == (None, None, "part1part2")
    assert got[7] == (None, None, "")
    assert got[8] == (None, None, None)
    assert got[9] == (None, None, None)
    assert got[10] == (None, None, None)


def test_spf_policy_counts_distinct_values(spark):
    t = None
    records = spark.createDataFrame(
        [
            (1, 1, 1, "TXT", '"v=spf1 -all"', 60, t),
            (2, 1, 1, "TXT", '"v=spf1 " "include:x ~all"', 60, t),
            (3, 1, 1, "TXT", '"google-site-verification=abc"', 60, t),
            (4, 1, 2, "TXT", '"V=SPF1 mx ?all"', 60, t),
            (5, 1, 3, "TXT", '"v=spf10 -all"', 60, t),
        ],
        schemas.DNS_RECORDS,
    )
    log = spark.createDataFrame(
        [(i, 1, d, "TXT", "ok", t) for i, d in enumerate([1, 2, 3], 1)], schemas.RESOLUTION_LOG
    )
    assert sorted(spark_rows(spf_policy(log, records))) == [(1, 2, "-all"), (2, 1, "?all")]


def test_rewriting_one_run_replaces_only_its_rows(spark, tmp_path, small):
    source = Store(spark, small)
    target = Store(spark, str(tmp_path / "by-run"))
    log, recs = source.table("resolution_log"), source.table("dns_records")
    back = layout.partition_store_by_run(target, log, recs)
    assert back.count() == log.count() + recs.count()
    before = target.table("dns_records").filter("run_id <> 19").orderBy("id").collect()
    layout.rewrite_run(target, "dns_records", recs.filter(F.col("record_type") == "NS"), 19)
    after = target.table("dns_records")
    assert after.filter("run_id <> 19").orderBy("id").collect() == before
    assert {r.record_type for r in after.filter("run_id = 19").collect()} == {"NS"}
    assert after.filter("run_id = 19").count() == recs.filter("run_id = 19 AND record_type = 'NS'").count()


def test_report_suite_on_an_empty_store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "empty"))
    out = suite.run_reports(store, str(tmp_path / "reports"))
    assert sorted(spark_rows(out)) == sorted((name, 0, False) for name in suite.reports.REPORTS)


def test_report_suite_goes_on_after_a_failure(spark, tmp_path, small):
    store = Store(spark, small)
    names = ("record_count_by_type", "no_such_report", "ipv6_readiness")
    rows = dict((r[0], r[1:]) for r in spark_rows(suite.run_reports(store, str(tmp_path / "r"), names)))
    assert rows["no_such_report"] == (None, True)
    assert rows["record_count_by_type"][1] is False and rows["record_count_by_type"][0] > 0
    assert rows["ipv6_readiness"] == (store.table("domains").count(), False)
