"""Repairing a store and alerts for silent runs, on worked examples and against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from conftest import spark_rows

from dnstrail import schemas
from dnstrail.plans import jobs, repair
from dnstrail.sources.store import Store

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def test_repair_of_a_worked_example(spark, tmp_path):
    source, target = Store(spark, str(tmp_path / "in")), Store(spark, str(tmp_path / "out"))
    source.append("run_starts", spark.createDataFrame([(1, T0, T0)], schemas.RUNS))
    source.append("domains", spark.createDataFrame([(5, "a.", T0), (3, "a.", T0), (4, "b.", T0)], schemas.DOMAINS))
    log = [(1, 1, 5, "A", "timeout"), (2, 1, 3, "A", "ok"), (3, 1, 3, "A", "ok"), (4, 9, 3, "A", "ok"), (5, 1, 8, "A", "ok"),
           (6, 1, 4, "A", "error"), (7, 1, 4, "A", "error"), (8, 1, 4, "a", "error")]
    source.append("resolution_log", spark.createDataFrame([(*r, T0) for r in log], schemas.RESOLUTION_LOG))
    records = [(1, 1, 5, "A", "x", 5), (2, 1, 3, "A", "x", None), (3, 1, 3, "A", "X", 5), (4, 9, 8, "A", "x", 5)]
    source.append("dns_records", spark.createDataFrame([(*r, T0) for r in records], schemas.DNS_RECORDS))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in repair.repair_store(source, target).collect()}
    assert got == {
        ("resolution_log", 1): (3, "repeated"), ("resolution_log", 2): (3, "kept"), ("resolution_log", 3): (3, "repeated"),
        ("resolution_log", 4): (3, "missing_run"), ("resolution_log", 5): (8, "missing_domain"), ("resolution_log", 6): (4, "kept"),
        ("resolution_log", 7): (4, "repeated"), ("resolution_log", 8): (4, "kept"),
        ("dns_records", 1): (3, "kept"), ("dns_records", 2): (3, "repeated"), ("dns_records", 3): (3, "kept"),
        ("dns_records", 4): (8, "missing_run")}
    assert sorted(r["id"] for r in target.table("domains").collect()) == [3, 4]
    left_out = spark.read.parquet(target.path("quarantine/repair/domains")).collect()
    assert [(r["id"], r["reason"]) for r in left_out] == [(5, "double_name")]


def test_a_repaired_store_needs_no_repair(spark, odd, tmp_path):
    clean, again = Store(spark, str(tmp_path / "clean")), Store(spark, str(tmp_path / "again"))
    first = repair.repair_store(Store(spark, odd), clean).groupBy("outcome").count().collect()
    assert len(first) > 2
    assert {r["outcome"] for r in repair.repair_store(clean, again).select("outcome").distinct().collect()} == {"kept"}
    assert again.table("dns_records").count() == clean.table("dns_records").count()


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def plain_silence(runs, rows, now):
    """Go through each run's signs of life in order."""
    signs, out = defaultdict(list), {}
    for run, t in rows:
        signs[run].append(t)
    for run, begin, end in runs:
        end = min(end or now, now)
        inside = sorted(t for t in signs[run] if begin <= t <= end)
        for sign, following in zip([begin, *inside], [*inside, end]):
            if following - sign > dt.timedelta(minutes=30):
                out[run] = (sign, sum(t <= sign for t in inside))
                break
    return sorted((run, *alert) for run, alert in out.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silent_runs_of_a_stored_log(spark, data_dir, folder):
    store = Store(spark, f"{data_dir}/{folder}")
    rows = spark_rows(store.table("resolution_log").select("run_id", "resolved_at"))
    want = plain_silence(spark_rows(store.runs().select("id", "started_at", "finished_at")), rows, dt.datetime.now())
    assert sorted(spark_rows(jobs.stream_silent_runs(spark, f"{data_dir}/{folder}"))) == want
