"""Merging another site's store, the feature table and a user's own SQL reports, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.operators.features import domain_run_features
from dnstrail.plans import ingest, jobs, merge
from dnstrail.sources.resolvers import ScriptedResolver
from dnstrail.sources.store import Store

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _log(spark, *rows):
    """Log rows from (id, run_id, domain_id, record_type, status)."""
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.RESOLUTION_LOG)


def _records(spark, *rows):
    """Answers from (id, run_id, domain_id, record_type, value, ttl)."""
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.DNS_RECORDS)


class Interrupted(Store):
    """A store in which one table cannot be appended to, as if the job had been stopped there."""

    refused = "resolution_log"

    def append(self, name, df):
        if name == self.refused:
            raise InterruptedError(name)
        super().append(name, df)


@pytest.mark.parametrize("refused", ["run_starts", "domains", "dns_records", "resolution_log", "loads"])
def test_no_id_is_given_twice_whatever_stops(spark, tmp_path, refused):
    """A load and a merge stop at some write; other jobs run in between; both are repeated. All rows are made up."""
    store, broken = Store(spark, str(tmp_path)), Interrupted(spark, str(tmp_path))
    broken.refused = refused
    site = {
        "runs": spark.createDataFrame([(1, T0, T0), (2, T0, T0)], schemas.RUNS),
        "domains": spark.createDataFrame([(1, "a.test", T0), (2, "new.test", T0), (3, "z.test", T0)], schemas.DOMAINS),
        "resolution_log": _log(spark, (5, 1, 1, "A", "ok"), (6, 2, 2, "A", "ok"), (7, 2, 3, "A", "nxdomain")),
        "dns_records": _records(spark, (3, 1, 1, "A", "1.1.1.1", 5), (9, 2, 2, "A", "2.2.2.2", 5)),
    }

    def daily(into, *names):
        scripted = [(n, "A", 1, "ok", [("9.9.9.9", 60)]) for n in names]
        responses = spark.createDataFrame(scripted, schemas.TABLES["lookup_responses"])
        targets = spark.createDataFrame([(n,) for n in names], schemas.TABLES["targets"])
        return ingest.ingest_run(into, targets, ScriptedResolver(responses), ["A"])

    daily(store, "a.test", "b.test")
    for stopped in (lambda: daily(broken, "a.test", "c.test"), lambda: merge.merge_store(broken, "two", site)):
        with pytest.raises(InterruptedError):
            stopped()
        daily(store, "new.test", "b.test")
    merged = merge.merge_store(store, "two", site).collect()
    daily(store, "a.test", "z.test")
    assert sorted(map(tuple, merge.merge_store(store, "two", site).collect())) == sorted(map(tuple, merged)) and len(merged) == 5
    names = {r["id"]: r["name"] for r in store.table("domains").collect()}
    assert len(set(names.values())) == len(names) == store.table("domains").count()
    assert {r["name"] for r in merged} == {"a.test", "new.test", "z.test"}
    for table in ("runs", "resolution_log", "dns_records"):
        ids = [r["id"] for r in store.table(table).collect()]
        assert len(ids) == len(set(ids))
    for r in merged:
        row = store.table(r["table_name"]).filter(F.col("id") == r["id"]).first()
        assert (row["run_id"], names[row["domain_id"]]) == (r["run_id"], r["name"])
    lookups = store.table("resolution_log").groupBy("run_id").count().collect()
    own_runs = {r["run_id"] for r in merged}
    assert sorted(r["count"] for r in lookups if r["run_id"] in own_runs) == [1, 2]
    assert all(r["count"] == 2 for r in lookups if r["run_id"] not in own_runs)


def test_merge_gives_new_ids_and_can_be_repeated(spark, tmp_path):
    store = Store(spark, str(tmp_path / "main"))
    store.append("run_starts", spark.createDataFrame([(4, T0, T0)], schemas.RUNS))
    store.append("domains", spark.createDataFrame([(7, "b.test", T0), (9, "b.test", T0)], schemas.DOMAINS))
    store.append("resolution_log", _log(spark, (10, 4, 7, "A", "ok")))
    store.append("dns_records", _records(spark, (20, 4, 7, "A", "x", 5)))
    other = {
        "runs": spark.createDataFrame([(3, T0, T0), (1, T0, None)], schemas.RUNS),
        "domains": spark.createDataFrame([(1, "c.test", T0), (2, "b.test", T0), (3, "a.test", T0)], schemas.DOMAINS),
        "resolution_log": _log(spark, (1, 1, 1, "A", "ok"), (2, 3, 2, "A", "ok"), (3, 3, 5, "A", "ok")),
        "dns_records": _records(spark, (1, 3, 3, "A", "y", 5), (2, 3, 3, "A", "y", 5), (3, 8, 3, "A", "y", 5)),
    }
    with pytest.raises(InterruptedError):
        merge.merge_store(Interrupted(spark, store.root), "two", other)
    want = [
        ("dns_records", 1, 21, 6, 10, "a.test"), ("dns_records", 2, 22, 6, 10, "a.test"),
        ("resolution_log", 1, 11, 5, 11, "c.test"), ("resolution_log", 2, 12, 6, 7, "b.test"),
    ]
    for _ in range(2):
        assert sorted(spark_rows(merge.merge_store(store, "two", other))) == want
        assert sorted(r.id for r in store.table("dns_records").collect()) == [20, 21, 22]
        assert sorted(r.id for r in store.table("resolution_log").collect()) == [10, 11, 12]
        assert sorted(r.id for r in store.runs().collect()) == [4, 5, 6]
        assert sorted(r.id for r in store.table("domains").collect()) == [7, 9, 10, 11]
    left_out = spark.read.parquet(store.path("quarantine/merges/site=two/resolution_log"))
    assert spark_rows(left_out.select("id", "reason")) == [(3, "missing_domain")]


def test_features_of_a_domain_that_stops(spark):
    log = _log(
        spark, (1, 1, 1, "A", "error"), (2, 2, 1, "A", "ok"), (3, 2, 1, "NS", "noanswer"), (4, 2, 1, "NS", "noanswer"),
        (5, 3, 1, "A", "ok"), (6, 3, 1, "NS", "ok"), (7, 5, 1, "A", "timeout"), (8, 3, 2, "NS", "ok"))
    records = _records(
        spark, (1, 2, 1, "A", "x", 9), (2, 3, 1, "A", "x", 7), (3, 3, 1, "NS", "n", None), (4, 3, 1, "NS", "n", None),
        (5, 3, 2, "NS", "n", None))
    assert sorted(spark_rows(domain_run_features(log, records))) == [
        (1, 1, 1, 0, 1, 0, 0, None, None, 0, None),
        (1, 2, 2, 1, 0, 1, 1, 9, 0, 0, False),
        (1, 3, 2, 2, 0, 2, 1, 7, 0, 2, True),
        (1, 5, 1, 0, 1, 0, 0, None, 1, 0, None),
        (2, 3, 1, 1, 0, 1, 1, None, 0, 2, None),
    ]


def test_sql_reports_only_read(spark, small):
    got = {r.title: r for r in jobs.sql_reports(spark, small).collect()}
    assert [t for t in got if got[t].failed] == ["broken", "drop"]
    assert got["names"].result_rows == Store(spark, small).table("domains").count()
    assert "no_such_column" in got["broken"].error and got["names"].error is None


def test_merging_the_second_site(spark, small):
    out = jobs.merge_stores(spark, small)
    assert out.count() == out.select("table_name", "id").distinct().count() > 0
    assert jobs.domain_run_features(spark, small).count() > 0
