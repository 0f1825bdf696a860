"""Stored summaries and validity intervals give what a scan of all facts gives, also after late rows and reruns."""

from __future__ import annotations

import random

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from dnstrail.operators import history, reports
from dnstrail.plans import intervals, jobs, summaries
from dnstrail.sources.store import Store

FACTS = ["dns_records", "resolution_log"]


def full_scan(store):
    """The figures of the six reports, each computed from all facts."""
    domains, records, log = (store.table(t) for t in ("domains", *FACTS))
    tables = {
        "record_count_by_type": reports.record_count_by_type(records),
        "records_per_domain": reports.records_per_domain(domains, records),
        "shared_nameservers": reports.shared_nameservers(domains, records).drop("domains"),
        "ipv6_readiness": reports.ipv6_readiness(domains, records),
        "ttl_by_domain": reports.ttl_by_domain(domains, records),
    }
    out = [(report, row[0], measure, None if value is None else float(value)) for report, df in tables.items()
           for row in df.collect() for measure, value in zip(df.columns[1:], row[1:])]
    return sorted(out + [("resolution_outcomes", r["name"], r["status"], float(r["attempts"]))
                         for r in reports.resolution_outcomes(domains, log).collect()], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_equal_a_full_scan(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert sorted(spark_rows(jobs.report_summaries(spark, root)), key=repr) == full_scan(Store(spark, root))


def test_a_new_run_costs_only_its_own_facts(spark, small, tmp_path):
    source, store = Store(spark, small), Store(spark, str(tmp_path))
    store.copy_from(source, ["domains"])
    for name in FACTS:
        store.append(name, source.table(name).filter("run_id < 18"))
    summaries.summarise_runs(store)
    store.append("dns_records", source.table("dns_records").filter("run_id >= 18"))
    store.append("resolution_log", source.table("resolution_log").filter("run_id >= 18"))
    store.append("dns_records", source.table("dns_records").filter("run_id = 3").limit(5))  # late rows
    summaries.summarise_runs(store, [19])
    summaries.summarise_runs(store, [3, 18])
    summaries.summarise_runs(store, [19])
    for name in FACTS:  # of older runs, nothing but the summaries is needed
        assert store.table(name).filter("run_id < 18").count()
    want = full_scan(store)
    bare = Store(spark, str(tmp_path))
    bare.table = lambda name: source.table("domains") if name == "domains" else pytest.fail(f"{name} was read")
    assert sorted(spark_rows(summaries.report_figures(bare)), key=repr) == want


def test_distinct_values_from_merged_sketches(spark, small, tmp_path):
    store = Store(spark, str(tmp_path), base=Store(spark, small))
    summaries.summarise_runs(store)
    exact = {r[0]: r[1] for r in store.table("dns_records").groupBy("record_type").agg(F.countDistinct("value")).collect()}
    found = dict(summaries.distinct_values(store).collect())
    assert found.keys() == exact.keys() and all(abs(found[t] - n) <= 0.05 * n + 1 for t, n in exact.items())


def random_history(seed):
    """Made-up lookups: log rows and answers of a few pairs over eight runs, with failures and gaps."""
    pick, log, records = random.Random(seed), [], []
    for domain in range(12):
        for kind in ("A", "NS"):
            for run in range(1, 9):
                status = pick.choice(["ok"] * 4 + ["timeout", "error", "noanswer", "nxdomain", None])
                if status:
                    log.append((len(log), run, domain, kind, status, None))
                if status == "ok":
                    records += [(len(records) + i, run, domain, kind, v, 60, None) for i, v in enumerate(pick.choices("uvwUV", k=3))]
    return log, records


def stored(spark, path, log, records):
    store = Store(spark, str(path))
    schemas = [Store(spark, str(path / "none")).table(t).schema for t in ("resolution_log", "dns_records")]
    for name, rows, schema in zip(("resolution_log", "dns_records"), (log, records), schemas):
        store.append(name, spark.createDataFrame(rows, schema))
    return store


def test_intervals_give_the_state_after_every_run(spark, tmp_path):
    log, records = random_history(1)
    store = stored(spark, tmp_path, log, records)
    intervals.build(store)
    for run in range(1, 9):
        until = [store.table(t).filter(F.col("run_id") <= run) for t in ("resolution_log", "dns_records")]
        assert sorted(map(tuple, intervals.as_of(store, run).collect())) == sorted(
            tuple(r)[:3] for r in history.current_records(*until).collect())
    every = intervals.read(store).collect()
    assert len({tuple(r)[:4] for r in every}) == len(every)
    assert sorted(map(repr, every)) == sorted(map(repr, intervals.answer_intervals(
        store.table("resolution_log"), store.table("dns_records")).select(intervals.read(store).columns).collect()))


def test_intervals_grow_run_by_run(spark, tmp_path):
    log, records = random_history(2)
    whole = stored(spark, tmp_path / "whole", log, records)
    intervals.build(whole)
    store = stored(spark, tmp_path / "grown", [r for r in log if r[1] < 6], [r for r in records if r[1] < 6])
    intervals.build(store)
    for run in (6, 7, 7, 8):  # a repeated run replaces itself
        now = stored(spark, tmp_path / f"only-{run}", [r for r in log if r[1] == run], [r for r in records if r[1] == run])
        now.path = store.path  # facts of this run alone, intervals of the grown store
        table = now.table
        now.table = lambda name, run=run: Store(spark, str(tmp_path / f"only-{run}")).table(name)
        intervals.add_run(now, run)
        now.table = table
    assert sorted(map(repr, intervals.read(store).collect())) == sorted(map(repr, intervals.read(whole).collect()))
    with pytest.raises(ValueError):
        intervals.add_run(store, 7)
