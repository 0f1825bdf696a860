"""Replayed models, exposure, address ranges, lookalikes and survival, against plain versions and worked examples."""

from __future__ import annotations

import ipaddress
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dnstrail.operators import backtest, exposure, lookalikes, ranges, scorecards, survival
from dnstrail.operators.history import record_changes
from dnstrail.plans import jobs
from dnstrail.schemas import TABLES


def log_table(spark, rows):
    """Log rows from (run_id, domain_id, record_type, status)."""
    return spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], TABLES["resolution_log"])


def record_table(spark, rows):
    """Answers from (run_id, domain_id, record_type, value) and perhaps a TTL."""
    return spark.createDataFrame([(i, *r[:4], r[4] if len(r) > 4 else 60, None) for i, r in enumerate(rows)], TABLES["dns_records"])


# -- models learned run by run


def second_site(spark, data_dir):
    read = lambda n: spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet")
    return read("watch_log"), read("watch_records")


def test_stops_are_foreseen_without_looking_ahead(spark, data_dir):
    log, records = second_site(spark, data_dir)
    scored = backtest.stop_model_backtest(log, records).cache()
    flags = defaultdict(dict)
    for domain, run, ok in log.groupBy("domain_id", "run_id").agg(F.max(F.col("status") == "ok")).collect():
        flags[domain][run] = ok
    want, runs = {}, sorted({r for d in flags.values() for r in d})
    for domain, known in flags.items():
        mine = sorted(known)
        want |= {(a, domain): not known[b] for a, b in zip(mine, mine[1:]) if known[a] and a in runs[5:]}
    assert {(r["run_id"], r["domain_id"]): r["stopped"] for r in scored.collect()} == want
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    rows = scored.select(F.lit(1).alias("run_id"), F.col("stopped").alias("outcome"), F.col("score").alias("chance"))
    assert scorecards.ranking_by_run(rows).first()["area_under_roc"] > 0.7

    until = F.col("run_id") <= 12
    shuffled = log.withColumn("status", F.when(until, F.col("status")).otherwise(F.element_at(
        F.array(F.lit("ok"), F.lit("timeout")), (F.col("id") % 2 + 1).cast("int"))))
    other = backtest.stop_model_backtest(shuffled, records.filter(until))
    early = lambda df: {(r["run_id"], r["domain_id"]): round(r["score"], 12) for r in df.filter("run_id < 12").collect()}
    assert early(other) == early(scored)


def test_ranking_counts_pairs(spark):
    rows = [(1, 0.9, True), (1, 0.5, True), (1, 0.5, False), (1, 0.1, False), (2, 0.3, False)]
    got = scorecards.ranking_by_run(spark.createDataFrame(rows, "run_id bigint, chance double, outcome boolean"))
    assert sorted(map(tuple, got.collect())) == [(1, 4, 2, 3.5 / 4), (2, 1, 0, None)]


def test_budget_finds_more_changes_than_short_ttls(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log, records = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("resolution_log", "dns_records"))
    chosen = jobs.budgeted_lookups(spark, root).cache()
    pairs = {r[0]: r[1] for r in log.select("run_id", "domain_id", "record_type").distinct().groupBy("run_id").count().collect()}
    replayed = sorted(pairs)[5:]
    spent = {r["run_id"]: r["lookups"] for r in backtest.changes_found(chosen, log, records).collect()}
    assert spent == {run: pairs[run] // 20 for run in replayed}
    changed = {(r["run_id"], r["domain_id"], r["record_type"]) for r in record_changes(log, records).collect()}
    picked = chosen.collect()
    assert all(r["changed"] == ((r["run_id"], r["domain_id"], r["record_type"]) in changed) for r in picked)

    ttls = defaultdict(dict)
    for run, domain, kind, ttl in records.groupBy("run_id", "domain_id", "record_type").agg(F.min("ttl")).collect():
        ttls[domain, kind][run] = ttl
    by_ttl = 0
    asked = defaultdict(set)
    for r in log.select("run_id", "domain_id", "record_type").distinct().collect():
        asked[r[0]].add((r[1], r[2]))
    for run in replayed:
        def ttl_before(pair):
            earlier = [r for r in ttls[pair] if r < run]
            ttl = ttls[pair][max(earlier)] if earlier else None
            return (ttl is None, ttl or 0, pair)

        by_ttl += sum((run, *p) in changed for p in sorted(asked[run], key=ttl_before)[: pairs[run] // 20])
    assert sum(r["changed"] for r in picked) >= 1.5 * by_ttl


# -- exposure


def test_exposure_solves_its_equations(spark):
    pick = random.Random(2)
    edges = {(d, pick.choice(["A", "NS"]), f"v{pick.choice([0, 0, *range(60)])}") for d in range(120) for _ in range(pick.randint(1, 4))}
    edges |= {(d, "NS", v) for d in range(200, 230) for v in ("park1", "park2")} | {(300, "A", "alone"), (301, "A", "x"), (302, "A", "x")}
    suspects = [3, 50, 200, 201]
    got = {r["domain_id"]: r for r in exposure.spread(
        spark.createDataFrame(sorted(edges), "domain_id bigint, record_type string, value string"),
        spark.createDataFrame([(s,) for s in suspects], "domain_id bigint")).collect()}
    ids, values = sorted({e[0] for e in edges}), sorted({e[1:] for e in edges})
    has = np.zeros((len(ids), len(values)))
    for d, *v in edges:
        has[ids.index(d), values.index(tuple(v))] = 1
    mean = (has / has.sum(1, keepdims=True)) @ (has / has.sum(0)).T
    want = np.linalg.solve(np.eye(len(ids)) - mean / 2, np.isin(ids, suspects) / 2)
    assert sorted(got) == ids
    for i, x in zip(ids, want):
        assert got[i]["candidate"] == (i in suspects)
        assert got[i]["exposure"] == pytest.approx(x, abs=2e-8) and (got[i]["exposure"] >= 0.5 or i not in suspects)
    assert got[300]["exposure"] == got[301]["exposure"] == 0


def test_exposure_of_no_domains(spark):
    assert exposure.flux_exposure(record_table(spark, [])).collect() == []


# -- address ranges


def test_busy_ranges_match_a_plain_version(spark):
    pick = random.Random(3)
    v4 = lambda: f"{pick.choice([10, 10, 11, 200])}.{pick.randint(0, 2)}.{pick.randint(0, 30)}.{pick.randint(0, 9)}"
    v6 = lambda: f"2001:db8:{pick.choice('01'):s}:{pick.choice('0ab')}::{pick.randint(0, 40):x}"
    rows = [(1, d, "A", v4()) for d in range(900)] + [(2, d, "AAAA", v6()) for d in range(500)]
    rows += [(1, d, "A", "203.0.113.80") for d in range(300)] + [(3, 5, "A", "10.0.0.01"), (3, 6, "A", "::1"), (3, 6, "AAAA", "1.2.3.4")]
    rows += [(3, 7, "AAAA", "2001:DB8:0:0:0:0:0:1"), (3, 8, "AAAA", "::ffff:1.2.3.4"), (3, 9, "MX", "10.0.0.1"), (3, 9, "AAAA", "fe80::1%eth0")]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ranges.busy_address_ranges(record_table(spark, rows), share=0.02).collect()}
    want = {}
    for kind, parse, sizes in (("A", ipaddress.IPv4Address, (32, 24, 16, 8)), ("AAAA", ipaddress.IPv6Address, (128, 64, 48, 32))):
        held = set()
        for _, d, t, v in rows:
            if t == kind and "%" not in v:
                try:
                    held.add((d, int(parse(v))))
                except ValueError:
                    pass
        free, width = set(held), sizes[0]
        for bits in sizes:
            own, every = defaultdict(set), defaultdict(set)
            for found, into in ((free, own), (held, every)):
                for d, a in found:
                    into[a >> (width - bits)].add(d)
            busy = {p for p, ds in own.items() if len(ds) >= 0.02 * len({d for d, _ in held})}
            for p in busy:
                first = parse(p << (width - bits))
                want[kind, first.exploded, bits] = (len(own[p]), len(every[p]))
            free = {(d, a) for d, a in free if a >> (width - bits) not in busy}
    assert got == want and {k[0] for k in got} == {"A", "AAAA"} and len({k[2] for k in got}) >= 3


# -- lookalikes


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lookalikes_match_all_pairs(spark):
    pick = random.Random(4)
    names = {"", "a", "b", "é", "e", "😀", "aa", "aaa", "x" * 300, "x" * 299, "x" * 299 + "y"}
    names |= {"".join(pick.choices("abé.", k=pick.randint(1, 6))) for _ in range(250)}
    got = lookalikes.one_edit_apart(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b) for a in names for b in names if a < b and one_edit(a, b)}


def test_lookalikes_tell_who_is_registered(spark):
    targets = spark.createDataFrame([("Exmple.com.",), ("example.com",), (None,), ("exmple.com",)], "domain string")
    domains = spark.createDataFrame([(1, "example.com", None), (2, "example.co", None)], TABLES["domains"])
    got = {tuple(r) for r in lookalikes.lookalike_names(targets, domains).collect()}
    assert got == {("example.co", "example.com", True, True), ("example.com", "exmple.com", True, False)}


def test_lookalikes_are_not_gathered_on_the_driver(spark, tmp_path, capsys):
    """A short file of names is joined without a broadcast, as the entries made of them may be many."""
    spark.createDataFrame([("abc",), ("abd",)], "name string").write.parquet(f"{tmp_path}/names")
    domains = spark.read.parquet(f"{tmp_path}/names").select(F.lit(1).alias("id"), "name")
    lookalikes.lookalike_names(domains.select(F.col("name").alias("domain")), domains).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


# -- survival


def test_survival_of_a_worked_example(spark):
    """Of four domains on one host, one stops at age 1, one at age 2 and two are alive when last seen, at ages 1 and 3."""
    lives = {1: "no,ok,no,ok", 2: "ok,ok,no", 3: "ok,ok", 4: "ok,ok,ok,ok", 5: "no,no", 6: "ok"}
    log = [(run, d, "A", "ok" if s == "ok" else "nxdomain") for d, life in lives.items() for run, s in enumerate(life.split(","), 1)]
    log += [(1, 4, "NS", "timeout"), (2, 2, "A", "ok")]
    records = [(2, 1, "NS", "h."), (1, 2, "NS", "h."), (1, 2, "NS", "h."), (1, 3, "NS", "h."), (1, 4, "NS", "h."), (1, 4, "NS", "i."),
               (2, 4, "NS", "late."), (1, 6, "NS", "short."), (1, 5, "NS", "dead.")]
    got = survival.domain_survival(log_table(spark, log), record_table(spark, records)).orderBy("nameserver", "age").collect()
    assert [tuple(r)[:4] for r in got] == [("h.", 1, 4, 1), ("h.", 2, 2, 1), ("h.", 3, 1, 0), ("i.", 1, 1, 0), ("i.", 2, 1, 0), ("i.", 3, 1, 0)]
    assert [r["survival"] for r in got] == pytest.approx([0.75, 0.375, 0.375, 1, 1, 1])
