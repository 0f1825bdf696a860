"""Surrogate ids, approximate statistics and connected clusters against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from dnstrail.operators.components import connected_components, star_links
from dnstrail.operators.ids import assign_ids
from dnstrail.operators.sketches import approx_distinct_values, heavy_hitter_values, ttl_quantiles
from dnstrail.sources.store import Store


def test_assign_ids_dense_and_ordered(spark):
    names = [f"name-{i:05d}" for i in range(5000)]
    random.Random(7).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = assign_ids(df, ["name"], 101).collect()
    pairs = sorted((r["name"], r["id"]) for r in got)
    assert [i for _, i in pairs] == list(range(101, 5101))


def test_approx_distinct_within_five_percent(spark, small):
    records = Store(spark, small).table("dns_records")
    exact = {
        r[0]: (r[1], r[2])
        for r in records.groupBy("record_type")
        .agg(F.countDistinct("value"), F.countDistinct("domain_id"))
        .collect()
    }
    for r in approx_distinct_values(records).collect():
        v, d = exact[r["record_type"]]
        assert abs(r["distinct_values"] - v) <= 0.05 * v
        assert abs(r["distinct_domains"] - d) <= 0.05 * d
    assert set(exact) == {r["record_type"] for r in approx_distinct_values(records).collect()}


def test_ttl_quantiles_rank_error(spark, odd):
    records = Store(spark, odd).table("dns_records")
    ttls = {}
    for r in records.select("record_type", "ttl").collect():
        if r["ttl"] is not None:
            ttls.setdefault(r["record_type"], []).append(r["ttl"])
    for row in ttl_quantiles(records).collect():
        values = sorted(ttls.get(row["record_type"], []))
        n = len(values)
        assert row["rows"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_against_exact_counts(spark, odd):
    records = Store(spark, odd).table("dns_records")
    rows = records.select("value", "domain_id").distinct().collect()
    total = len({r["domain_id"] for r in rows})
    per_value = {}
    for r in rows:
        per_value.setdefault(r["value"], set()).add(r["domain_id"])
    got = {r["value"]: r["domains"] for r in heavy_hitter_values(records).collect()}
    must = {v for v, s in per_value.items() if len(s) >= 0.02 * total}
    assert must <= set(got)
    assert all(len(per_value[v]) >= 0.015 * total for v in got)
    assert all(abs(got[v] - len(per_value[v])) <= 0.005 * total for v in got)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for d, key in edges:
        find(d)
        if key in by_key:
            a, b = find(d), find(by_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = d
    return {d: find(d) for d in parent}


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_settle(spark, order):
    """A chain of 1,000 nodes is one component, whatever the order of its ids."""
    nodes = list(range(1000, 0, -1))
    if order == "random":
        random.Random(8).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a bigint, b bigint")
    got = connected_components(links).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {1}


def test_star_links_limit_the_links_of_a_node(spark):
    """Large groups are linked in two steps; all members stay connected."""
    members = spark.createDataFrame([(i, "x") for i in range(500)], "node bigint, value string")
    links = star_links(members, "node", ["value"], fan=20)
    counts = links.filter("a <> b").groupBy("b").count().agg({"count": "max"}).first()[0]
    assert counts < 100
    assert {r["component"] for r in connected_components(links).collect()} == {0}
