"""Resolvers, retry policy and flattening of staged answers."""

from __future__ import annotations

import sys
import threading
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.operators.lookups import flatten_answers, split_staged
from dnstrail.operators.targets import plan_lookups
from dnstrail.sources.resolvers import ClientResolver, ScriptedResolver

# Test clients run in executor workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _plan(spark, names, types=("A", "AAAA")):
    return plan_lookups(spark.createDataFrame([(n,) for n in names], "name string"), types)


def test_scripted_resolver_attempt_rules(spark):
    responses = spark.createDataFrame(
        [
            ("a.example", "A", 1, "ok", [("192.0.2.1", 60), ("192.0.2.2", 60)]),
            ("a.example", "A", 1, "ok", [("192.0.2.1", 60), ("192.0.2.2", 60)]),
            ("b.example", "A", 1, "timeout", []),
            ("b.example", "A", 2, "ok", [("192.0.2.9", 30)]),
            ("c.example", "A", 1, "error", []),
            ("d.example", "A", 1, "nxdomain", []),
            ("d.example", "A", 2, "nxdomain", []),
        ],
        schemas.LOOKUP_RESPONSES,
    )
    plan = _plan(spark, ["a.example", "b.example", "c.example", "d.example", "zz.example"])
    staged = ScriptedResolver(responses).resolve(plan).select("name", "record_type", "status", "records", "calls")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in spark_rows(staged)}
    assert got[("a.example", "A")] == ("ok", (("192.0.2.1", 60), ("192.0.2.2", 60)), 1)
    # A listed name without the type answers noanswer, retried once like any failure.
    assert got[("a.example", "AAAA")] == ("noanswer", (), 2)
    assert got[("b.example", "A")] == ("ok", (("192.0.2.9", 30),), 2)
    # No second attempt scripted: the second call gets the highest attempt below it.
    assert got[("c.example", "A")] == ("error", (), 2)
    assert got[("d.example", "A")] == ("nxdomain", (), 2)
    assert got[("zz.example", "A")] == ("nxdomain", (), 2)


class FlakyClient:
    """A made-up resolver: even names answer, names with 'slow' time out first."""

    def __init__(self, counter):
        self.counter = counter
        self.seen = {}

    def lookup(self, name, record_type):
        self.counter.add(1)
        key = (name, record_type)
        self.seen[key] = self.seen.get(key, 0) + 1
        if name.startswith("gone"):
            return "nxdomain", []
        if "slow" in name and self.seen[key] == 1:
            return "timeout", []
        if record_type == "AAAA":
            return "noanswer", []
        return "ok", [(f"192.0.2.{len(name)}", 300), (f"192.0.2.{len(name) + 1}", 300)]


def test_client_resolver_retries_once_per_failure(spark):
    counter = spark.sparkContext.accumulator(0)
    names = [f"n{i}.example" for i in range(20)] + ["slow.example", "gone.example"]
    resolver = ClientResolver(lambda: FlakyClient(counter), retry_wait=0, partitions=4)
    staged = resolver.resolve(_plan(spark, names)).select("name", "record_type", "status", "records", "calls")
    rows = {(r[0], r[1]): r[2:] for r in spark_rows(staged)}
    assert len(rows) == 44
    assert rows[("slow.example", "A")][0] == "ok" and rows[("slow.example", "A")][2] == 2
    assert rows[("gone.example", "A")] == ("nxdomain", (), 2)
    assert rows[("n1.example", "AAAA")] == ("noanswer", (), 2)
    assert rows[("n1.example", "A")][2] == 1
    assert counter.value == sum(r[2] for r in rows.values())


def test_flatten_answers_keeps_order_and_counts_copies_once(spark):
    t = None
    attempts = spark.createDataFrame(
        [
            (20, 1, "a", "A", 0, "ok", [("b", 5), ("a", 5)], t),
            (20, 1, "a", "A", 0, "ok", [("b", 5), ("a", 5)], t),
            (20, 2, "b", "A", 0, "ok", [], t),
            (20, 3, "c", "A", 0, "noanswer", [], t),
        ],
        schemas.ATTEMPTS,
    )
    assert sorted(spark_rows(flatten_answers(attempts))) == [
        (20, 1, "A", 0, "b", 5),
        (20, 1, "A", 1, "a", 5),
    ]


def test_split_staged_reasons(spark):
    t = None
    attempts = spark.createDataFrame(
        [
            (20, 1, "a", "A", 0, "ok", [("x", 5)], t),
            (20, 2, "b", "A", 0, "ok", [], t),
            (20, 3, "c", "A", 0, "refused", [], t),
            (20, 4, "d", "A", 0, None, [], t),
            (20, 5, "e", "A", 0, "timeout", [("x", 5)], t),
        ],
        schemas.ATTEMPTS,
    )
    valid, invalid = split_staged(attempts)
    assert [r.domain_id for r in valid.collect()] == [1]
    reasons = dict((r.domain_id, r.reason) for r in invalid.select("domain_id", "reason").collect())
    assert reasons == {2: "ok_without_records", 3: "unknown_status", 4: "null_status", 5: "records_without_ok"}
    assert invalid.filter(F.col("reason").isNull()).count() == 0


class SlowClient:
    """A made-up client that takes a while for each answer."""

    def lookup(self, name, record_type):
        time.sleep(0.02)
        return "noanswer", []


def test_client_lookups_are_spread_and_stamped_one_by_one(spark):
    plan = spark.range(12).selectExpr("concat('n', id, '.test') AS name", "'A' AS record_type", "0 AS type_pos").coalesce(1)
    found = ClientResolver(SlowClient, retry_wait=0).resolve(plan)
    rows = found.selectExpr("resolved_at", "spark_partition_id() AS task").collect()
    assert len({r.task for r in rows}) > 1
    for task in {r.task for r in rows}:
        times = [r.resolved_at for r in rows if r.task == task]
        assert len(set(times)) == len(times)


class MeetingClient:
    """A made-up client that answers only once three lookups are under way together."""

    def __init__(self):
        self.together = threading.Barrier(3, timeout=20)

    def lookup(self, name, record_type):
        self.together.wait()
        return "ok", [(name, 60)]


def test_client_lookups_run_side_by_side(spark):
    plan = spark.range(6).selectExpr("concat('n', id, '.test') AS name", "'A' AS record_type", "0 AS type_pos")
    rows = ClientResolver(MeetingClient, retry_wait=0, partitions=1, at_once=3).resolve(plan).collect()
    assert len(rows) == 6
    assert all(r["records"][0]["value"] == r["name"] for r in rows)
