"""The lookup job end to end against a store in a temporary folder."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import spark_rows
from dnstrail import schemas
from dnstrail.plans import ingest
from dnstrail.sources.resolvers import ClientResolver, ScriptedResolver
from dnstrail.sources.store import Store

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _targets(spark, names):
    return spark.createDataFrame([(n,) for n in names], schemas.TARGETS)


def _responses(spark, rows):
    return spark.createDataFrame(rows, schemas.LOOKUP_RESPONSES)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


# Made-up lookups of two harbours and a lighthouse; addresses are from the documentation ranges.
HARBOURS = [
    ("north.harbour.test", "A", 1, "timeout", []),
    ("north.harbour.test", "A", 2, "ok", [("198.51.100.20", 60), ("198.51.100.3", 90)]),
    ("north.harbour.test", "MX", 1, "ok", [("5 post.harbour.test.", 7200)]),
    ("south.harbour.test", "A", 1, "noanswer", []),
    ("south.harbour.test", "MX", 1, "error", []),
    ("south.harbour.test", "MX", 2, "error", []),
]


def test_a_run_logs_every_pair_and_keeps_answer_order(spark, store):
    lines = [" South.Harbour.test", "north.harbour.test.", "NORTH.harbour.TEST", "lighthouse.test"]
    out = ingest.ingest_run(store, _targets(spark, lines), ScriptedResolver(_responses(spark, HARBOURS)), ["A", "MX", "A"])
    assert sorted(spark_rows(out)) == [
        (1, "lighthouse.test", "A", "nxdomain", 0), (1, "lighthouse.test", "MX", "nxdomain", 0),
        (1, "north.harbour.test", "A", "ok", 2), (1, "north.harbour.test", "MX", "ok", 1),
        (1, "south.harbour.test", "A", "noanswer", 0), (1, "south.harbour.test", "MX", "error", 0),
    ]
    assert sorted(spark_rows(store.table("domains").select("id", "name"))) == [
        (1, "lighthouse.test"), (2, "north.harbour.test"), (3, "south.harbour.test")
    ]
    assert sorted(spark_rows(store.table("dns_records").drop("collected_at"))) == [
        (1, 1, 2, "A", "198.51.100.20", 60), (2, 1, 2, "A", "198.51.100.3", 90), (3, 1, 2, "MX", "5 post.harbour.test.", 7200)
    ]
    assert sorted(spark_rows(store.table("resolution_log").select("id", "domain_id", "record_type"))) == [
        (1, 1, "A"), (2, 1, "MX"), (3, 2, "A"), (4, 2, "MX"), (5, 3, "A"), (6, 3, "MX")
    ]
    [run] = store.runs().collect()
    assert run["started_at"] <= run["finished_at"]


def test_a_later_run_adds_rows_and_keeps_earlier_ones(spark, store):
    resolver = ScriptedResolver(_responses(spark, HARBOURS))
    ingest.ingest_run(store, _targets(spark, ["north.harbour.test"]), resolver, ["A"])
    earlier = {name: set(spark_rows(store.table(name))) for name in ("domains", "dns_records", "resolution_log", "runs")}
    ingest.ingest_run(store, _targets(spark, ["east.harbour.test", "north.harbour.test"]), resolver, ["A"])
    for name, rows in earlier.items():
        assert rows < set(spark_rows(store.table(name)))
    added = set(spark_rows(store.table("dns_records"))) - earlier["dns_records"]
    assert sorted(r[:5] for r in added) == [(3, 2, 1, "A", "198.51.100.20"), (4, 2, 1, "A", "198.51.100.3")]


def test_invariants_of_a_finished_run(spark, store, small):
    source = Store(spark, small)
    resolver = ScriptedResolver(source.table("lookup_responses"))
    out = ingest.ingest_run(store, source.table("targets"), resolver)
    names = source.table("targets").filter(F.col("domain").isNotNull()).count()
    log = store.table("resolution_log")
    domains = store.table("domains").count()
    assert log.count() == out.count() == domains * 6 and domains <= names
    recs = store.table("dns_records")
    assert recs.join(log.filter(F.col("status") == "ok"), ["run_id", "domain_id", "record_type"], "left_anti").count() == 0
    assert recs.count() == out.agg(F.sum("answers")).first()[0]
    assert log.select("id").distinct().count() == log.count()


class Broken:
    """A made-up client that fails with an error that is not a DNS outcome."""

    def lookup(self, name, record_type):
        raise RuntimeError("client set-up failed")


def test_client_failure_leaves_run_open(spark, store):
    with pytest.raises(Exception):
        ingest.ingest_run(store, _targets(spark, ["quay.test"]), ClientResolver(Broken, retry_wait=0), ["A"])
    runs = store.runs().collect()
    assert len(runs) == 1 and runs[0]["finished_at"] is None


def test_no_targets_gives_a_finished_empty_run(spark, store):
    ingest.ingest_run(store, _targets(spark, []), ScriptedResolver(_responses(spark, [])))
    runs = store.runs().collect()
    assert len(runs) == 1 and runs[0]["finished_at"] is not None
    assert store.table("resolution_log").count() == 0 and store.table("domains").count() == 0


def test_register_domains_twice_adds_nothing(spark, store):
    seed = spark.createDataFrame(
        [(10, "m.example", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))], schemas.DOMAINS
    )
    store.append("domains", seed)
    names = spark.createDataFrame([("z.example",), ("m.example",), ("a.example",)], "name string")
    first = {r.name: r.id for r in ingest.register_domains(store, names).collect()}
    assert first == {"m.example": 10, "a.example": 11, "z.example": 12}
    again = {r.name: r.id for r in ingest.register_domains(store, names).collect()}
    assert again == first


T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _staged(spark, *lookups):
    """Made-up staged lookups from (run_id, domain_id, status, values)."""
    rows = [(run, d, f"d{d}.test", "A", 0, status, [(v, 30) for v in values], T0) for run, d, status, values in lookups]
    return spark.createDataFrame(rows, schemas.ATTEMPTS)


def _facts(store):
    log = spark_rows(store.table("resolution_log").select("id", "run_id", "domain_id", "status"))
    return sorted(log), sorted(spark_rows(store.table("dns_records").select("id", "run_id", "domain_id", "value")))


def _open_runs(spark, store, *ids):
    store.append("run_starts", spark.createDataFrame([(i, T0, None) for i in ids], schemas.RUNS))


def test_a_run_loaded_in_two_parts_keeps_both(spark, store):
    _open_runs(spark, store, 1)
    ingest.load_staged_run(store, _staged(spark, (1, 1, "ok", ["b", "a"]), (1, 1, "ok", ["b", "a"]), (1, 9, "lost", [])))
    second = _staged(spark, (1, 1, "ok", ["b", "a"]), (1, 2, "timeout", []), (1, 3, "ok", ["c"]), (1, 8, "ok", []))
    out = ingest.load_staged_run(store, second)
    assert sorted(spark_rows(out)) == [(1, 1, "A", "ok", 2), (1, 2, "A", "timeout", 0), (1, 3, "A", "ok", 1)]
    assert _facts(store) == (
        [(1, 1, 1, "ok"), (2, 1, 2, "timeout"), (3, 1, 3, "ok")], [(1, 1, 1, "b"), (2, 1, 1, "a"), (3, 1, 3, "c")])
    bad = spark.read.parquet(store.path("quarantine/attempts")).select("domain_id", "reason")
    assert sorted(spark_rows(bad)) == [(8, "ok_without_records"), (9, "unknown_status")]


def test_two_runs_loaded_twice_keep_their_ids(spark, store):
    _open_runs(spark, store, 1, 2)
    staged = _staged(spark, (2, 1, "ok", ["a"]), (1, 1, "ok", ["a"]), (1, 2, "error", []), (2, 2, "ok", ["b", "c"]))
    first = spark_rows(ingest.load_staged_run(store, staged))
    facts, runs = _facts(store), sorted(spark_rows(store.runs()))
    assert sorted(spark_rows(ingest.load_staged_run(store, staged))) == sorted(first)
    assert _facts(store) == facts and sorted(spark_rows(store.runs())) == runs
    assert [r[0] for r in facts[0]] == [1, 2, 3, 4] and all(r[2] for r in runs)


class StoppingStore(Store):
    """A store that fails when the named table is appended to, as if the job had been stopped there."""

    stop_at = "resolution_log"

    def append(self, name, df):
        if name == self.stop_at:
            raise InterruptedError(name)
        super().append(name, df)


def test_a_load_stopped_between_its_writes_is_completed(spark, store):
    _open_runs(spark, store, 1)
    staged = _staged(spark, (1, 1, "ok", ["a"]), (1, 2, "ok", ["b"]))
    with pytest.raises(InterruptedError):
        ingest.load_staged_run(StoppingStore(spark, store.root), staged)
    assert [len(x) for x in _facts(store)] == [0, 2]
    ingest.load_staged_run(store, _staged(spark, (1, 3, "ok", ["c"])))
    assert _facts(store) == (
        [(1, 1, 1, "ok"), (2, 1, 2, "ok"), (3, 1, 3, "ok")], [(1, 1, 1, "a"), (2, 1, 2, "b"), (3, 1, 3, "c")])


def test_a_stopped_resume_goes_on_where_it_was(spark, store):
    """A run over three names has logged one; its resume stops before the log is written and is repeated."""
    _open_runs(spark, store, 1)
    store.append("domains", spark.createDataFrame([(i, f"d{i}.test", T0) for i in (1, 2, 3, 4)], schemas.DOMAINS))
    store.append("run_targets", spark.createDataFrame([(1, f"d{i}.test") for i in (1, 2, 3)], schemas.RUN_TARGETS))
    store.append("resolution_log", spark.createDataFrame([(1, 1, 1, "A", "timeout", T0)], schemas.RESOLUTION_LOG))
    resolver = ScriptedResolver(_responses(spark, [(f"d{i}.test", "A", 1, "ok", [(f"192.0.2.{i}", 30)]) for i in (1, 2, 3, 4)]))
    with pytest.raises(InterruptedError):
        ingest.resume_partial_run(StoppingStore(spark, store.root), 1, resolver, ["A"])
    assert store.runs().first()["finished_at"] is None
    assert spark_rows(ingest.resume_partial_run(store, ingest.latest_open_run(store), resolver, ["A"])) == []
    assert _facts(store) == (
        [(1, 1, 1, "timeout"), (2, 1, 2, "ok"), (3, 1, 3, "ok")], [(1, 1, 2, "192.0.2.2"), (2, 1, 3, "192.0.2.3")])
    assert store.runs().first()["finished_at"] is not None
    with pytest.raises(ValueError):
        ingest.resume_partial_run(store, 1, resolver, ["A"])


def test_incremental_run_looks_up_only_due_pairs(spark, tmp_path, small):
    from dnstrail.operators.planning import DEFAULT_AS_OF, due_lookups
    from dnstrail.operators.targets import work_plan

    base = Store(spark, small)
    layer = Store(spark, str(tmp_path / "delta"), base=base)
    due = due_lookups(
        work_plan(base.table("targets")), base.table("domains"), base.table("resolution_log"),
        base.table("dns_records"), DEFAULT_AS_OF,
    )
    want = sorted((r.name, r.record_type, r.reason) for r in due.collect())
    out = ingest.incremental_ingest(layer, base.table("targets"), ScriptedResolver(base.table("lookup_responses")), DEFAULT_AS_OF)
    got = sorted((r.name, r.record_type, r.reason) for r in out.collect())
    assert got == want
    new_run = layer.table("resolution_log").filter("run_id = 21")
    assert new_run.count() == len(want)
