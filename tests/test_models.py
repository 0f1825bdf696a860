"""Learned views, checked by held-out accuracy on made-up histories with a known signal."""

from __future__ import annotations

import datetime as dt
import random

from dnstrail import schemas
from dnstrail.operators import models

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _history(spark, domains=240, runs=12, seed=11):
    """A made-up history: fragile domains time out more and more, then stop resolving."""
    rng = random.Random(seed)
    log, recs, i = [], [], 0
    for d in range(1, domains + 1):
        fragile = d % 3 == 0
        stop_at = rng.randint(4, runs) if fragile else None
        for r in range(1, runs + 1):
            for t in ("A", "AAAA", "MX", "TXT", "NS", "CNAME"):
                i += 1
                if stop_at is not None and r >= stop_at:
                    status = "nxdomain"
                elif stop_at is not None and r == stop_at - 1 and t != "A":
                    status = "timeout"
                else:
                    status = "ok" if t in ("A", "NS", "MX") else "noanswer"
                log.append((i, r, d, t, status, T0))
                if status == "ok":
                    recs.append((i, r, d, t, f"v{d % 17}", 300, T0))
    return (
        spark.createDataFrame(log, schemas.RESOLUTION_LOG),
        spark.createDataFrame(recs, schemas.DNS_RECORDS),
    )


def test_stop_model_beats_chance_on_held_out_runs(spark):
    log, recs = _history(spark)
    examples = models.stop_examples(models.domain_run_features(log, recs))
    assert examples.filter("label = 1").count() > 10
    assert models.held_out_auc(examples, split_run=8) > 0.9


def test_stop_model_scores_every_active_domain(spark):
    log, recs = _history(spark)
    domains = spark.createDataFrame([(d, f"d{d}.example", T0) for d in range(1, 241)], schemas.DOMAINS)
    scored = models.stop_resolving_model(log, recs, domains).collect()
    active = {r.domain_id for r in log.filter("run_id = 12 AND status = 'ok'").select("domain_id").distinct().collect()}
    assert {r.domain_id for r in scored} == active
    assert all(0.0 <= r.stop_probability <= 1.0 for r in scored)


def test_similarity_clusters_separate_distinct_profiles(spark):
    log, recs, i = [], [], 0
    for d in range(1, 61):
        web = d <= 30
        for t in (("A", "NS") if web else ("MX", "TXT", "NS")):
            for n in range(1 if web else 4):
                i += 1
                recs.append((i, 1, d, t, f"{t}{n}-{d % 3}", 60 if web else 86400, T0))
                log.append((i, 1, d, t, "ok", T0))
    log_df = spark.createDataFrame(log, schemas.RESOLUTION_LOG)
    rec_df = spark.createDataFrame(recs, schemas.DNS_RECORDS)
    got = {r.domain_id: r.cluster for r in models.domain_similarity_clusters(log_df, rec_df, k=2).collect()}
    assert len({got[d] for d in range(1, 31)}) == 1
    assert len({got[d] for d in range(31, 61)}) == 1
    assert got[1] != got[31]
