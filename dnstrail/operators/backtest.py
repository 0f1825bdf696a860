"""Replays of the history: what a model would have said after each run, and whether it was right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.operators.features import domain_run_features
from dnstrail.operators.history import LOOKUP, PAIR, record_changes
from dnstrail.operators.ids import assign_ids
from dnstrail.operators.scorecards import late_runs, walk_forward


def _size(column: Column) -> Column:
    """The number's magnitude, in powers of two."""
    return F.ceil(F.log2(column + 1))


def stop_model_backtest(log: DataFrame, records: DataFrame, earlier: int = 5) -> DataFrame:
    """Score, after each run, which domains have no ``ok`` lookup in their next run: run_id, domain_id, stopped and score.

    Runs with at least ``earlier`` runs before them are tested. A run's scores are learned from what was known after it,
    so later runs have no influence. Only domains with an ``ok`` in the run and with a next run are returned.
    :func:`ranking_by_run` tells how well the scores ranked them.
    """
    history = Window.partitionBy("domain_id").orderBy("run_id")
    before = lambda name: F.lag(name).over(history)
    known = domain_run_features(log, records).withColumns({
        "known_at": F.lead("run_id").over(history), "age": F.least(F.row_number().over(history), F.lit(3)),
        "failed_before": before("failed_types"), "ok_before": before("ok_types"), "ttl_before": before("min_ttl"),
        "answers_before": before("answers")})
    examples = known.filter("stops_next IS NOT NULL").withColumns(
        {"outcome": F.col("stops_next"), "learn_until": F.col("run_id")})
    capped = lambda name: F.least(F.col(name), F.lit(2))
    scored = walk_forward(examples, {
        "failures": F.concat_ws("/", capped("failed_types"), capped("failed_before")),
        "ok_types": F.concat_ws("/", "ok_types", F.signum(F.col("ok_types") - F.col("ok_before"))),
        "answers": F.concat_ws("/", F.least("answers", F.lit(6)), F.signum(F.col("answers") - F.col("answers_before"))),
        "ttl": _size(F.col("min_ttl")),
        "ttl_fell": F.col("min_ttl") < F.col("ttl_before") / 2,
        "hosted_with": _size(F.col("ns_domains")),
        "age": F.col("age"),
    })
    return scored.join(late_runs(log, earlier), "run_id", "left_semi").select(
        "run_id", "domain_id", F.col("outcome").alias("stopped"), F.col("chance").alias("score"))


def budgeted_lookups(log: DataFrame, records: DataFrame, one_in: int = 20, earlier: int = 5) -> DataFrame:
    """Spend a budget of lookups per run on the pairs most likely to have changed, replayed over the history.

    For every run with at least ``earlier`` runs before it, one in ``one_in`` of the (domain, type) pairs it looked up is
    chosen by its chance of a change, learned from earlier runs only. Returns run_id, domain_id, record_type, chance and
    ``changed``, whether the run did find other answers than the lookup before.
    """
    pairs = log.groupBy(*LOOKUP).agg(F.max("status").alias("status"))
    changes = record_changes(log, records).select(*LOOKUP, F.lit(True).alias("outcome"))
    ttls = records.groupBy(*LOOKUP).agg(F.min("ttl").alias("ttl"))
    history = Window.partitionBy(*PAIR).orderBy("run_id")
    past = history.rowsBetween(Window.unboundedPreceding, -1)
    rows = pairs.join(changes, LOOKUP, "left").join(ttls, LOOKUP, "left").withColumn("outcome", F.coalesce("outcome", F.lit(False)))
    known = rows.select(
        *LOOKUP, "outcome", F.col("run_id").alias("known_at"), (F.col("run_id") - 1).alias("learn_until"),
        F.lag("status").over(history).alias("last_status"), F.lag("outcome").over(history).alias("changed_last"),
        F.last("ttl", ignorenulls=True).over(past).alias("last_ttl"),
        F.sum(F.col("outcome").cast("int")).over(past).alias("changes"), F.count("*").over(past).alias("lookups"))
    domain = Window.partitionBy("domain_id", "run_id")
    known = known.withColumn("others_changed", F.max("changed_last").over(domain))
    rate = F.ceil(4 * F.col("changes") / F.nullif("lookups", F.lit(0)))
    scored = walk_forward(known, {
        "changes": F.concat_ws("/", rate, "changed_last", F.least("lookups", F.lit(2))),
        "status": F.concat_ws("/", "record_type", "last_status"),
        "ttl": F.concat_ws("/", "record_type", _size(F.col("last_ttl"))),
        "others": F.col("others_changed"),
    }).join(late_runs(log, earlier), "run_id", "left_semi").select(*LOOKUP, "chance", F.col("outcome").alias("changed"))
    # Numbering all rows in order gives exact places in each run without putting a run into one task.
    ordered = assign_ids(scored.withColumn("_rest", -F.col("chance")), ["run_id", "_rest", *PAIR], 0, "_place")
    budget = ordered.groupBy("run_id").agg((F.min("_place") + F.floor(F.count("*") / one_in)).alias("_end"))
    return ordered.join(budget, "run_id").filter("_place < _end").select(*LOOKUP, "chance", "changed")


def changes_found(chosen: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Per replayed run: the lookups spent, the changes they found and the changes there were."""
    there = record_changes(log, records).groupBy("run_id").agg(F.count("*").alias("changes"))
    return chosen.groupBy("run_id").agg(F.count("*").alias("lookups"), F.count_if("changed").alias("found")).join(
        there, "run_id", "left").select("run_id", "lookups", "found", F.coalesce("changes", F.lit(0)).alias("changes"))
