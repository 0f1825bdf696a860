"""Chances learned anew for every run of a history, in one pass over it.

A model for each run would need a training per run. A scorecard only needs counts: how often the outcome followed each
feature value. Counts up to any run are running sums, so all runs are learned together, each from what was known then.
A row's chance adds up, as log odds, what each of its feature values says beyond the overall rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.session import cut_lineage

_ALL = ""


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def walk_forward(examples: DataFrame, features: dict[str, Column], prior_rows: int = 20) -> DataFrame:
    """``examples`` with ``chance``: the probability of ``outcome``, learned only from rows with ``known_at`` <= ``learn_until``.

    ``features`` are columns of few distinct values; numbers should be put in bins. Values seen in few rows are drawn
    towards the overall rate, as if ``prior_rows`` more rows had it. Rows with a null ``outcome`` or ``known_at`` are
    scored, not learned from. Before anything is known, the chance is one half.
    """
    keys = F.array(F.lit(_ALL), *[F.concat_ws("=", F.lit(name), F.coalesce(value.cast("string"), F.lit("none")))
                                  for name, value in features.items()])
    keyed = cut_lineage(examples.withColumn("_keys", keys))
    seen = keyed.filter("outcome IS NOT NULL AND known_at IS NOT NULL").select("outcome", "known_at", F.explode("_keys").alias("key")).groupBy(
        "key", F.col("known_at").alias("run")).agg(F.count("*").alias("n"), F.count_if("outcome").alias("hits"))
    asked = keyed.select(F.explode("_keys").alias("key"), F.col("learn_until").alias("run")).distinct().select(
        "key", "run", F.lit(0).alias("n"), F.lit(0).alias("hits"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("key").orderBy("run").rangeBetween(Window.unboundedPreceding, 0)
    sums = seen.withColumn("asked", F.lit(False)).unionByName(asked).select(
        "key", "run", "asked", F.sum("n").over(so_far).alias("n"), F.sum("hits").over(so_far).alias("hits")).filter("asked")
    overall = sums.filter(F.col("key") == _ALL).select("run", ((F.col("hits") + 0.5) / (F.col("n") + 1)).alias("rate"))
    rate = (F.col("hits") + prior_rows * F.col("rate")) / (F.col("n") + prior_rows)
    weight = F.when(F.col("key") == _ALL, _log_odds(F.col("rate"))).otherwise(_log_odds(rate) - _log_odds(F.col("rate")))
    cards = sums.join(overall, "run").groupBy(F.col("run").alias("learn_until")).agg(
        F.map_from_entries(F.collect_list(F.struct("key", weight.alias("weight")))).alias("_card"))
    total = F.aggregate("_keys", F.lit(0.0), lambda s, k: s + F.element_at("_card", k))
    return keyed.join(cards, "learn_until").withColumn("chance", 1 / (1 + F.exp(-total))).drop("_keys", "_card")


def ranking_by_run(scored: DataFrame) -> DataFrame:
    """How well ``chance`` ranks the rows of each run: run_id, rows, outcomes and area_under_roc.

    The area is the share of (outcome, no outcome) pairs in which the outcome has the higher chance, ties counting half;
    NULL if a run lacks either. Chances are compared to four decimals, so a run is reduced to few rows before they are put
    in order.
    """
    steps = scored.groupBy("run_id", F.round("chance", 4).alias("step")).agg(
        F.count("*").alias("n"), F.count_if("outcome").alias("hits"))
    below = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    misses = F.col("n") - F.col("hits")
    won = F.col("hits") * (F.coalesce(F.sum(misses).over(below), F.lit(0)) + misses / 2)
    totals = steps.withColumn("won", won).groupBy("run_id").agg(
        F.sum("n").alias("rows"), F.sum("hits").alias("outcomes"), F.sum("won").alias("won"))
    return totals.select("run_id", "rows", "outcomes", F.when(
        (F.col("outcomes") > 0) & (F.col("outcomes") < F.col("rows")),
        F.col("won") / (F.col("outcomes") * (F.col("rows") - F.col("outcomes")))).alias("area_under_roc"))


def late_runs(log: DataFrame, earlier: int = 5) -> DataFrame:
    """The run_ids of ``log`` that have at least ``earlier`` smaller ones."""
    runs = log.select("run_id").distinct()
    return runs.withColumn("_place", F.row_number().over(Window.orderBy("run_id"))).filter(F.col("_place") > earlier).select("run_id")
