"""Names one typing error apart, found without comparing all names.

Two names that differ by one inserted character become equal when the longer one loses it; two that differ by one
replaced character become equal when both lose the one at that place. So every name is entered with all the strings it
becomes by losing one character, and only names that meet there are compared.

These entries are many times as large as the tables that they come from. Spark does not see that in advance and would
send them to every task through the driver, so all joins ask for sorted, shuffled sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.operators.targets import normalize_targets


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs (name, lookalike) of the distinct ``name`` s one insertion, deletion or replacement apart.

    Characters are code points; ``name`` comes first in their order.
    """
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name"))).otherwise(F.array().cast("array<int>"))
    shorter = lambda i: F.concat(F.expr("substring(name, 1, i - 1)"), F.expr("substring(name, i + 1)"))
    lost = names.select("name", F.explode(places).alias("i")).withColumn("rest", shorter("i"))
    whole = names.select(F.col("name").alias("other"), F.xxhash64("name").alias("met"))
    inserted = lost.select("name", F.xxhash64("rest").alias("met")).join(whole.hint("merge"), "met")
    at_place = lost.select("name", F.xxhash64("i", "rest").alias("met"))
    replaced = at_place.join(at_place.withColumnRenamed("name", "other").hint("merge"), "met").filter("name < other")
    # equal hashes only make candidates
    return inserted.unionByName(replaced).filter(F.levenshtein("name", "other") == 1).select(
        F.least("name", "other").alias("name"), F.greatest("name", "other").alias("lookalike")).distinct()


def lookalike_names(targets: DataFrame, domains: DataFrame) -> DataFrame:
    """Lookalikes among all registered names and normalised targets, and which of them are registered."""
    names = domains.select("name", F.lit(True).alias("registered")).unionByName(
        normalize_targets(targets).select("name", F.lit(False).alias("registered"))).groupBy("name").agg(
        F.max("registered").alias("registered"))
    pairs = one_edit_apart(names.select("name"))
    status = lambda column: names.select(F.col("name").alias(column), F.col("registered").alias(f"{column}_registered")).hint("merge")
    return pairs.join(status("name"), "name").join(status("lookalike"), "lookalike").select(
        "name", "lookalike", "name_registered", "lookalike_registered")
