"""How entangled each domain is with fast-flux candidates over shared nameservers and addresses.

The level of a value (a nameserver or address) is the mean exposure of the domains that have it. A domain's exposure is
half its own suspicion plus half the mean level of its values. These equations have one solution. It is found by
Chebyshev iteration, whose error shrinks to less than a fifth per step on any graph, because exposure halves with every
hop. The largest residual bounds the error of every domain and ends the iteration.

Domains are never paired. Domains with the same suspicion and the same values, such as a parked portfolio, have the same
exposure and are one node; a value that only one domain has needs no link at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.operators.clusters import infrastructure_edges
from dnstrail.operators.infra import fast_flux_candidates
from dnstrail.session import cut_lineage, staged


def spread(edges: DataFrame, suspects: DataFrame, error: float = 1e-8) -> DataFrame:
    """Rows (domain_id, candidate, exposure) for distinct ``edges`` (domain_id, record_type, value).

    ``suspects`` lists the domain_ids under suspicion. Every exposure is within ``error`` of the solution.
    """
    value = F.struct("record_type", "value")
    users = edges.groupBy("record_type", "value").agg(F.count("*").alias("users"))
    linked = edges.join(users, ["record_type", "value"]).groupBy("domain_id").agg(
        F.count("*").alias("n_values"), F.sort_array(F.collect_list(F.when(F.col("users") > 1, value))).alias("shared"))
    domains = cut_lineage(linked.join(suspects.select("domain_id", F.lit(True).alias("candidate")).distinct(), "domain_id", "left")
                          .withColumn("candidate", F.coalesce("candidate", F.lit(False))))
    alike = ["candidate", "n_values", "shared"]
    nodes = cut_lineage(domains.groupBy(*alike).agg(F.min("domain_id").alias("node"), F.count("*").alias("members")))
    links = cut_lineage(nodes.select("node", "members", F.explode("shared").alias("value")))
    sizes = links.groupBy("value").agg(F.sum("members").alias("users"))

    def mean_levels(state: DataFrame, column: str) -> DataFrame:
        """``state`` with the mean level of each node's values, if ``column`` is the exposure."""
        levels = links.join(state.select("node", column).hint("merge"), "node").groupBy("value").agg(
            F.sum(F.col("members") * F.col(column)).alias("total")).join(sizes, "value").select(
            "value", (F.col("total") / F.col("users")).alias("level"))
        sums = links.join(levels, "value").groupBy("node").agg(F.sum("level").alias("levels"))
        own = (F.col("n_values") - F.size("shared")) * F.col(column)
        return state.join(sums.hint("merge"), "node", "left").withColumn(
            "mean_level", (own + F.coalesce("levels", F.lit(0.0))) / F.col("n_values")).drop("levels")

    # The eigenvalues of the system lie between 1/2 and 1.
    middle, reach = 0.75, 0.25
    ratio = reach / middle
    start = F.when(F.col("candidate"), 0.5).otherwise(0.0)
    state = nodes.select("node", "n_values", "shared", F.lit(0.0).alias("exposure"), start.alias("residual"), (start / middle).alias("step"))
    while True:
        following = 1 / (2 * middle / reach - ratio)
        moved = mean_levels(state, "step").withColumns({
            "exposure": F.col("exposure") + F.col("step"),
            "residual": F.col("residual") - F.col("step") + F.col("mean_level") / 2}).drop("mean_level")
        state = staged(moved.withColumn(
            "step", following * ratio * F.col("step") + 2 * following / reach * F.col("residual")), "exposure")
        ratio = following
        if 2 * (state.agg(F.max(F.abs("residual"))).first()[0] or 0.0) <= error:
            break
    solved = nodes.join(state.select("node", "exposure").hint("merge"), "node").select(*alike, "exposure")
    bounded = F.least(F.lit(1.0), F.greatest(F.col("exposure"), F.when(F.col("candidate"), 0.5).otherwise(0.0)))
    return domains.join(solved, alike).select("domain_id", "candidate", bounded.alias("exposure"))


def flux_exposure(records: DataFrame) -> DataFrame:
    """Exposure of every domain with a nameserver or address to the fast-flux candidates among them."""
    return spread(infrastructure_edges(records), fast_flux_candidates(records))
