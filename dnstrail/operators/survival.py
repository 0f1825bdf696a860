"""How long domains live, per nameserver they started with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.operators.history import domain_run_ok


def lifetimes(log: DataFrame) -> DataFrame:
    """Per domain that ever had an ``ok`` run: the ``age`` it was last observed at, and whether it ``stopped`` there.

    Age 0 is the first ``ok`` run; each later run in which the domain was looked up adds one. A domain stops at the first
    age without an ``ok``; one that never stops is observed up to its last run.
    """
    history = Window.partitionBy("domain_id").orderBy("run_id")
    born = F.min(F.when(F.col("ok"), F.col("run_id"))).over(Window.partitionBy("domain_id"))
    lived = domain_run_ok(log).withColumn("born", born).filter("run_id >= born").withColumn("age", F.row_number().over(history) - 1)
    ends = lived.groupBy("domain_id").agg(F.min(F.when(~F.col("ok"), F.col("age"))).alias("end"), F.max("age").alias("last"))
    return ends.select("domain_id", F.coalesce("end", "last").cast("bigint").alias("age"), F.col("end").isNotNull().alias("stopped"))


def domain_survival(log: DataFrame, records: DataFrame) -> DataFrame:
    """Survival curves (Kaplan-Meier) of the domains of each nameserver: nameserver, age, at_risk, stopped and survival.

    A domain counts for each nameserver of the first run that has any for it. Domains still alive at the end count as long
    as they were observed. Ages start at 1 and end with the oldest domain of the nameserver.
    """
    served = records.filter("record_type = 'NS'").select("domain_id", "run_id", F.col("value").alias("nameserver")).distinct()
    first = served.groupBy("domain_id").agg(F.min("run_id").alias("run_id"))
    ends = served.join(first, ["domain_id", "run_id"]).join(lifetimes(log), "domain_id").filter("age > 0").groupBy(
        "nameserver", F.col("age").alias("end"), "stopped").agg(F.count("*").alias("n"))
    ages = ends.select("nameserver", "end", "stopped", "n", F.explode(F.sequence(F.lit(1).cast("bigint"), "end")).alias("age"))
    table = ages.groupBy("nameserver", "age").agg(
        F.sum("n").alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col("stopped") & (F.col("age") == F.col("end")), F.col("n"))), F.lit(0)).alias("stopped"))
    so_far = Window.partitionBy("nameserver").orderBy("age")
    return table.withColumn("survival", F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far))
