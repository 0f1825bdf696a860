"""A folder of Parquet tables holding the DNS history.

Layout below one root folder:

* ``domains/`` and ``run_starts/``: dimension rows, appended.
* ``run_finishes/``: one ``(id, finished_at)`` row per closed run. Parquet
  has no in-place update, so closing a run is an append and ``runs`` is the
  start rows merged with the finish rows.
* ``dns_records/``, ``resolution_log/`` and ``attempts/``: facts and staged
  lookups, partitioned by ``run_id`` so that one run's files can be read,
  replaced or pruned on their own.
* ``run_targets/``: the names each run set out to look up, appended.
* ``loads/`` and ``staged/``: the state of loads into the fact tables.

A table may also be a single ``<name>.parquet`` file, as in an exported
snapshot. Every read passes the declared schema; a missing table reads as an
empty DataFrame.

A store may sit on top of a read-only ``base`` store: reads return the base
rows and this store's rows together, and writes go only to this store. New
runs can so be recorded next to an existing history without copying it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail import schemas

PARTITIONED = ("dns_records", "resolution_log", "attempts")

RUN_FINISHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

#: Ids that merges of other stores reserved: per table the first one and the next free one behind them.
MERGES = T.StructType(
    [T.StructField("site", T.StringType())]
    + [T.StructField(f"{which}_{t}", T.LongType())
       for which in ("first", "next") for t in ("runs", "domains", "dns_records", "resolution_log")]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read Parquet at ``path`` with ``schema``; None when nothing is there."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return df.select(*schema.fieldNames())


def _union(tables: list[DataFrame]) -> DataFrame | None:
    return reduce(DataFrame.unionByName, tables) if tables else None


class Store:
    """Typed access to the tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: "Store | None" = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _own(self, name: str, schema: T.StructType) -> DataFrame | None:
        for candidate in (self.path(name), self.path(name) + ".parquet"):
            df = read_table(self.spark, candidate, schema)
            if df is not None:
                return df
        return None

    def _found(self, name: str, schema: T.StructType) -> list[DataFrame]:
        """The named table of each layer that has it, the base first."""
        own = self._own(name, schema)
        return ([] if self.base is None else self.base._found(name, schema)) + ([] if own is None else [own])

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All layers' rows of a table with the given schema; empty if no layer has it."""
        return _union(self._found(name, schema)) or self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        """The named table with its declared schema; ``runs`` includes closures."""
        if name == "runs":
            return self.runs()
        return self.read(name, schemas.TABLES[name])

    def runs(self) -> DataFrame:
        """Runs with their finish times.

        Without closures these are the stored rows as they are. Otherwise rows of one id become one. Tables that are
        missing take no part, so Spark knows how small the result is and can broadcast it.
        """
        starts = _union(self._found("runs", schemas.RUNS) + self._found("run_starts", schemas.RUNS))
        finishes = _union(self._found("run_finishes", RUN_FINISHES))
        if starts is None:
            return self.spark.createDataFrame([], schemas.RUNS)
        if finishes is None:
            return starts
        closures = finishes.select("id", F.lit(None).cast("timestamp").alias("started_at"), "finished_at", F.lit(False).alias("_start"))
        return (
            starts.withColumn("_start", F.lit(True))
            .unionByName(closures)
            .groupBy("id")
            .agg(F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"), F.max("_start").alias("_start"))
            .filter("_start")
            .drop("_start")
        )

    # -- writes -----------------------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; facts land in their ``run_id`` partitions."""
        writer = df.write.mode("append")
        if name in PARTITIONED:
            writer = writer.partitionBy("run_id")
        writer.parquet(self.path(name))

    def replace_run(self, name: str, df: DataFrame, run_id: int) -> None:
        """Overwrite exactly one run's partition of a fact table with ``df``.

        Writing to the partition folder itself replaces that run's files even
        when ``df`` is empty, which a dynamic partition overwrite would not.
        Only this store's layer is replaced, never the base.
        """
        target = f"{self.path(name)}/run_id={int(run_id)}"
        df.drop("run_id").write.mode("overwrite").parquet(target)

    def reserved_until(self, name: str) -> int:
        """The first id of a table that no merge has reserved; 1 without merges."""
        merges = _union(self._found("merges", MERGES))
        return 1 if merges is None else merges.agg(F.max(f"next_{name}")).first()[0] or 1

    def free_id(self, name: str) -> int:
        """The next id of a table: above all stored ones and all that are reserved."""
        last = self.table(name).agg(F.max("id")).first()[0]
        return max(int(last or 0) + 1, self.reserved_until(name))

    def open_run(self, started_at=None) -> int:
        """Append a start row for a new run and return its id."""
        run_id = self.free_id("runs")
        start = F.current_timestamp() if started_at is None else F.lit(started_at)
        row = self.spark.range(1).select(
            F.lit(run_id).cast("bigint").alias("id"),
            start.cast("timestamp").alias("started_at"),
            F.lit(None).cast("timestamp").alias("finished_at"),
        )
        self.append("run_starts", row)
        return run_id

    def close_runs(self, run_ids: Iterable[int]) -> None:
        """Record the finish time of runs; a run already closed keeps its time."""
        open_runs = self.runs().filter(F.col("id").isin(list(run_ids)) & F.col("finished_at").isNull())
        ids = [r["id"] for r in open_runs.select("id").distinct().collect()]
        if ids:
            rows = self.spark.createDataFrame([(i,) for i in ids], "id bigint").coalesce(1)
            self.append("run_finishes", rows.withColumn("finished_at", F.current_timestamp()))

    def copy_from(self, source: "Store", names) -> None:
        """Copy tables from another store, e.g. to start from an exported snapshot."""
        for name in names:
            df = source.table(name)
            if name in PARTITIONED:
                df.write.mode("overwrite").partitionBy("run_id").parquet(self.path(name))
            else:
                df.write.mode("overwrite").parquet(self.path(name))
