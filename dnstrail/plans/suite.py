"""Report suites: run the six reports, or a user's own SQL, write each result, and say which failed.

Reports are read-only. A failing report is recorded, its cause logged, and the rest still run;
empty results are fine. Each report is one write action over the store, and
its row count is read back from what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail.operators import reports
from dnstrail.sources.store import Store

_LOG = logging.getLogger(__name__)

SUITE_RESULT = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("result_rows", T.LongType()),
        T.StructField("failed", T.BooleanType()),
    ]
)

SQL_RESULT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("result_rows", T.LongType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def _report(store: Store, name: str) -> DataFrame:
    if name == "record_count_by_type":
        return reports.record_count_by_type(store.table("dns_records"))
    if name == "resolution_outcomes":
        return reports.resolution_outcomes(store.table("domains"), store.table("resolution_log"))
    return getattr(reports, name)(store.table("domains"), store.table("dns_records"))


def run_reports(store: Store, out_root: str, names=reports.REPORTS) -> DataFrame:
    """Run each report over ``store``, write it under ``out_root/<report>``, return the outcome.

    One row per report: its name, the rows it wrote (NULL if it failed) and
    whether it failed.
    """
    spark = store.spark
    rows = []
    for name in names:
        path = f"{out_root.rstrip('/')}/{name}"
        try:
            df = _report(store, name)
            df.write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.schema(df.schema).parquet(path).count(), False))
        except Exception:
            _LOG.exception("report %s failed", name)
            rows.append((name, None, True))
    return spark.createDataFrame(rows, SUITE_RESULT)


def _writable(df: DataFrame) -> DataFrame:
    """``df`` with unique column names and without untyped NULL columns, which Parquet cannot hold."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        seen[c.lower()] = seen.get(c.lower(), 0) + 1
        names.append(c if seen[c.lower()] == 1 else f"{c}_{seen[c.lower()]}")
    df = df.toDF(*names)
    untyped = {f.name: F.lit(None).cast("string") for f in df.schema if isinstance(f.dataType, T.NullType)}
    return df.withColumns(untyped) if untyped else df


def run_sql_reports(store: Store, out_root: str, queries: list[tuple[str, str]]) -> DataFrame:
    """Run (title, SQL text) reports in order over the store's tables; each result goes to ``out_root/report=<place>``.

    The tables are views of a session of their own. A text is first analysed as a subquery, where only a query
    can stand, so one that would change anything fails before it runs. A failure is logged with its cause and does not
    stop the rest. Returns per report: title, result_rows (NULL if it failed), failed and error.
    """
    session = store.spark.newSession()
    session.conf.set("spark.sql.session.timeZone", store.spark.conf.get("spark.sql.session.timeZone"))
    own = Store(session, store.root, store.base and Store(session, store.base.root, store.base.base))
    for name in ("runs", "domains", "dns_records", "resolution_log"):
        own.table(name).createOrReplaceTempView(name)
    rows = []
    for place, (title, text) in enumerate(queries):
        path = f"{out_root.rstrip('/')}/report={place}"
        text = text.strip().rstrip(";")
        try:
            session.sql(f"SELECT * FROM (\n{text}\n)")
            _writable(session.sql(text)).write.mode("overwrite").parquet(path)
            rows.append((title, session.read.parquet(path).count(), False, None))
        except Exception as cause:
            _LOG.exception("report %s failed", title)
            rows.append((title, None, True, str(cause) or type(cause).__name__))
    return store.spark.createDataFrame(rows, SQL_RESULT)
