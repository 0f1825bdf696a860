"""Reading a submitted target list.

Lines are taken exactly as users typed them, into one ``domain`` column with
the declared schema: one name per line of a text file, the first column of a
CSV file, or the ``domain`` column of a Parquet table. Nothing is inferred,
so a stray header-like line or an empty file cannot change the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstrail.schemas import TARGETS


def read_targets(spark: SparkSession, path: str, fmt: str = "text", header: bool = False) -> DataFrame:
    """The raw target lines at ``path`` as a ``domain string`` column."""
    if fmt == "text":
        return spark.read.text(path, wholetext=False).select(F.col("value").alias("domain"))
    if fmt == "csv":
        return spark.read.schema(TARGETS).option("header", header).csv(path)
    if fmt == "parquet":
        return spark.read.schema(TARGETS).parquet(path)
    raise ValueError(f"unknown target format {fmt!r}")
