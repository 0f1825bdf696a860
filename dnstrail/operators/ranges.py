"""Busy address ranges: networks that hold many domains beyond their own busy parts."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dnstrail.session import cut_lineage

#: Range sizes in bits per record type, narrowest first.
BITS = {"A": (32, 24, 16, 8), "AAAA": (128, 64, 48, 32)}


@F.pandas_udf(StringType())
def packed_address(types: pd.Series, values: pd.Series) -> pd.Series:
    """An address in hexadecimal digits, 8 for type A and 32 for AAAA; None if it is not one of that type."""
    kinds = {"A": ipaddress.IPv4Address, "AAAA": ipaddress.IPv6Address}

    def packed(kind, value):
        try:
            return None if value is None or "%" in value else kinds[kind](value).packed.hex()
        except ValueError:
            return None

    return pd.Series([packed(*pair) for pair in zip(types, values)], dtype="object")


def _first_address(prefix: Column) -> Column:
    """The lowest address of a range, written in full."""
    v4 = F.rpad(prefix, 8, "0")
    v6 = F.rpad(prefix, 32, "0")
    decimal = F.concat_ws(".", *[F.conv(F.substring(v4, i, 2), 16, 10) for i in (1, 3, 5, 7)])
    return F.when(F.col("record_type") == "A", decimal).otherwise(
        F.concat_ws(":", *[F.substring(v6, i, 4) for i in range(1, 33, 4)]))


def busy_address_ranges(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Ranges whose ``own_domains`` are at least ``share`` of all domains with an address of the type.

    own_domains are the domains with an address in the range that lies in no busy narrower range; ``domains`` are all with
    an address in it. Ranges are judged from the narrowest to the widest. Also returned: record_type, first_address and
    bits. Values that are not addresses are ignored.
    """
    values = records.filter(F.col("record_type").isin(*BITS)).select("domain_id", "record_type", "value").distinct()
    known = values.select("record_type", "value").distinct().withColumn("address", packed_address("record_type", "value"))
    held = cut_lineage(values.join(known.filter("address IS NOT NULL"), ["record_type", "value"]).select(
        "domain_id", "record_type", "address").distinct())
    least = held.select("record_type", "domain_id").distinct().groupBy("record_type").agg((F.count("*") * share).alias("least"))
    free, found = held, None
    for sizes in zip(*BITS.values()):
        bits = F.when(F.col("record_type") == "A", sizes[0]).otherwise(sizes[1])
        prefix = F.expr("substring(address, 1, CAST(bits DIV 4 AS INT))")
        ranged = lambda rows: rows.withColumn("bits", bits).withColumn("prefix", prefix)
        key = ["record_type", "bits", "prefix"]
        busy = ranged(free).select(*key, "domain_id").distinct().groupBy(*key).agg(F.count("*").alias("own_domains")).join(
            least, "record_type").filter("own_domains >= least").drop("least")
        busy = cut_lineage(busy)
        all_of_them = ranged(held).join(busy, key).select(*key, "own_domains", "domain_id").distinct().groupBy(
            *key, "own_domains").agg(F.count("*").alias("domains"))
        found = all_of_them if found is None else found.unionByName(all_of_them)
        free = cut_lineage(ranged(free).join(busy, key, "left_anti").select(*held.columns))
    return found.select("record_type", _first_address(F.col("prefix")).alias("first_address"), "bits", "own_domains", "domains")
