"""Approximate and one-pass statistics: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), whose partial states
are combined map-side, so their cost per group is fixed however skewed a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch; the estimate is well
# within a few percent of the exact count at this setting.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_values(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct answer values and distinct domains per record type."""
    return records.groupBy("record_type").agg(
        F.approx_count_distinct("value", rsd).alias("distinct_values"),
        F.approx_count_distinct("domain_id", rsd).alias("distinct_domains"),
    )


def ttl_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile TTL per record type.

    Each returned value is a TTL of that type; NULL TTLs are skipped and a
    type with none gets NULLs.
    """
    q = F.percentile_approx("ttl", [0.5, 0.9, 0.99], accuracy)
    return (
        records.groupBy("record_type")
        .agg(F.count("ttl").alias("rows"), q.alias("_q"))
        .select(
            "record_type",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


HEAVY_HITTER_VALUES_SQL = """
WITH p AS (SELECT DISTINCT value, domain_id FROM dns_records),
v AS (SELECT value, count(*) AS domains FROM p GROUP BY value)
SELECT value, domains FROM v
WHERE domains >= 0.02 * (SELECT count(DISTINCT domain_id) FROM dns_records)
"""


def heavy_hitter_values(records: DataFrame, share: float = 0.02) -> DataFrame:
    """Answer values held by at least ``share`` of all domains: shared hosting, parking, DNS hosts.

    Counts are exact, in one scan: (value, domain) pairs are deduplicated with
    a map-side partial step, so a hot value reaches the shuffle once per task
    and domain, then counted per value. A per-value sketch would cost kilobytes
    for each of millions of values; a pair costs a few bytes. The domain total
    is a single number, brought to the driver as a scalar.
    """
    pairs = records.select("value", "domain_id").distinct()
    total = records.select("domain_id").distinct().count()
    per_value = pairs.groupBy("value").agg(F.count("*").alias("domains"))
    return per_value.filter(F.col("domains") >= F.lit(share * total))
