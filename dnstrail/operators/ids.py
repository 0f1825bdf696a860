"""Dense, ordered surrogate ids without a sequence.

Rows are range-partitioned and sorted on the ordering key, then checkpointed
so that a recomputation cannot reorder them. Each partition's row count gives
its offset (one number per partition reaches the driver), and a row's id is
``base + offset + its index within the partition + 1``. The index comes from
``monotonically_increasing_id``, which keeps the partition in its upper 31 bits
and the row number in its lower 33. Nothing is funnelled through one task, as
an unpartitioned ``row_number`` would be.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.session import cut_lineage

_ROW_BITS = 33


def next_id(df: DataFrame, column: str = "id") -> int:
    """One more than the largest id in ``df`` (1 for an empty table)."""
    top = df.agg(F.max(column)).first()[0]
    return int(top or 0) + 1


def assign_ids(df: DataFrame, order_by: list[str], base: int, column: str = "id") -> DataFrame:
    """Add ``column`` numbering the rows from ``base`` in ``order_by`` order.

    The ordering key should be unique, so that ids follow it exactly.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ordered = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()))
    counts = dict(
        (r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect()
    )
    size = max(counts) + 1 if counts else 0
    offsets = [0] + list(accumulate(counts.get(p, 0) for p in range(size)))[:-1] if size else []
    offset_of = F.element_at(
        F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array().cast("array<bigint>"),
        F.col("_pid") + 1,
    )
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return ordered.withColumn(column, F.lit(base).cast("bigint") + offset_of + local).drop("_pid")
