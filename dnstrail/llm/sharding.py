"""Even shards by sampled splitters.

Every row gets an ordering key: a hash of its text, then a hash of its id, so equal texts lie side by side. A
size-weighted sample of keys gives quantile boundaries that cut the key space into many ranges of similar bytes.
The ranges are then measured exactly, and those that came out overfull are sampled again and subdivided. Sizes
accumulated over the ranges in key order finally place each row in its shard, so shards differ by about one document.

Only slim rows (keys and sizes) are shuffled, never texts, and no task holds more than one range. What reaches the
driver is the key sample and one total per range, both bounded by parameters.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.llm.common import staged, utf8

_UNIT = float(2**53)


def _uniform(*columns) -> Column:
    """A repeatable number in [0, 1) from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(_UNIT)


def _sampled(rows: DataFrame, rate: float, seed: int) -> pd.DataFrame:
    """Keys drawn with a chance of ``rate`` per byte, each with the bytes it stands for."""
    drawn = rows.filter(_uniform("key", "tie", F.lit(seed)) < F.col("size") * F.lit(rate))
    return drawn.select("key", "tie", F.greatest(F.lit(1.0 / rate), F.col("size")).alias("weight")).toPandas()


def _quantile_cuts(sample: pd.DataFrame, target: float) -> set[tuple[int, int]]:
    """Keys at which another ``target`` bytes of the weighted sample have gone by."""
    sample = sample.sort_values(["key", "tie"])
    step = np.floor(sample["weight"].cumsum().to_numpy() / target)
    first = np.flatnonzero(np.diff(step, prepend=0.0) > 0)
    return {(int(k), int(t)) for k, t in sample.iloc[first][["key", "tie"]].itertuples(index=False)}


def _range_of(cuts: list[tuple[int, int]]) -> Column:
    """Index of the range a row's (key, tie) lies in; a cut's own key opens the next range."""
    keys = np.array([k for k, _ in cuts], np.int64)
    ties = np.array([t for _, t in cuts], np.int64)

    @F.pandas_udf("int")
    def locate(key: pd.Series, tie: pd.Series) -> pd.Series:
        k, t = key.to_numpy(), tie.to_numpy()
        low, high = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        out = low.copy()
        for start in np.unique(low[high > low]):  # rows whose text hash is itself a cut
            at = np.flatnonzero((low == start) & (high > low))
            out[at] = start + np.searchsorted(ties[start:high[at[0]]], t[at], "right")
        return pd.Series(out.astype(np.int32))

    return locate("key", "tie")


def balanced_ranges(rows: DataFrame, ranges: int, sample: int) -> tuple[DataFrame, list]:
    """Add ``range`` to rows of (key, tie, size); also return the exact (range, size, rows) totals in key order.

    ``sample`` is the expected number of keys in the first draw. A range above twice the even share is sampled again,
    sixteen times as densely each time, until it is small enough or one key holds what is left.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return rows.withColumn("range", F.lit(0)), []
    target, rate, cuts = total / ranges, sample / total, set()
    pool, attempt = rows, 0
    while True:
        found = _quantile_cuts(_sampled(pool, rate, attempt), target) - cuts
        if attempt and not found:
            break
        cuts |= found
        placed = rows.withColumn("range", _range_of(sorted(cuts)))
        loads = placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"),
            F.min(F.struct("key", "tie")).alias("low"), F.max(F.struct("key", "tie")).alias("high"),
        ).orderBy("range").collect()
        overfull = [r["range"] for r in loads if r["size"] > 2 * target and r["low"] != r["high"]]
        if not overfull:
            break
        pool, rate, attempt = placed.filter(F.col("range").isin(overfull)), rate * 16, attempt + 1
    return placed, [(r["range"], r["size"], r["rows"]) for r in loads]


def _rejoin(ranked: DataFrame, cut: list[int], limit: float, starts: dict[int, int]) -> dict[int, int]:
    """Shards for the texts in ``cut``, whose copies a shard boundary divides, if these hold at most ``limit`` bytes.

    The shard with more of the bytes gets them all; ``starts``, the first rank of each shard, is moved accordingly.
    """
    parts: dict[int, dict[int, tuple[int, int]]] = {}
    for r in ranked.filter(F.col("key").isin(cut)).groupBy("key", "shard").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        parts.setdefault(r["key"], {})[r["shard"]] = r["size"], r["rows"]
    homes = {}
    for key, held in parts.items():
        if len(held) == 2 and sum(size for size, _ in held.values()) <= limit:
            low, high = sorted(held)
            homes[key] = low if held[low][0] >= held[high][0] else high
            starts[high] += held[high][1] if homes[key] == low else -held[low][1]
    return homes


def shard_documents(docs: DataFrame, shards: int = 16, ranges: int = 256, sample: int = 20_000,
                    whole_up_to: float = 0.1) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` shards of near-equal bytes.

    A row's size is its UTF-8 length plus one, so empty and null texts count as one byte. Returns doc_id, size,
    text_crc32, law ('bytes'), shard, slot (gapless from 0 in each shard) and grown_shard (always null: this law gives
    no promise about adding shards). Equal texts share a shard, unless a boundary falls between them and they hold more
    than ``whole_up_to`` of a shard's bytes: evenness then comes first. Repeated rows each get a slot. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    slim = staged(docs.select(
        "doc_id",
        (F.octet_length(utf8()) + 1).cast("bigint").alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.xxhash64(utf8()).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    ), "shard-sizes")
    placed, loads = balanced_ranges(slim, ranges, sample)
    total = sum(x[1] for x in loads) or 1
    span = max((x[0] for x in loads), default=0) + 1
    size_of, rows_of = dict.fromkeys(range(span), 0), dict.fromkeys(range(span), 0)
    for at, size, rows in loads:
        size_of[at], rows_of[at] = size, rows
    before = lambda of: F.element_at(F.lit([0, *accumulate(of.values())][:span]).cast("array<bigint>"), F.col("range") + 1)
    inside = Window.partitionBy("range").orderBy("key", "tie", "size")
    ranked = placed.select(
        "*",
        (before(rows_of) + F.row_number().over(inside) - 1).alias("rank"),
        (before(size_of) + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
    ).withColumn(
        "shard",
        F.least(F.lit(shards - 1), F.floor((F.col("end") - F.col("size") / 2) * shards / total)).cast("int"),
    )
    edges = {r["shard"]: r for r in ranked.groupBy("shard").agg(
        F.min(F.struct("rank", "key")).alias("first"), F.max(F.struct("rank", "key")).alias("last")).collect()}
    starts = {s: r["first"]["rank"] for s, r in edges.items()}
    cut = [r["last"]["key"] for s, r in edges.items() if s + 1 in edges and edges[s + 1]["first"]["key"] == r["last"]["key"]]
    homes = _rejoin(ranked, cut, whole_up_to * total / shards, starts) if cut else {}
    if homes:
        ranked = ranked.withColumn("shard", F.coalesce(*(F.when(F.col("key") == k, s) for k, s in homes.items()), "shard"))
    start = F.element_at(F.lit([starts.get(s, 0) for s in range(shards)]).cast("array<bigint>"), F.col("shard") + 1)
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("rank") - start).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
