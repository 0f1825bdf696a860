"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source gets a target in words: the mix's total is shared by weight, no source above ``cap`` times its own size,
and what is cut off there is shared again. The documents of a source are dealt at random into blocks, in a permuted
order. A target is met by whole passes over the blocks and a last, partial pass over the first ones; one document per
source is taken in part, so that the words add up to the target.

The drawn blocks go to output shards through a splitting tree: each node divides its exact per-source block quotas
between two halves of the shards by one multivariate-hypergeometric draw. Every shard thus gets its own disjoint blocks
and a random mix close to the global one. Documents are then shuffled inside their shard only.

Blocks keep a source that holds a large share of all rows from landing in one task. The driver sees one total and one
block count per source; the number of sources is taken to be that of a catalogue, not of the documents.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.llm.common import ROW_KEYS, map_rows, small, staged, utf8, with_row_keys


def targets(sizes: list[int], weights: list[float], total: float, cap: float) -> list[float]:
    """Share ``total`` over sources by weight; a source stops at ``cap`` times its size, the rest is shared again."""
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= cap * sizes[i]}
        for i in full or free:
            out[i] = cap * sizes[i] if full else weights[i] * unit
        if not full:
            break
        free -= full
        left -= sum(out[i] for i in full)
    return out


def split_quotas(draws: list[int], shards: int, seed: int) -> np.ndarray:
    """Divide each source's number of drawn blocks over the shards: an array of shards x sources with exact sums."""
    rng, out = np.random.default_rng(seed), np.zeros((shards, len(draws)), np.int64)

    def node(low: int, high: int, quota: np.ndarray) -> None:
        if high - low == 1:
            out[low] = quota
            return
        middle = (low + high) // 2
        share = int(quota.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quota, share, method="marginals") if share else quota * 0
        node(low, middle, left)
        node(middle, high, quota - left)

    node(0, shards, np.array(draws, np.int64))
    return out


def mixing_plan(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, cap: float = 2.0, shards: int = 16,
                block_rows: int = 256, seed: int = 7) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    A size is a number of words (runs of anything but ASCII white space; null text: 0). Sources are ordered by code
    point, null last, and take ``weights`` in turn. Returns doc_id, size, source, source_size, target, taken (words,
    passes added up), shards (the shard of each pass that takes some of the document) and the row keys. Documents without words are never taken. Repeated rows count and are taken one by one.
    An empty table gives an empty result. The same input gives the same mix.
    """
    spark = docs.sparkSession
    sized = staged(map_rows(
        with_row_keys(docs).select("doc_id", "source", *ROW_KEYS, utf8()),
        f"doc_id bigint, source string, {ROW_KEYS[0]} bigint, {ROW_KEYS[1]} bigint, size bigint",
        lambda ids, sources, a, b, texts: zip(ids, sources, a, b, (len(t.split()) for t in texts)),
    ), "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), cap)
    blocks = [math.ceil(r["rows"] / block_rows) for r in found]
    keys = [_key(r["source"]) for r in found]
    plan = small(spark.createDataFrame(
        list(zip(keys, sizes, goals, [divmod(round(g), s)[0] if s else 0 for g, s in zip(goals, sizes)],
                 [round(g) % s if s else 0 for g, s in zip(goals, sizes)], blocks)),
        "source_key string, source_size bigint, target double, passes bigint, rest bigint, blocks int"), len(found))

    dealt = sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(plan, "source_key")
    dealt = dealt.withColumn("deal", F.xxhash64(*ROW_KEYS, F.lit(seed))).withColumn("block", F.pmod("deal", "blocks").cast("int"))
    order = Window.partitionBy("source_key").orderBy("block")
    table = staged(
        dealt.groupBy("source_key", "block").agg(F.sum("size").alias("block_size"), F.first("rest").alias("left"))
        .withColumn("before", F.sum("block_size").over(order) - F.col("block_size"))
        .select("source_key", "block", "before", (F.col("before") < F.col("left")).alias("in_last")), "mix-blocks")
    last = dict(table.filter("in_last").groupBy("source_key").count().collect())
    quotas = split_quotas([round(g) // s * b + last.get(k, 0) if s else 0 for g, s, b, k in zip(goals, sizes, blocks, keys)], shards, seed)
    ends = small(spark.createDataFrame(
        list(zip(keys, quotas.cumsum(axis=0).T.tolist())), "source_key string, ends array<bigint>"), len(found))

    inside = Window.partitionBy("source_key", "block").orderBy("deal", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("size").over(inside) - F.col("size")
    return (
        dealt.join(table.join(ends, "source_key"), ["source_key", "block"])
        .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("rest") - start)))
        .withColumn("taken", (F.col("passes") * F.col("size") + F.col("part")).cast("bigint"))
        .withColumn("visits", F.when(F.col("size") > 0, F.col("passes") + (F.col("part") > 0).cast("int")).otherwise(0))
        .withColumn("shards", F.expr(  # a block drawn in pass v has number v * blocks + block; ``ends`` cuts these numbers
            "transform(slice(sequence(0, CAST(visits AS INT)), 1, CAST(visits AS INT)), v -> "
            f"least({shards - 1}, size(filter(ends, x -> x <= v * blocks + block))))"))
        .select("doc_id", "size", "source", "source_size", "target", "taken", "shards", *ROW_KEYS)
    )


def mix_documents(docs: DataFrame, shards: int = 16, seed: int = 7, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix passes over it, with all their columns.

    A document taken in part is kept whole if at least half of it is taken. ``_shard`` is the shard of a row and
    ``_place`` orders the rows of a shard at random, each pass over a document anew. Every partition holds one shard or
    a stretch of it, in this order; there are about as many as ``spark.sql.shuffle.partitions``, one per shard at least.
    Rows with equal id, text and source have equal places. Columns of these names, as in an earlier mix, are replaced.
    ``options`` are the others of ``mixing_plan``.
    """
    docs = docs.drop("_shard", "_place")
    plan = mixing_plan(docs, shards=shards, seed=seed, **options).filter("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    drawn = plan.dropDuplicates(ROW_KEYS).select(
        *ROW_KEYS, F.posexplode(F.slice("shards", F.lit(1), copies)).alias("_pass", "_shard"),
    ).withColumn("_place", F.shiftrightunsigned(F.xxhash64(*ROW_KEYS, "_pass", F.lit(seed)), 1))
    mixed = with_row_keys(docs).join(drawn.hint("shuffle_hash"), ROW_KEYS).select(*docs.columns, "_shard", "_place")
    stretches = math.ceil(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards)
    stretch = F.least(F.floor(F.col("_place") / F.lit(2.0**63) * stretches), F.lit(stretches - 1))
    return mixed.repartitionById(
        shards * stretches, (F.col("_shard") * stretches + stretch).cast("int")).sortWithinPartitions("_place")


def _key(source: str | None) -> str:
    return "" if source is None else f"={source}"
