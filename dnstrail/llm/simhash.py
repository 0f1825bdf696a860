"""Near-duplicate groups by SimHash, with pigeonring filtering.

Two fingerprints of 64 bits that differ in at most three bits are linked. In four segments of 16 bits, set in a ring,
such a pair has a segment from which the differences added up over the next segments stay within a proportional budget:
none in the first, at most one in two, at most two in three. The first two conditions make the join key (an equal
segment, and the next one with at most one bit changed), the third prunes what the join finds, and only then are all
64 bits compared. A key of 32 bits keeps the candidates few where one equal segment alone would not.

Only different fingerprints are joined, so copies cost nothing. Links become groups as connected components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstrail.llm.common import ROW_KEYS, map_rows, staged, utf8, with_row_keys
from dnstrail.operators.components import connected_components


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes (seed 42), repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    n = max(1, len(words) - words_per_shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _segment(number: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 16 * (number % 4)).bitwiseAND(F.lit(0xFFFF))


def _keys(place: int, next_segments: Column) -> Column:
    """Join keys of one place in the ring: its segment, followed by what stands for the next segment."""
    return F.transform(next_segments, lambda v: F.struct(
        F.lit(place).alias("at"), (F.shiftleft(_segment(place), 16) + v).alias("key")))


def _one_bit_changes(segment: Column) -> Column:
    return F.transform(F.lit([1 << b for b in range(16)]).cast("array<bigint>"), lambda flip: segment.bitwiseXOR(flip))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most three bits; ``prints`` holds each one once.

    Of two segments one bit apart, one has an odd number of set bits. Only that side is entered with all its one-bit
    changes.
    """
    nexts = [_segment(i + 1) for i in range(4)]
    plain = [F.array(n) for n in nexts]
    changed = [F.when(F.bit_count(n) % 2 == 1, F.concat(p, _one_bit_changes(n))).otherwise(p) for n, p in zip(nexts, plain)]
    keyed = lambda name, values: prints.select(
        F.col("fingerprint").alias(name), F.explode(F.flatten(F.array(*[_keys(i, v) for i, v in enumerate(values)]))).alias("k")
    ).select(name, "k.*")
    left, right = keyed("a", changed), keyed("b", plain)
    apart = F.col("a").bitwiseXOR(F.col("b"))
    # the three segments from place ``at`` on, taken round the ring
    ring = F.expr("shiftrightunsigned(a ^ b, 16 * at) | CASE WHEN at = 0 THEN 0L ELSE shiftleft(a ^ b, 64 - 16 * at) END")
    budget = F.bit_count(ring.bitwiseAND(F.lit(0xFFFF_FFFF_FFFF))) <= 2
    right = right.withColumnsRenamed({"at": "_at", "key": "_key"})
    same = (F.col("at") == F.col("_at")) & (F.col("key") == F.col("_key")) & (F.col("a") != F.col("b"))
    return left.join(right, same & budget & (F.bit_count(apart) <= 3)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, fingerprint, component_id and the row keys.

    component_id is the smallest doc_id that can be reached over links, the row's own included; equal fingerprints are
    linked. Null, empty and blank texts have fingerprint 0 and are linked like any other. A component without any
    doc_id has component_id null. Fingerprints are written as 16 lower-case hexadecimal digits.
    """
    rows = staged(map_rows(
        with_row_keys(docs).select("doc_id", *ROW_KEYS, utf8()),
        f"doc_id bigint, {ROW_KEYS[0]} bigint, {ROW_KEYS[1]} bigint, fingerprint bigint",
        lambda ids, a, b, texts: zip(ids, a, b, (fingerprint(t, words_per_shingle) for t in texts))), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "prints")
    linked = connected_components(fingerprint_links(prints.select("fingerprint")))
    groups = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *ROW_KEYS)


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id, nulls last."""
    rows = staged(near_duplicates(docs, words_per_shingle), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEYS)
    kept = rows.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(F.min(order).alias("keep"))
    out = with_row_keys(docs).join(kept.select("keep.*").drop("doc_id").hint("shuffle_hash"), ROW_KEYS, "left_semi")
    if rows.select(*ROW_KEYS).distinct().count() < rows.count():
        out = out.dropDuplicates(ROW_KEYS)  # copies of one row, its doc_id included
    return out.select(*docs.columns)
