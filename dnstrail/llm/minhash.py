"""Near-duplicate documents by Jaccard similarity of their word pairs, found with HyperMinHash sketches.

A sketch has 128 buckets. Each keeps, of the smallest hash that falls into it, the number of leading zeros and the ten
bits behind the first one: 16 bits instead of 64. Four registers make one band. Documents that share a band are
candidates. For the bands, an empty bucket borrows the register of another, found by a fixed walk, so that short texts
have whole bands too. At a similarity of 0.8, a pair shares no band in 5 of 100 million cases.

Texts with equal word pairs are one node. The smallest node of a band is its hub. Near copies share most of their bands
and these have few hubs, so nodes are gathered by hub, not by band: nodes that share a band also share its hub, and a
node has a few hubs instead of 32 bands. The search then avoids comparing all pairs of a large family, the nodes of a hub:

1. Each node is checked against the hub it shares most bands with. In a family of near copies this already joins nearly
   all.
2. In families whose nodes are still in several groups, all nodes outside the largest group are compared with all
   others, in blocks of bounded size. An estimate from the sketches, corrected for registers that agree by chance,
   leaves out pairs far below the threshold. A block returns only the links that join its groups.

Every link is confirmed on the full sets before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail.llm.common import map_rows, small, staged, utf8
from dnstrail.operators.components import connected_components

BUCKETS = 128
PER_BAND = 4
_MANTISSA = 10
_BLOCK = 512

_random = np.random.default_rng(11)
#: The order in which each bucket looks for a filled one, itself first.
_WALK = np.array([np.r_[b, _random.permutation(np.delete(np.arange(BUCKETS), b))] for b in range(BUCKETS)])
#: Keeps equal registers in different bands apart.
_BAND_MARKS = _random.integers(0, 2**63, BUCKETS // PER_BAND, np.uint64)


def shingle_set(text: bytes, words_per_shingle: int = 2) -> np.ndarray:
    """Sorted distinct XXH64 hashes of a text's word shingles; a text with fewer words is one shingle.

    A-Z are lower-cased; words are runs of anything but ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = [b" ".join(words)] if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n))


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted hashes: leading zeros plus one, then the mantissa bits; 0 for an empty bucket."""
    bits = BUCKETS.bit_length() - 1
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    rest = hashes[first] << np.uint64(bits)
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]  # 53 bits are exact in a double
    behind = (rest << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - _MANTISSA)
    out = np.zeros(BUCKETS, np.uint16)
    out[bucket[first]] = (zeros + 1).astype(np.uint64) << np.uint64(_MANTISSA) | behind
    return out


def lend(found: np.ndarray) -> np.ndarray:
    """Registers in which every empty bucket has the one of the first filled bucket on its walk."""
    return found[_WALK[np.arange(BUCKETS), np.argmax(found[_WALK] > 0, axis=1)]]


def chance_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of buckets whose registers agree although the smallest hashes differ, for set sizes ``a`` and ``b``.

    Smallest hashes are nearly exponentially distributed. Between 2^-(z+1) and 2^-z, registers stand for steps of equal
    width, so both hashes fall into one step with a probability that is their joint density times that width.
    """
    a, b = np.asarray(a)[..., None] / BUCKETS, np.asarray(b)[..., None] / BUCKETS
    low = 0.5 ** np.arange(1, 54)
    return (a * b / (a + b) * (np.exp(-(a + b) * low) - np.exp(-2 * (a + b) * low)) * low).sum(axis=-1) / 2**_MANTISSA


def likely_pairs(lent: np.ndarray, own: np.ndarray, sizes: np.ndarray, groups: np.ndarray, apart: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of different groups, i in ``apart``, whose estimated similarity does not rule out ``least``.

    ``lent`` are registers as ``lend`` gives them, ``own`` tells which of them are a row's own. An estimate may lie five
    standard deviations below ``least``.
    """
    i, j = np.nonzero(
        (groups[apart][:, None] != groups[None])
        & (np.minimum(sizes[apart][:, None], sizes[None]) >= least * np.maximum(sizes[apart][:, None], sizes[None])))
    i = apart[i]
    keep = []
    for at in range(0, len(i), 20_000):  # bounds the memory of the comparison
        x, y = i[at : at + 20_000], j[at : at + 20_000]
        equal = ((lent[x] == lent[y]) & own[x] & own[y]).sum(axis=1)
        used = (own[x] | own[y]).sum(axis=1)
        floor = least - 5 * np.sqrt(least * (1 - least) / used)
        near = equal >= floor * used
        chance = chance_matches(sizes[x[near]], sizes[y[near]]) * BUCKETS / used[near]
        near[near] = (equal[near] / used[near] - chance) / (1 - chance) >= floor[near]
        keep.append(near)
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def map_groups(df: DataFrame, key: str, schema: str, work: Callable[[pa.Table], Iterator[tuple]]) -> DataFrame:
    """Give the rows of each ``key`` (a bigint) to ``work``, one group after the other; groups must be of bounded size."""
    out = T._parse_datatype_string(schema)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)

        def groups():
            held, current = [], None
            for batch in batches:
                keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
                cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
                for a, b in zip(cuts, cuts[1:]):
                    if held and keys[a] != current:
                        yield pa.Table.from_batches(held)
                        held = []
                    if b > a:
                        current = keys[a]
                        held.append(batch.slice(a, b - a))
            if held:
                yield pa.Table.from_batches(held)

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        rows = []
        for group in groups():
            for row in work(group):
                rows.append(row)
                if len(rows) == 10_000:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, out)


def join_counted(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Inner join with a table of one row per ``on`` that counts in ``n_rows`` how many rows it will meet.

    Keys that hold a thousandth of all rows or more, at most a thousand of them, are broadcast. So no task gets all rows
    of a frequent key.
    """
    floor = (table.agg(F.sum("n_rows")).first()[0] or 0) / 1000
    often = table.filter(F.col("n_rows") >= floor)
    seldom = rows.join(F.broadcast(often.select(on)), on, "left_anti").join(table.filter(F.col("n_rows") < floor), on)
    return rows.join(F.broadcast(often), on).unionByName(seldom).drop("n_rows")


def _similar(mine: np.ndarray, others: list[np.ndarray], least: float) -> np.ndarray:
    """Which of ``others`` have a Jaccard similarity of ``least`` or more with ``mine``, all of them sorted sets."""
    joined, lengths = np.concatenate(others), np.array([len(s) for s in others])
    at = np.minimum(np.searchsorted(mine, joined), len(mine) - 1)
    common = np.add.reduceat((mine[at] == joined).astype(np.int64), np.r_[0, lengths.cumsum()[:-1]])
    return common >= least * (len(mine) + lengths - common) - 1e-9


def _confirmed(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (place, a, b) whose full sets are similar enough. Rows of one place are checked together."""
    wanted = pairs.select("place", F.col("a").alias("node")).union(pairs.select("place", "b")).distinct()
    rows = wanted.join(sets, "node").select("place", "node", F.lit(None).cast("bigint").alias("other"), "hashes").unionByName(
        pairs.select("place", F.col("a").alias("node"), F.col("b").alias("other"), F.lit(None).cast("array<bigint>").alias("hashes")))

    def check(group: pa.Table) -> Iterator[tuple]:
        found, partners = defaultdict(list), defaultdict(list)
        for node, other, hashes in zip(*(group.column(c) for c in ("node", "other", "hashes"))):
            if other.is_valid:
                partners[node.as_py()].append(other.as_py())
            else:
                found[node.as_py()].append(hashes.values.to_numpy().view(np.uint64))
        for node, others in partners.items():
            names, listed = zip(*((o, s) for o in others for s in found[o]))
            near = np.any([_similar(mine, listed, least) for mine in found[node]], axis=0)
            yield from ((node, other) for other in {o for o, similar in zip(names, near) if similar})

    return map_groups(rows, "place", "a bigint, b bigint", check)


def _likely_here(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Likely pairs of a group of sketches."""
    sizes, names, apart = (group.column(c).to_numpy() for c in ("n_shingles", "component", "apart"))
    lent, own = (b"".join(group.column(c).to_pylist()) for c in ("lent", "own"))
    lent = np.frombuffer(lent, np.uint16).reshape(-1, BUCKETS)
    own = np.unpackbits(np.frombuffer(own, np.uint8).reshape(len(lent), -1), axis=1) > 0
    return likely_pairs(lent, own, sizes, names, np.flatnonzero(apart), least)


def _joined_to(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the ``a`` of links (a, b), one link per a and b < a: a node up to four links further on.

    Nodes of one component are connected, but connected nodes may have different ones.
    """
    for _ in range(2):
        links = links.join(links.select(F.col("a").alias("b"), F.col("b").alias("next")), "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _across_groups(members: DataFrame, sketches: DataFrame, sets: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join different ``groups`` of nodes, as far as nodes of both share a hub.

    A first pass over the sketches finds which nodes have a likely partner in their block, a second one compares the full
    sets of these. Each block returns no more links than it needs to join its groups.
    """
    named = members.join(groups, "node", "left").select("node", "hub", F.coalesce("component", "node").alias("component"))
    sizes = named.groupBy("hub", "component").agg(F.count("*").alias("n"))
    mixed = staged(sizes.groupBy("hub").agg(
        F.sum("n").alias("n_rows"), F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"),
    ).filter("groups > 1").select("hub", "n_rows", F.col("top.component").alias("largest"),
                                  F.ceil(F.col("n_rows") / _BLOCK).alias("all_blocks"),
                                  F.ceil((F.col("n_rows") - F.col("top.n")) / _BLOCK).alias("apart_blocks")), "mixed-families")
    apart = F.col("component") != F.col("largest")
    deal = F.xxhash64("node")
    places = lambda rows, columns: F.flatten(F.transform(rows, lambda i: F.transform(columns, lambda j: F.xxhash64("hub", i, j))))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    rows = join_counted(named, mixed, "hub").withColumn("places", F.array_distinct(F.concat(
        places(every("apart_blocks"), F.array(F.pmod(deal, "all_blocks"))),
        F.when(apart, places(F.array(F.pmod(deal, "apart_blocks")), every("all_blocks"))).otherwise(F.array().cast("array<bigint>")))))
    rows = rows.select("node", "component", apart.alias("apart"), F.explode("places").alias("place")).join(sketches, "node")
    columns = ["place", "node", "component", "apart", "n_shingles", "lent", "own"]

    def likely(group: pa.Table) -> Iterator[tuple]:
        involved = np.unique(np.concatenate(_likely_here(group, least)))
        return zip(*(group.column(c).take(involved).to_pylist() for c in columns))

    def compare(group: pa.Table) -> Iterator[tuple]:
        nodes, names = (group.column(c).to_pylist() for c in ("node", "component"))
        hashes = [h.values.to_numpy().view(np.uint64) for h in group.column("hashes")]
        joined: dict[int, int] = {}  # groups that a link has joined to another

        def group_of(i: int) -> int:
            name = names[i]
            while name in joined:
                name = joined[name]
            return name

        i, j = _likely_here(group, least)
        for node, partners in zip(*_runs(i, j)):
            for at in range(0, len(partners), 64):
                others = [o for o in partners[at : at + 64] if group_of(o) != group_of(node)]
                if others:
                    for other in np.array(others)[_similar(hashes[node], [hashes[o] for o in others], least)]:
                        if group_of(other) != group_of(node):
                            joined[group_of(other)] = group_of(node)
                            yield nodes[node], nodes[other]

    schema = "place bigint, node bigint, component bigint, apart boolean, n_shingles bigint, lent binary, own binary"
    involved = staged(map_groups(rows, "place", schema, likely), "likely-nodes")
    return map_groups(involved.join(sets, "node"), "place", "a bigint, b bigint", compare)


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct ``keys`` and the ``values`` of each."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct, np.split(values[order], starts[1:]) if len(distinct) else []


def near_duplicates(docs: DataFrame, words_per_shingle: int = 2, least: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of word shingles have a Jaccard similarity of ``least`` or more. component_id is
    the smallest doc_id that can be reached over links, the row's own included; kept tells whether it is the row's own.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows with the same doc_id count as one
    document with several texts. A row without doc_id belongs to the component of its equals, if they have one. Other
    columns are ignored; an empty table gives an empty result.
    """
    def sketch(ids, texts):
        for i, text in zip(ids, texts):
            hashes = shingle_set(text, words_per_shingle)
            found = registers(hashes)
            yield (i, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()),
                   lend(found).tobytes() if len(hashes) else None, np.packbits(found > 0).tobytes())

    rows = staged(map_rows(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8()),
                           "doc_id bigint, n_shingles bigint, digest binary, lent binary, own binary", sketch), "minhash-sketches")
    filled = rows.filter("n_shingles > 0")
    equal = staged(filled.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_rows"), F.first("n_shingles").alias("n_shingles")), "equal-sets")
    # a set can only be similar to a different one if it is large enough to miss one element
    sketches = staged(filled.join(equal.filter(F.col("n_shingles") >= least / (1 - least) - 1e-9).select(
        F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).select(
        F.col("doc_id").alias("node"), "n_shingles", "lent", "own"), "different-sets")
    keyed = map_rows(sketches.select("node", "lent"), "node bigint, key bigint", lambda nodes, lent: (
        (n, k) for n, r in zip(nodes, lent) for k in (np.frombuffer(r, np.uint64) ^ _BAND_MARKS).view(np.int64).tolist()))
    keyed = staged(keyed, "bands")
    shared = staged(keyed.groupBy("key").agg(F.count("*").alias("n_rows"), F.min("node").alias("hub")).filter("n_rows > 1"), "shared-bands")
    members = staged(join_counted(keyed, shared, "key").groupBy("node", "hub").agg(F.count("*").alias("n")), "families")

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")).join(
        small(wanted, wanted.count()), "doc_id", "left_semi")  # a few ids go to the texts, not the texts to the ids
    sets = staged(map_rows(texts, "node bigint, hashes array<bigint>", lambda ids, texts: (
        (i, shingle_set(t, words_per_shingle).view(np.int64)) for i, t in zip(ids, texts))).filter(
        F.size("hashes") > 0).distinct(), "shingle-sets")

    first = staged(members.filter("node != hub").groupBy("node").agg(F.max(F.struct("n", "hub")).alias("top")).select(
        F.col("node").alias("a"), F.col("top.hub").alias("b")), "first-pairs")
    parts = 1 + first.count() // 10_000  # bounds how many sets meet in one place
    first = first.withColumn("place", F.xxhash64("b", F.pmod(F.xxhash64("a"), F.lit(parts))))
    links = staged(_confirmed(first, sets, least), "first-links")
    more = _across_groups(members, sketches, sets, staged(_joined_to(links), "first-groups"), least)
    linked = connected_components(links.unionByName(more))

    named = equal.join(linked, "node", "left").select("digest", "n_rows", F.coalesce("component", "node").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return join_counted(filled.select("doc_id", "n_shingles", "digest"), named, "digest").select(*columns).unionByName(
        rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
