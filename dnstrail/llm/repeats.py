"""Remove long passages that occur more than once, byte by byte.

The longest-previous-factor array tells for each position how long a string starting there has occurred before. It
follows from suffix order: the earlier match is found at the nearest suffixes with a smaller position. Here only matches
of at least ``length`` bytes count, so suffixes are ordered by their first ``length`` bytes alone, and a position has an
earlier match exactly if it is not the smallest position among the suffixes equal to it in that order.

Ordering all suffixes of a corpus would shuffle many times its size. Two equal strings of ``length`` bytes contain the
same anchor, though: the smallest hash among their shorter substrings. So a document is first cut into units, runs of
suffixes with the same anchor. Units that are equal as a whole settle all their suffixes at once. Only where an anchor
occurs in differing units (at the edges of copied passages) are single suffixes put in order, one unit of each kind. A
passage that many documents share is combined inside tasks before any shuffle. Strings are compared by 64-bit hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.llm.common import ROW_KEYS, map_rows, small, staged, utf8, with_row_keys

_ANCHOR = 128
_BLOCK = 1 << 20
#: How many differing units with one anchor a batch sends to the anchor's task; two suffice to show that they differ.
_KINDS = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


_UP, _DOWN = _powers(_BASE, _BLOCK + 4096), _powers(_INVERSE, _BLOCK + 4096)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class _Hashes:
    """Hashes of any substrings of one block of bytes, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)])])

    def every(self, length: int) -> np.ndarray:
        """Of all substrings of ``length`` bytes, by their start."""
        raw = self.sums[length:] - self.sums[:-length]
        return _mixed(raw * _DOWN[: len(raw)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in every window of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def units(data: bytes, length: int) -> list[tuple[np.ndarray, ...]]:
    """Runs of suffixes with one anchor: (anchor hash, hash of the whole unit, first start, last start) in arrays.

    Very long texts go block by block, so memory stays bounded; a run may be cut at a block's edge.
    """
    out = []
    for begin in range(0, len(data) - length + 1, _BLOCK):
        block = np.frombuffer(data, np.uint8, min(_BLOCK + length - 1, len(data) - begin), begin)
        hashes = _Hashes(block)
        anchors = hashes.every(_ANCHOR)
        at = _leftmost_minimum(anchors, length - _ANCHOR + 1)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        whole = hashes.between(first, last + length) * _BASE + (at[first] - first).astype(np.uint64)
        out.append((anchors[at[first]].view(np.int64), whole.view(np.int64), first + begin, last + begin))
    return out


def _seen_again(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value, whether an equal one comes before it and whether one comes after it."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    before, after = np.zeros(len(values), bool), np.zeros(len(values), bool)
    before[order[1:][same]] = True
    after[order[:-1][same]] = True
    return before, after


def _own_key(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key that a row shares with no other, for rows that need not meet their equals."""
    with_place = a.view(np.uint64) * _BASE + b.view(np.uint64) + first.view(np.uint64) * _INVERSE
    return _mixed(with_place).view(np.int64)


def _in_order(batch: pa.RecordBatch) -> list[tuple]:
    """The batch's rows as tuples, ordered by row keys."""
    return sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:2])


def _unit_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per different unit of a document; ``again`` has the first starts of its further copies in there.

    Text that repeats itself over and over thus stays a few rows. What a batch of documents shares is settled in the
    batch: of equal units only the first one goes to the task of its anchor, and of the many units that the edges of a
    common passage make, only a few. The others get a key of their own, with what is known of them: ``before`` and
    ``after`` for equal units on either side, ``edge`` for an anchor that occurs in differing units. An anchor's task
    thus gets a few rows per batch, however many documents share it.
    """
    names = [*ROW_KEYS, "anchor", "whole", "first", "last", "before", "after", "edge", "again"]

    def run(batches):
        for batch in batches:
            columns, sizes, again = [], [], []
            for a, b, text in _in_order(batch):
                for anchor, whole, first, last in units(text, length):
                    order = np.argsort(whole, kind="stable")
                    new = np.append(True, np.diff(whole[order]) != 0)
                    at = order[new]
                    columns.append((np.full(len(at), a), np.full(len(at), b), anchor[at], whole[at], first[at], last[at]))
                    sizes.append(np.diff(np.append(np.flatnonzero(new), len(order))) - 1)
                    again.append(first[order[~new]])
            if columns:
                a, b, anchor, whole, first, last = (np.concatenate(c) for c in zip(*columns))
                before, after = _seen_again(whole)
                edge = np.zeros(len(whole), bool)
                kinds = np.flatnonzero(~before)
                kinds = kinds[np.argsort(anchor[kinds], kind="stable")]
                edge[kinds[_KINDS:]] = anchor[kinds[_KINDS:]] == anchor[kinds[:-_KINDS]]
                anchor = np.where(before | edge, _own_key(a, b, first), anchor)
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                copies = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(again)))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (a, b, anchor, whole, first, last, before, after, edge)), copies], names)

    return docs.select(*ROW_KEYS, utf8()).mapInArrow(
        run, ", ".join(f"{c} bigint" for c in names[:6]) + ", before boolean, after boolean, edge boolean, again array<bigint>")


def _matches(rows: DataFrame, group: list[str], keep_first: bool) -> DataFrame:
    """Add ``earlier`` and ``matched`` for rows in suffix order: equal ones lie side by side, ordered by position.

    The neighbour before is the nearest smaller position. If the first copy is to stay, only that one counts. Neighbours
    that were found inside a batch count as well.
    """
    order = Window.partitionBy(*group).orderBy(*ROW_KEYS, "first")
    earlier = F.col("before") | F.lag("first").over(order).isNotNull()
    return rows.withColumn("earlier", earlier).withColumn(
        "matched", F.col("earlier") if keep_first else F.col("earlier") | F.col("after") | F.lead("first").over(order).isNotNull())


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Per document that has any, the bytes covered by strings of ``length`` bytes that start anywhere else too.

    ``docs`` has the row keys and text. Returns the keys and ``spans``, separate (start, end) pairs in order. With
    ``keep_first`` only strings that occur before are covered, in the order of row keys and position.
    """
    same_anchor = Window.partitionBy("anchor")
    rows = _unit_rows(docs, length).repartition("anchor").withColumn(
        "kinds", F.col("edge") | (F.min("whole").over(same_anchor) != F.max("whole").over(same_anchor)))
    found = staged(_matches(rows, ["anchor", "whole"], keep_first).filter("matched OR kinds OR size(again) > 0"), "repeat-units")

    # One unit of each kind stands for its copies; its suffixes are put in order one by one.
    edges = found.filter("kinds AND NOT earlier").groupBy(*ROW_KEYS).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    edges = staged(edges, "repeat-edges")
    size = edges.agg(F.sum(F.size("runs"))).first()[0] or 0

    def suffixes(batches):
        for batch in batches:
            columns = []
            for a, b, text, runs in _in_order(batch):
                for begin, starts in _by_block(runs):
                    block = np.frombuffer(text, np.uint8, min(_BLOCK + length - 1, len(text) - begin), begin)
                    hashes = _Hashes(block).between(starts - begin, starts - begin + length).view(np.int64)
                    columns.append((np.full(len(starts), a), np.full(len(starts), b), hashes, starts))
            if columns:
                a, b, suffix, first = (np.concatenate(c) for c in zip(*columns))
                before, after = _seen_again(suffix)
                suffix = np.where(before, _own_key(a, b, first), suffix)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (a, b, suffix, first, before, after))], [*ROW_KEYS, "suffix", "first", "before", "after"])

    single = docs.join(small(edges, size), ROW_KEYS).select(*ROW_KEYS, utf8(), "runs").mapInArrow(
        suffixes, f"{ROW_KEYS[0]} bigint, {ROW_KEYS[1]} bigint, suffix bigint, first bigint, before boolean, after boolean")
    single = _matches(single, ["suffix"], keep_first).filter("matched").select(*ROW_KEYS, "first", F.col("first").alias("last"))
    whole = found.filter("matched" if keep_first else "matched OR size(again) > 0").select(*ROW_KEYS, "first", "last")
    copies = found.select(*ROW_KEYS, F.explode("again").alias("copy"), (F.col("last") - F.col("first")).alias("more"))
    copies = copies.select(*ROW_KEYS, F.col("copy").alias("first"), (F.col("copy") + F.col("more")).alias("last"))
    starts = whole.unionByName(copies).unionByName(single)
    covered = starts.groupBy(*ROW_KEYS).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    return map_rows(covered, f"{ROW_KEYS[0]} bigint, {ROW_KEYS[1]} bigint, spans array<struct<start:bigint,stop:bigint>>",
                    lambda a, b, runs: zip(a, b, (_joined(r, length) for r in runs)))


def _by_block(runs: list[dict]):
    """Starts of the runs' suffixes, by the block of text they lie in."""
    starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
    for block in np.unique(starts // _BLOCK):
        yield int(block) * _BLOCK, starts[starts // _BLOCK == block]


def _joined(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Bytes covered by strings of ``length`` bytes from the given ranges of starts, as separate spans."""
    out: list[list[int]] = []
    for r in runs:
        if out and r["first"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], r["last"] + length)
        else:
            out.append([r["first"], r["last"] + length])
    return [tuple(x) for x in out]


def _without(text: bytes, spans: list[dict] | None) -> bytes:
    parts, at = [], 0
    for span in spans or ():
        parts.append(text[at : span["start"]])
        at = span["stop"]
    return b"".join([*parts, text[at:]])


def _with_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    keyed = with_row_keys(docs)
    spans = staged(repeated_spans(keyed.select(*ROW_KEYS, "text"), length, keep_first), "repeat-spans")
    size = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    return keyed.join(small(spans, size), ROW_KEYS, "left")


def repeat_report(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, n_bytes, n_removed, n_spans and kept_sha256 of what stays.

    Texts are UTF-8 bytes; null counts as empty, and texts shorter than ``length`` stay whole. Matches never cross
    documents but may overlap, also in one document. Copies of a row, its doc_id included, match each other.
    """
    def digest(ids, texts, spans):
        for i, text, found in zip(ids, texts, spans):
            kept = _without(text, found)
            yield i, len(text), len(text) - len(kept), len(found or ()), hashlib.sha256(kept).hexdigest()

    return map_rows(_with_spans(docs.select("doc_id", "text", "source"), length, keep_first).select("doc_id", utf8(), "spans"),
                    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", digest)
