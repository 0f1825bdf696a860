"""Drop lines that many documents share, with levelled sorted runs of line hashes.

``LineRuns`` keeps how many documents each line key was found in, as sorted runs of (hash, documents) files. Every
batch of documents first anti-joins the runs of settled keys, those already found in enough documents, and adds the
counts of the other keys as a new run. When a level has ``fanout`` runs they are merged into one run of the next level,
so a key is rewritten a logarithmic number of times, however many batches come.

A key is the line without ASCII white space at its ends, with A-Z in lower case. Keys are compared by 64-bit hash.
Counting combines inside each task before the shuffle, so a line that a third of all documents share is no hot spot.
"""

from __future__ import annotations

import hashlib

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstrail.llm.common import ROW_KEYS, map_rows, small, staged, utf8, with_row_keys
from dnstrail.session import scratch_path


def line_key(line: bytes) -> int | None:
    """Signed 64-bit hash of a line's key; None for a blank line, which is never dropped."""
    key = line.strip().lower()
    return xxhash.xxh64_intdigest(key) - 2**63 if key else None


class LineRuns:
    """Runs of (line, docs), sorted by line hash and kept in levels below one scratch folder."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, counts: DataFrame) -> DataFrame:
        return staged(counts.repartitionByRange("line").sortWithinPartitions("line"), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Count one batch: a row of ``lines`` is one line hash of one document, without repeats inside a document."""
        new = lines.groupBy("line").agg(F.count("*").alias("docs"))
        if any(self.levels):
            new = new.join(self.settled().select("line"), "line", "left_anti")
        self.levels[0].append(self._write(new))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(_merged(runs)))
            self.levels[level] = []

    def settled(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far."""
        runs = [r for level in self.levels for r in level]
        return _merged(runs).filter(F.col("docs") >= self.min_docs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    union = runs[0]
    for run in runs[1:]:
        union = union.unionByName(run)
    return union.groupBy("line").agg(F.sum("docs").alias("docs"))


def shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Per document that has any, the hashes of its lines found in at least ``min_docs`` documents: row keys, lines."""
    keyed = with_row_keys(docs).select(*ROW_KEYS, utf8())

    def distinct_lines(a, b, texts):
        for x, y, text in zip(a, b, texts):
            for line in {line_key(line) for line in text.split(b"\n")} - {None}:
                yield x, y, line

    lines = map_rows(keyed, f"{ROW_KEYS[0]} bigint, {ROW_KEYS[1]} bigint, line bigint", distinct_lines)
    lines = lines.withColumn("batch", F.pmod(F.spark_partition_id(), F.lit(batches)))
    path = scratch_path(docs.sparkSession, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = docs.sparkSession.read.schema(lines.schema).parquet(path)
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))
    common = lines.join(runs.settled().select("line"), "line", "left_semi")
    return common.groupBy(*ROW_KEYS).agg(F.collect_set("line").alias("lines"))


def _with_shared(docs: DataFrame, min_docs: int) -> DataFrame:
    """``docs`` with row keys and the column ``_shared`` of line hashes to drop; texts are never sorted."""
    shared = staged(shared_lines(docs, min_docs).withColumnRenamed("lines", "_shared"), "shared-lines")
    size = shared.agg(F.sum(F.size("_shared"))).first()[0] or 0
    return with_row_keys(docs).join(small(shared, size), ROW_KEYS, "left")


def _kept(text: bytes, shared: list[int] | None) -> tuple[int, int, bytes]:
    """Number of lines, number dropped, and the text that stays."""
    lines = text.split(b"\n")
    if not shared:
        return len(lines), 0, text
    drop = set(shared)
    stay = [line for line in lines if line_key(line) not in drop]
    return len(lines), len(lines) - len(stay), b"\n".join(stay)


def line_report(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, n_lines, n_dropped and kept_sha256 of what stays.

    Texts split at line feeds only. A null or empty text is one blank line; blank lines always stay. Repeated rows
    count as separate documents. An empty table gives an empty result.
    """
    def digest(ids, texts, shared):
        for i, text, drop in zip(ids, texts, shared):
            total, dropped, kept = _kept(text, drop)
            yield i, total, dropped, hashlib.sha256(kept).hexdigest()

    return map_rows(_with_shared(docs, min_docs).select("doc_id", utf8(), "_shared"),
                    "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string", digest)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with the same columns, its texts without the lines that ``min_docs`` or more documents share.

    A null text stays null. A document keeps its row even if nothing of its text is left; n_chars follows the text.
    """
    @F.udf("string", useArrow=True)
    def kept(text, shared):
        return text if text is None else _kept(text.encode(), shared)[2].decode()

    out = _with_shared(docs, min_docs).withColumn(
        "text", F.when(F.col("_shared").isNull(), F.col("text")).otherwise(kept("text", "_shared")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
