"""Judge text quality by fixed rules and a calibrated classifier over hashed word and character n-grams.

A document first has to pass rules on its length and on repeated passages. What passes is judged by a logistic
regression over hashed single words, word pairs and character triples, each by its share of the text. It is trained on a
bounded sample of labelled rows, three quarters of it; the last quarter calibrates the scores to probabilities (Platt
scaling), so that the fixed threshold means the same after every training. Texts are scored whole, in Arrow batches.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.llm.common import map_rows
from dnstrail.llm.linear import Sparse, minimise, sigmoid

_BITS = 15
_WINDOW = 8
_WEIGHTS = np.cumprod(np.full(_WINDOW, 0x9E3779B97F4A7C15, np.uint64))
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _bins(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


def n_grams(data: bytes, words: np.ndarray) -> list[np.ndarray]:
    """Bins of the single words, word pairs and character triples of a text; each kind has its own range of bins."""
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    triples = b[:-2] << np.uint64(16) | b[1:-1] << np.uint64(8) | b[2:]
    kinds = (words, words[:-1] * np.uint64(31) + words[1:], triples)
    return [_bins(x) + np.uint64(i << _BITS) for i, x in enumerate(kinds)]


def repeated_words(words: np.ndarray) -> int:
    """Number of words that lie in a window of eight words found at least twice in the text."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    windows = sum((words[i : i + n] * _WEIGHTS[i] for i in range(_WINDOW)), np.zeros(n, np.uint64))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    marks = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    marks[twice] += 1
    marks[twice + _WINDOW] -= 1
    return int((np.cumsum(marks) > 0).sum())


def signals(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words))


@dataclass
class QualityModel:
    """One weight per bin, and the slope and offset that turn scores into probabilities of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, grams: list[np.ndarray]) -> float:
        score = sum(float(self.weights[g].mean()) for g in grams if len(g))
        return float(sigmoid(self.slope * score + self.offset))


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 3000) -> QualityModel:
    """Fit on at most ``max_labelled`` labels, picked by hash of doc_id: ``labels`` has doc_id and quality (1 good, 0 bad).

    Null labels are left out. If only one kind of label is left, every document gets the same probability, 1 or 0, and
    1 without any label.
    """
    chosen = labels.filter("quality IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled)

    def shares(good, texts):
        for label, data in zip(good, texts):
            found = [np.unique(g, return_counts=True) for g in n_grams(data, _hashes(data.split()))]
            yield (label, np.concatenate([b for b, _ in found]).astype(np.int32).tolist(),
                   np.concatenate([n / max(1, n.sum()) for _, n in found]).tolist())

    held = map_rows(
        docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("good", "text"),
        "good int, bins array<int>, shares array<float>", shares).toArrow().combine_chunks()
    bins, parts = (held.column(c).combine_chunks() for c in ("bins", "shares"))
    good, size = held.column("good").to_numpy().astype(np.float64), 3 << _BITS
    if len(set(good)) < 2:
        return QualityModel(np.zeros(size), 0.0, 40.0 if not len(good) or good[0] else -40.0)
    rows = np.repeat(np.arange(len(held)), bins.value_lengths().to_numpy())
    columns, values = bins.flatten().to_numpy(), parts.flatten().to_numpy().astype(np.float64)
    scale = 1 / np.sqrt(np.bincount(columns, values, minlength=size) / len(held) + 1e-5)  # rare bins vary less
    kept_out = np.arange(len(held)) % 4 == 3
    data = Sparse(rows, columns, values * scale[columns], (len(held), size))

    def loss(x):
        score = data.dot(x[1:]) + x[0]
        error = np.where(kept_out, 0.0, sigmoid(score) - good)
        value = np.where(kept_out, 0.0, np.logaddexp(0, score) - good * score).sum() + 0.5 * x[1:] @ x[1:]
        return value, np.concatenate([[error.sum()], data.back(error) + x[1:]])

    fitted = minimise(loss, np.zeros(size + 1), steps=60)
    score, target = data.dot(fitted[1:])[kept_out], good[kept_out]

    def calibration(x):
        line = x[0] * score + x[1]
        error = sigmoid(line) - target
        return (np.logaddexp(0, line) - target * line).sum() + 0.01 * x @ x, np.array([error @ score, error.sum()]) + 0.02 * x

    slope, offset = minimise(calibration, np.array([1.0, fitted[0]]))
    return QualityModel(fitted[1:] * scale, float(slope), float(offset))


def judge_quality(docs: DataFrame, model: QualityModel, keep_from: float = 0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and probability.

    Words are runs of anything but ASCII white space. The fixed rules fail a document of fewer than 20 words or with more
    than 30 % of its words in repeated windows; a null or empty text fails. Repeated rows are each returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(ids, texts):
        for i, text in zip(ids, texts):
            data = text.encode()
            words = _hashes(data.split())
            found = signals(text, words)
            failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEAT_PERCENT * found[0]
            chance = sent.value.probability(n_grams(data, words))
            yield i, *found, failed, not failed and chance >= keep_from, chance

    return map_rows(
        docs.select("doc_id", F.coalesce("text", F.lit(""))),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, probability double", judge)
