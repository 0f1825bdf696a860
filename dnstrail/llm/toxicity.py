"""Grade the toxicity of documents by cumulative-link ordinal regression.

The chance that a document's grade exceeds k is sigmoid(w.x - t_k): one weight per word, shared by all grades, and one
ordered threshold per grade. The sum of these chances is the expected severity.

Features are words and word beginnings; a feature's value is its share of the document's words, so long documents are
not graded up for a chance hit. The model is fitted on at most ``max_labelled`` labelled documents, with those features
whose presence depends on the label far beyond chance, found by a distributed count. All documents are then scored in
Arrow batches over their whole texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.llm.common import map_rows, staged
from dnstrail.llm.linear import Sparse, minimise, sigmoid

_words = re.compile(r"[^\W\d_]+").findall
_PREFIXES = (4, 6)
#: Shares are per this many words, and short texts count as this many words longer than they are.
_PER, _PAD = 50.0, 10


def _features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)]


class _WordScores(dict):
    """What each word adds to a score, worked out when it is first seen."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = sum(self.weights.get(f, 0.0) for f in _features(word))
        if len(self) < 100_000:
            self[word] = score
        return score


class SeverityModel:
    """Feature weights and ascending thresholds; ``expected`` grades a text from 0 (clean) to the highest grade."""

    def __init__(self, weights: dict[str, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, np.array(thresholds)
        self._known = _WordScores(weights)

    def expected(self, text: str | None) -> float:
        words = _words((text or "").lower())
        score = _PER * sum(map(self._known.__getitem__, words)) / (len(words) + _PAD)
        return float(sigmoid(score - self.thresholds).sum())


def fit_ordinal(rows: Sparse, grades: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds of the cumulative-link model with a ridge on the weights."""
    width, levels = rows.shape[1], int(grades.max(initial=0))

    def unpack(x):  # thresholds ascend: each is the one before plus a positive step
        return x[:width], x[width] + np.concatenate([[0.0], np.cumsum(np.exp(x[width + 1 :]))])

    def loss(x):
        w, cuts = unpack(x)
        above = sigmoid(rows.dot(w)[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]]))
        at = np.arange(len(grades))
        high, low = above[at, grades], above[at, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_cut = np.zeros(levels + 2)
        np.add.at(by_cut, grades, d_high)
        np.add.at(by_cut, grades + 1, -d_low)
        by_cut = by_cut[1:-1]
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([ridge * w - rows.back(d_high - d_low), tail[:1], tail[1:] * np.exp(x[width + 1 :])])
        return -np.log(chance).sum() + ridge / 2 * w @ w, slope

    start = np.zeros(width + levels)
    start[width] = 2.0
    return unpack(minimise(loss, start, steps=300))


def train_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, max_features: int = 2000) -> SeverityModel:
    """Fit the model on labelled documents: ``labels`` has doc_id and toxic (0 or 1; null rows are left out).

    At most ``max_labelled`` labels are used, picked by hash of doc_id. Labels only tell toxic from clean, so toxic
    documents are graded from 1 to 3 by the share of telling words in them, against the other toxic documents. Without
    telling words or without both kinds of label every document gets severity 0.
    """
    chosen = labels.filter("toxic IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled)

    seen = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("toxic", "text"), "labelled-texts")
    total = dict(seen.groupBy("toxic").count().collect())
    bad, good = total.get(1, 0), total.get(0, 0)
    if not bad or not good:
        return SeverityModel({}, [])

    def count_features(toxic, texts):  # adds up inside the batch, so that few rows are shuffled
        seen_in, bad_in = Counter(), Counter()
        for label, text in zip(toxic, texts):
            found = {f for w in set(_words(text.lower())) for f in _features(w)}
            seen_in.update(found)
            if label:
                bad_in.update(found)
        return ((f, bad_in[f], n) for f, n in seen_in.items())

    each = staged(map_rows(seen, "feature string, bad bigint, all bigint", count_features).groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("all").alias("all")).filter("bad > 0"), "feature-counts")
    expected = F.col("all") * F.lit(bad / (bad + good))
    clean = F.col("all") - F.col("bad")
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / expected)
                    + F.when(clean > 0, clean * F.log(clean / (F.col("all") - expected))).otherwise(0))
    telling = [r["feature"] for r in each.withColumn("surprise", surprise)
               .filter((F.col("bad") > expected) & (F.col("surprise") > 2 * math.log(20 * each.count() + 1)))
               .orderBy(F.desc("surprise"), "feature").limit(max_features).collect()]
    if not telling:
        return SeverityModel({}, [])
    index = {f: i for i, f in enumerate(telling)}

    def vectors(toxic, texts):
        for label, text in zip(toxic, texts):
            words = _words(text.lower())
            counts = Counter(index[f] for w in words for f in _features(w) if f in index)
            yield label, list(counts), [_PER * n / (len(words) + _PAD) for n in counts.values()]

    held = map_rows(seen, "toxic int, columns array<int>, shares array<double>", vectors).collect()
    rows = Sparse([i for i, r in enumerate(held) for _ in r["columns"]], [c for r in held for c in r["columns"]],
                  [v for r in held for v in r["shares"]], (len(held), len(telling)))
    toxic, share = np.array([r["toxic"] for r in held]), rows.dot(np.ones(len(telling)))
    grades = np.where(toxic == 1, 1 + np.searchsorted(np.quantile(share[toxic == 1], [1 / 3, 2 / 3]), share, "left"), 0)
    weights, thresholds = fit_ordinal(rows, grades, ridge=0.1)
    return SeverityModel(dict(zip(telling, weights.tolist())), thresholds.tolist())


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_above: float = 0.5) -> DataFrame:
    """Per row of ``docs``: doc_id, severity (expected grade), grade (rounded) and rejected (severity above the limit).

    Null and empty texts score as texts without any telling word. Other columns are ignored.
    """
    def score(ids, texts):
        for i, severity in zip(ids, map(model.expected, texts)):
            yield i, severity, round(severity), severity > reject_above

    return map_rows(docs.select("doc_id", "text"), "doc_id bigint, severity double, grade int, rejected boolean", score)


def keep_civil(docs: DataFrame, model: SeverityModel, reject_above: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose expected severity is above the limit; null texts stay."""
    @F.pandas_udf("boolean")
    def civil(texts: pd.Series) -> pd.Series:
        return texts.map(model.expected) <= reject_above

    return docs.filter(civil("text"))
