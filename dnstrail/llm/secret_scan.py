"""Find secrets by fixed patterns and by formats inferred from labelled credentials.

Fixed patterns find assignments to secret-like names, access keys and long hexadecimal strings. Their values, labelled
by kind, are examples of credential formats. For each kind a prefix tree of the examples (as sequences of character
classes) is generalised by merging states whose observed frequencies do not differ significantly. The result is a
probabilistic automaton that says how likely a string is under the format. All other tokens of a format's characters
that are as long as its shortest example are scored. Those at least as likely as nearly all examples, and whose
neighbouring characters are likelier in the examples than in ordinary text, are reported as well.

A first pass over the texts finds the examples and counts pairs of characters in the rest; a second one reports spans.
At most ``max_examples`` examples per kind are used to infer formats. Every candidate is scored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.llm.common import map_rows, staged

#: Kinds of fixed pattern in the order in which they are listed: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (re.compile(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: The kind of spans that only an inferred format explains.
INFERRED = "format"
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_LONG_HEX = re.compile(r"[0-9a-f]{32}").search
_MARKS = "+/_=.-"


def fixed_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind index, end, value) of all fixed-pattern matches, leftmost and non-overlapping within each kind."""
    out = []
    low = text.lower()
    for kind, (name, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if name == "assign" and not ((":" in text or "=" in text) and any(n in low for n in _NAMES)):
            continue
        if name == "access" and "AKIA" not in text or name == "hex" and not _LONG_HEX(text):
            continue
        out += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(out)


def token_pattern(examples: list[str]) -> re.Pattern:
    """Whole tokens of the kinds of letters, the digits and the marks in ``examples``, at least as long as the shortest."""
    used = set("".join(examples))
    chars = "".join(c for c in ("0-9", "a-f", "g-z", "A-F", "G-Z") if any(c[0] <= x <= c[2] for x in used))
    chars += "".join(re.escape(c) for c in _MARKS if c in used)
    return re.compile(f"(?<![A-Za-z0-9{chars}])[{chars}]{{{min(map(len, examples))},}}+(?![A-Za-z0-9])")


_CODES = np.zeros(256, np.int64)  # letters of either case, digits as one, all else 0
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[48:58] = 27


def _pairs(text: str) -> np.ndarray:
    """Codes of neighbouring characters as one number each; the text's ends count as blanks."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)]
    return codes[:-1] * 28 + codes[1:]


def _pair_weights(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each character given the one before, from counts of pairs."""
    counts = counts.reshape(28, 28) + 1.0
    return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()


_CLASSES = str.maketrans(
    {c: k for k, cs in {"0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF",
                        "Z": "GHIJKLMNOPQRSTUVWXYZ", "+": "+/=", "-": "-_."}.items() for c in cs})


class Automaton:
    """A probabilistic automaton over character classes, inferred by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.tokens = token_pattern(examples) if examples else None
        self.pairs = _pair_weights(np.bincount(_pairs(" ".join(examples)), minlength=784))
        self.ends: list[int] = [0]
        self.steps: list[dict[str, list[int]]] = [{}]  # class -> [next state, times taken]
        self.margin = math.sqrt(math.log(2 / alpha) / 2)
        for example in examples:
            state = 0
            for c in example.translate(_CLASSES):
                if c not in self.steps[state]:
                    self.steps[state][c] = [len(self.steps), 0]
                    self.steps.append({})
                    self.ends.append(0)
                self.steps[state][c][1] += 1
                state = self.steps[state][c][0]
            self.ends[state] += 1
        self._generalise()
        scores = sorted(self.likelihood(e) for e in examples)
        self.least = scores[len(scores) // 50] if scores else 0.0

    def _seen(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.steps[state].values())

    def _differ(self, f: int, n: int, g: int, m: int) -> bool:
        """Whether frequencies f of n and g of m differ significantly (Hoeffding bound)."""
        return bool(n and m) and abs(f / n - g / m) > self.margin * (n**-0.5 + m**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._seen(a), self._seen(b)
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.steps[a].keys() | self.steps[b].keys():
                x, y = self.steps[a].get(c), self.steps[b].get(c)
                if self._differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y and x[0] != y[0]:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the tree below ``tree`` to the states that the same steps reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.ends[a] += self.ends[b]
            for c, (state, n) in self.steps[b].items():
                if c in self.steps[a]:
                    self.steps[a][c][1] += n
                    todo.append((self.steps[a][c][0], state))
                else:
                    self.steps[a][c] = [state, n]

    def _generalise(self) -> None:
        """Keep a set of settled states; merge each state next to it into a compatible one, or settle it."""
        settled = [0]
        while True:
            edge = next(((s, c) for s in settled for c in sorted(self.steps[s]) if self.steps[s][c][0] not in settled), None)
            if edge is None:
                break
            state, c = edge
            new = self.steps[state][c][0]
            match = next((s for s in settled if self._compatible(s, new)), None)
            if match is None:
                settled.append(new)
            else:
                self.steps[state][c][0] = match
                self._fold(match, new)

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood per character, the end included; minus infinity if the format has no such string."""
        state, total = 0, 0.0
        for c in token.translate(_CLASSES):
            step = self.steps[state].get(c)
            if step is None:
                return -math.inf
            total += math.log(step[1] / self._seen(state))
            state = step[0]
        return (total + math.log(self.ends[state] / self._seen(state))) / (len(token) + 1) if self.ends[state] else -math.inf

    def accepts(self, token: str) -> bool:
        return self.likelihood(token) >= self.least


def infer_formats(examples: DataFrame, max_examples: int = 500) -> dict[str, Automaton]:
    """One automaton per kind from rows of (kind, value); values of a kind are picked by hash, repeats left out."""
    order = Window.partitionBy("kind").orderBy("pick", "value")
    picked = (
        examples.distinct().withColumn("pick", F.xxhash64("value"))
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= max_examples).select("kind", "value").collect()
    )
    found = defaultdict(list)
    for r in sorted(picked):
        found[r["kind"]].append(r["value"])
    return {kind: Automaton(values) for kind, values in found.items() if len(values) >= 10}


def _touched(taken: list[tuple[int, int, int, str]], at: int, start: int, end: int) -> bool:
    """Whether a span from number ``at`` on, ordered by start, overlaps ``start`` to ``end``."""
    while at < len(taken) and taken[at][0] < end:
        if taken[at][2] > start:
            return True
        at += 1
    return False


def format_spans(text: str, taken: list[tuple[int, int, int, str]], formats: list[Automaton],
                 ordinary: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the tokens that no fixed span touches and that some format explains better than ordinary text.

    A token is tried as it stands and without the marks around it. Of spans inside one another the widest is returned.
    """
    found = set()
    for known in formats:
        at = 0
        for m in known.tokens.finditer(text):
            while at < len(taken) and taken[at][2] <= m.start():
                at += 1
            if _touched(taken, at, m.start(), m.end()):
                continue
            bare = m[0].strip(_MARKS)
            for token in dict.fromkeys((m[0], bare)):
                pairs = _pairs(token)
                if token and known.accepts(token) and known.pairs[pairs].sum() > ordinary[pairs].sum():
                    start = m.start() + m[0].index(token)
                    found.add((start, start + len(token)))
                    break
    out = []
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or end > out[-1][1]:
            out.append((start, end))
    return out


def scan_secrets(docs: DataFrame, max_examples: int = 500) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    Spans are written kind:start:end in code points, end exclusive, ordered by start and then kind, joined by commas.
    base_sha256 covers the fixed patterns' spans only. A null text has no spans. Kinds with fewer than ten different
    examples give no format. Repeated rows are each returned; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")))

    def learn(_, texts):
        counts = np.zeros(784, np.int64)
        for text in texts:
            at, rest = 0, []
            for start, kind, end, value in fixed_spans(text):
                yield kind, value, None
                rest.append(text[at:start])
                at = max(at, end)
            counts += np.bincount(_pairs(" ".join([*rest, text[at:]])), minlength=784)
        yield None, None, counts.tolist()

    seen = staged(map_rows(texts, "kind int, value string, pairs array<bigint>", learn), "secret-examples")
    formats = list(infer_formats(seen.filter("kind IS NOT NULL").select("kind", "value"), max_examples).values())
    counts = np.zeros(784, np.int64)
    for pair, n in seen.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col")).collect():
        counts[pair] = n
    ordinary, names = _pair_weights(counts), [*PATTERNS, INFERRED]

    def report(ids, texts):
        for i, text in zip(ids, texts):
            fixed = fixed_spans(text)
            spans = [s[:3] for s in fixed]
            more = [(start, len(PATTERNS), end) for start, end in format_spans(text, fixed, formats, ordinary)]
            listed = [",".join(f"{names[k]}:{a}:{b}" for a, k, b in x) for x in (spans, sorted(spans + more))]
            n = [sum(k == kind for _, k, _ in spans) for kind in range(len(PATTERNS))]
            yield i, *n, hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]

    return map_rows(texts, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string", report)
