"""Byte-level BPE by prefix dynamic programming.

The BPE encoding of every prefix of a byte string ends in one token, and only one token fits: it must end there, and
merging it with the last token of the prefix before it must leave both as they are. ``PrefixTable`` stores that last
token for every prefix. Encoding is linear in the length, appending bytes never changes earlier entries, and after an
edit only the entries near it are computed anew.

Texts are first split into pieces (words, numbers, punctuation, white space), each encoded separately. Executors map
texts in Arrow batches and remember the pieces they have seen; the rank file is read once and broadcast.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.llm.common import map_rows

#: How texts split into pieces; {L}, {N} and {S} stand for letters, numbers and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
_SPACES = r"\t-\r \x85\xa0"
_CACHED = 200_000


def _latin(category: str) -> str:
    return "".join(chr(c) for c in range(256) if unicodedata.category(chr(c))[0] == category)


_ANY = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}")).findall
_LATIN = re.compile(SPLIT.format(L=_latin("L"), N=_latin("N"), S=_SPACES)).findall
_BEYOND_LATIN = re.compile(r"[^\x00-\xff]").search


def split(text: str) -> list[str]:
    """The pieces of a text; texts within the first 256 code points take a faster pattern of the same meaning."""
    return _ANY(text) if _BEYOND_LATIN(text) else _LATIN(text)


class Vocabulary:
    """Ranks of byte strings, as in a .tiktoken file: a lower rank merges first; the rank is the token's id."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines()) }
        self.bytes = {r: t for t, r in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.tokens = ahocorasick.Automaton()  # finds all tokens that end at a byte
        for token, r in self.ranks.items():
            self.tokens.add_word(token.decode("latin-1"), (r, len(token)))
        self.tokens.make_automaton()
        self._fits = _Recent(4 * _CACHED)  # by both ids in one number
        self._packed = _Packed(self)

    def merge(self, data: bytes) -> list[int]:
        """Encode a short string by merging, time and again, the leftmost pair of lowest rank."""
        rank, never = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < never:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
        return [self.ranks[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: nothing) in an encoding."""
        known = self._fits.recall(before << 32 | token)
        if known is None:
            pair = [token] if before < 0 else [before, token]
            known = self.merge(b"".join(self.bytes[t] for t in pair)) == pair
            self._fits.keep(before << 32 | token, known)
        return known

    def packed(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._packed.__getitem__, split(text)))

    def encode(self, text: str) -> list[int]:
        return _unpacked(self.packed(text)).tolist()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


class _Recent(dict):
    """Up to ``size`` results in two generations.

    When the newer one is full it becomes the older one. What is asked for again moves back, so common keys stay.
    """

    def __init__(self, size: int):
        self.half, self.older = size // 2, {}

    def keep(self, key, value) -> None:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value

    def recall(self, key):
        """The value of a key in either generation, or None."""
        value = self.get(key)
        if value is None and (value := self.older.get(key)) is not None:
            self.keep(key, value)
        return value


class _Packed(_Recent):
    """Packed ids of the pieces seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(_CACHED)
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        known = self.recall(piece)
        if known is not None:
            return known
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = PrefixTable(self.vocabulary, data).tokens() if whole is None else [whole]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(piece) < 100:
            self.keep(piece, packed)
        return packed


def _unpacked(packed: bytes) -> array:
    ids = array("I", packed)
    if ids.itemsize != 4 or array("I", b"\1\0\0\0")[0] != 1:
        ids = array("L", (int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)))
    return ids


class PrefixTable:
    """The last token of every prefix of one piece; ``last[n]`` belongs to the first n bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _missing_entries(self) -> Iterator[int]:
        """Compute the entries that ``last`` lacks, one at a time, and yield each."""
        vocabulary, last = self.vocabulary, self.last
        known, begin = vocabulary._fits.get, max(0, len(last) - vocabulary.longest)
        for at, (token, size) in vocabulary.tokens.iter(self.data[begin:].decode("latin-1")):
            end = begin + at + 1
            if end == len(last):
                fits = known(last[end - size] << 32 | token)
                if fits or fits is None and vocabulary.fits(last[end - size], token):
                    last.append(token)
                    yield token
        if len(last) <= len(self.data):
            raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; all entries so far stay as they are."""
        self.data += more
        for _ in self._missing_entries():
            pass

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many entries were computed anew.

        Entries depend on the bytes and entries of one longest token before them. Once so many in a row, all of them
        behind the edit, are as they were, the rest is too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[: start + 1], 0
        for end, _ in enumerate(self._missing_entries(), start + 1):
            same = same + 1 if end > start + len(new) and self.last[-1] == old[end - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift + 1 :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.bytes[out[-1]])
        return out[::-1]


class EncodedText:
    """A text with its tokens that can grow: only its last two pieces are ever split anew."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.pieces = vocabulary, split(text)

    def append(self, more: str) -> None:
        self.pieces[-2:] = split("".join(self.pieces[-2:]) + more)

    def tokens(self) -> list[int]:
        return _unpacked(b"".join(map(self.vocabulary._packed.__getitem__, self.pieces))).tolist()


@functools.lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    """One vocabulary per Python process, with what it has learnt of pieces and pairs."""
    return Vocabulary(lines)


def _mapped(docs: DataFrame, rank_file: str, columns: list[str], schema: str, work: Callable) -> DataFrame:
    """Map rows with the vocabulary of ``rank_file``, a local file that only the driver opens."""
    with open(rank_file, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())
    return map_rows(docs.select(*columns, F.coalesce("text", F.lit(""))), schema,
                    lambda *values: work(vocabulary(lines.value), *values))


def token_report(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and
    decoded_sha256. A null or empty text has no tokens. Repeated rows are each returned; other columns are ignored."""
    def digest(known, ids, texts):
        for i, text in zip(ids, texts):
            packed = known.packed(text)
            decoded = known.decode(_unpacked(packed))
            yield i, len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _mapped(docs, rank_file, ["doc_id"],
                   "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)


def tokenize_documents(docs: DataFrame, rank_file: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of (doc_id, lang, source, tokens), ready for packing into training sequences; a null text has no tokens.

    The columns named in ``keep`` come before the tokens.
    """
    def encode(known, *columns):
        return zip(*columns[:-1], map(known.encode, columns[-1]))

    kept = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in keep)
    return _mapped(docs, rank_file, ["doc_id", "lang", "source", *keep],
                   f"doc_id bigint, lang string, source string, {kept}tokens array<int>", encode)
