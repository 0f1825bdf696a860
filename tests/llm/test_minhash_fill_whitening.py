"""Near duplicates by word pairs, fill-in-the-middle texts and whitening, against brute force on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest

from dnstrail.llm import fill_middle, minhash, whitening


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def pairs_of_words(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def components(sets, least=80):
    """Smallest id reachable over links between sets; {id: component}."""
    linked = lambda a, b: a and b and 100 * len(a & b) >= least * len(a | b)
    group = {i: i for i in sets}
    near = {i: [j for j in sets if i == j or linked(sets[i], sets[j])] for i in sets}
    while True:
        new = {i: min(group[j] for j in near[i]) for i in sets}
        if new == group:
            return group
        group = new


def edited(pick, words, changes):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_links_match_brute_force(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdeé", k=5))
    texts = [None, "", " \n\t", "one", "ONE ", "one two", "One\ttwo", "a b a b a", "b a b", " ", "x " * 5000]
    for length in (4, 5, 6, 8, 12, 40, 150, 1500):
        for _ in range(3):
            base = [word() for _ in range(length)]
            texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:-1]), " ".join([*base, "end"])]
            texts += [edited(pick, base, pick.randint(1, 1 + length // 8)) for _ in range(4)]
    docs = spark.createDataFrame([(7 * i % 1009, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_shingles int, node string")
    got = by_id(minhash.near_duplicates(docs))
    sets = {7 * i % 1009: pairs_of_words(t) for i, t in enumerate(texts)}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    want = components(sets)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(r["kept"] == (i == want[i]) for i, r in got.items()) and len(set(want.values())) < len(texts) - 40
    assert minhash.near_duplicates(docs.filter("false")).collect() == []


def test_large_group_of_near_copies_keeps_its_outsiders_apart(spark, monkeypatch):
    """Copies with so many edits that only some are linked; small blocks make the search use several."""
    monkeypatch.setattr(minhash, "_BLOCK", 16)
    pick = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = [edited(pick, base, pick.randint(1, 7)) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = components({i: pairs_of_words(t) for i, t in enumerate(texts)})
    assert 5 < len(set(want.values())) < 200
    assert {i: r["component_id"] for i, r in by_id(minhash.near_duplicates(docs)).items()} == want


def test_near_copies_are_compared_once_per_hub_and_not_per_band(spark, monkeypatch):
    """Texts with many bands in common, some of them too far from all others for a link."""
    dealt, map_groups = [], minhash.map_groups

    def counted(df, *more):
        if "lent" in df.columns and "hashes" not in df.columns:
            dealt.append(df.count())
        return map_groups(df, *more)

    monkeypatch.setattr(minhash, "map_groups", counted)
    pick = random.Random(9)
    base = [f"w{i}" for i in range(80)]
    texts = [edited(pick, base, 12 if i % 8 == 7 else pick.randint(1, 3)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = components({i: pairs_of_words(t) for i, t in enumerate(texts)})
    assert len(set(want.values())) > 20
    assert {i: r["component_id"] for i, r in by_id(minhash.near_duplicates(docs)).items()} == want
    assert len(dealt) == 1 and dealt[0] < 8 * len(texts)


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, "d e f"), (5, "x y"), (5, "a b c")], "doc_id bigint, text string")
    got = sorted(minhash.near_duplicates(docs).select("doc_id", "component_id", "kept").collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, None, True), (None, 3, False), (3, 3, True), (5, 3, False), (5, 5, True)], key=repr)


def test_estimates_come_near_the_similarity():
    rng = np.random.default_rng(5)
    for size, shared in ((100, 80), (1000, 900), (30_000, 20_000)):
        estimates = []
        for _ in range(30):
            union = rng.integers(0, 2**63, 2 * size - shared, np.uint64) * np.uint64(2)
            a, b = (minhash.registers(np.unique(x)) for x in (union[:size], union[size - shared :]))
            used = ((a > 0) | (b > 0)).sum()
            chance = float(minhash.chance_matches(size, size)) * minhash.BUCKETS / used
            estimates.append((((a == b) & (a > 0)).sum() / used - chance) / (1 - chance))
        assert abs(np.mean(estimates) - shared / (2 * size - shared)) < 0.04


def test_chance_matches_of_unrelated_sets():
    rng = np.random.default_rng(6)
    sizes, equal = (3000, 500), 0
    for _ in range(3000):
        a, b = (minhash.registers(np.unique(rng.integers(0, 2**64 - 1, n, np.uint64))) for n in sizes)
        equal += ((a == b) & (a > 0)).sum()
    want = float(minhash.chance_matches(*sizes)) * minhash.BUCKETS * 3000
    assert abs(equal - want) < 5 * want**0.5


FILL_TEXTS = [None, "", "a", "word", "two words", "é1 ü😀 mixed\r\nlines here $1 \\2", "has <S> inside", "<", "ends with <P",
              "\0\n", "x" * 3000, "ab, " * 30_000]


def test_fill_in_middle_matches_a_plain_version(spark):
    texts = [(i, FILL_TEXTS[i % len(FILL_TEXTS)], "c", "x") for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, form string, n string")
    got = by_id(fill_middle.fill_report(docs))
    outputs = by_id(fill_middle.fill_in_middle(docs))
    seen = set()
    for i, text, *_ in texts:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert outputs[i]["output"] == output
        digest = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
        chars = [None, None] if plain else [len(prefix), len(middle)]
        assert tuple(got[i]) == (i, len(units), form, *chars, *digest)
        seen.add(form)
    assert seen == {"plain", "psm", "spm"}


def test_fill_in_middle_of_rows_without_id_or_table(spark):
    docs = spark.createDataFrame([(None, "some text here")] * 2, "doc_id bigint, text string")
    one, two = fill_middle.fill_report(docs).collect()
    assert one == two and one["restored_sha256"] == hashlib.sha256(b"some text here").hexdigest()
    assert fill_middle.fill_report(docs.filter("false")).collect() == []


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(data)] + [(900 + i, data[i].tolist(), 0) for i in range(30)]
    rows += [(1000, None, 0), (1001, [], 0), (1002, [None] * 20, 0), (1003, [float("nan")] * 20, 0), (1004, [1.0] * 3, 0),
             (1005, [float("inf")] * 20, 0), (None, data[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int").repartition(5)
    got = whitening.whiten(table).orderBy("vec_id", "component").collect()
    assert len(got) == 431 * 16

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov((fit - sums / n).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = (x - sums / n) @ axes / np.sqrt(values)
    mine = np.array([r["whitened"] for r in got if r["vec_id"] is not None and r["vec_id"] < 400]).reshape(400, 16)
    assert np.allclose(mine * np.sign(mine[0]), want * np.sign(want[0]), atol=1e-8)
    assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in got)
    for r in got[16:]:
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / covariance.trace(), rel=1e-10)
        original = r["vec_id"] if r["vec_id"] is not None and r["vec_id"] < 400 else (r["vec_id"] or 900) - 900
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[original], sums))


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(table).collect() == whitening.whiten(table.filter("false")).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id bigint, embedding array<double>")
    got = whitening.whiten(line).collect()
    assert [r["component"] for r in got] == [1] * 5 and all(r["explained"] == pytest.approx(1) for r in got)
    wide = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])] + [(i, [0.0, float(i)]) for i in range(3, 9)],
                                 "vec_id bigint, embedding array<double>")
    assert {r["deviation"] is None for r in whitening.whiten(wide).collect()} == {True, False}


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 3, 3, 1, 1, 1, 0, 0], [4] * 10, [1 + 1e-9 * i for i in range(10)], [1e12, 1, 1e-2, 0]])
def test_eigenpairs_of_close_and_equal_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(8).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    largest = sorted(spectrum, reverse=True)[: len(values)]
    assert len(values) >= min(8, sum(v > 0.1 for v in spectrum))
    assert np.allclose(values, largest, atol=1e-13 * max(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    form = whitening.tridiagonal(matrix)
    assert whitening.count_above(form, max(spectrum) * 2) == 0 and whitening.count_above(form, -1.0) == len(spectrum)
