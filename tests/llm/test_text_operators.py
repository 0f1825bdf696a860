"""Text and vector operators against brute force, exact round trips and held-out labels, on rows made up here."""

import hashlib
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from dnstrail.llm import (byte_pairs, line_dedup, mixing, quality, repeats, secret_scan, sharding, simhash, toxicity,
                          vector_search)
from dnstrail.llm.queries import rank_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, shard string, spans string"


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use too."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 9))) for _ in range(400)]
    passage = " ".join(pick.choices(words, k=70))
    out = [None, "", " \n\t", "one", passage, passage, "ab " * 900, "Shared line \n" * 3]
    for i in range(40):
        body = " ".join(pick.choices(words, k=pick.randint(1, 200)))
        out.append(body + ("\n  shared LINE\n" if i % 3 == 0 else "\n") + (passage[i:] if i % 5 == 0 else "") + "\nend %d" % i)
    out += [out[10], out[10].replace("end", "fin")]
    return out


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_shards_are_even_and_gapless(spark, texts):
    got = by_id(sharding.shard_documents(table(spark, texts), shards=4, ranges=16, sample=200))
    data = [(t or "").encode() for t in texts]
    assert {i: (r["size"], r["text_crc32"]) for i, r in got.items()} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in enumerate(data)}
    total = sum(len(t) + 1 for t in data)
    for shard in range(4):
        mine = [r for r in got.values() if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= max(map(len, data)) + 1


def test_copies_share_a_shard_unless_they_are_many(spark):
    copies = [f"text {i} " * 5 for i in range(50) for _ in range(8)]
    got = sharding.shard_documents(table(spark, copies), shards=4, ranges=16, sample=200).collect()
    assert len({(r["text_crc32"], r["shard"]) for r in got}) == 50
    assert max(Counter(r["shard"] for r in got).values()) <= 110
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    same = sharding.shard_documents(table(spark, ["same"] * 40), shards=4, ranges=16, sample=200).collect()
    assert set(Counter(r["shard"] for r in same).values()) == {10}


def test_edges_of_a_common_passage(spark):
    pick = random.Random(8)
    passage = "".join(pick.choices("abcdefgh ", k=300))
    around = lambda: "".join(pick.choices("stuvwxyz ", k=150))
    texts = [around() + chr(33 + i) + passage + chr(33 + i) + around() for i in range(60)]
    docs = table(spark, texts + texts[:20]).coalesce(2)
    for r in repeats.repeat_report(docs).collect():
        whole = r["doc_id"] < 20 or r["doc_id"] >= 60
        assert (r["n_removed"], r["n_spans"]) == ((602, 1) if whole else (300, 1))
    first = by_id(repeats.repeat_report(docs, keep_first=True))
    assert [first[i]["n_removed"] for i in (0, 1, 59, 60, 79)] == [0, 300, 300, 602, 602]


def test_repeated_bytes_match_brute_force(spark, texts):
    length, data = 200, [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    got = by_id(repeats.repeat_report(table(spark, texts), length))
    later = by_id(repeats.repeat_report(table(spark, texts), length, keep_first=True))
    for i, t in enumerate(data):
        gone = {p for s in range(len(t) - length + 1) if seen[t[s : s + length]] > 1 for p in range(s, s + length)}
        kept = bytes(c for p, c in enumerate(t) if p not in gone)
        assert got[i]["n_removed"] == len(gone) and got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert got[i]["n_spans"] == sum(p - 1 not in gone for p in gone)
    assert 0 < sum(r["n_removed"] for r in later.values()) < sum(r["n_removed"] for r in got.values())


def test_shared_lines_match_brute_force(spark, texts):
    data = [(t or "").encode().split(b"\n") for t in texts]
    docs = Counter(k for lines in data for k in {x.strip().lower() for x in lines} - {b""})
    got = by_id(line_dedup.line_report(table(spark, texts), min_docs=10))
    assert any(r["n_dropped"] for r in got.values())
    for i, lines in enumerate(data):
        stay = [x for x in lines if docs[x.strip().lower()] < 10]
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(lines), len(lines) - len(stay))
        assert got[i]["kept_sha256"] == hashlib.sha256(b"\n".join(stay)).hexdigest()
    kept = by_id(line_dedup.drop_shared_lines(table(spark, texts)))
    assert kept[0]["text"] is None and len(kept) == len(texts)


def test_simhash_groups_match_brute_force(spark, texts):
    got = by_id(simhash.near_duplicates(table(spark, texts)))
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert prints[0] == prints[1] == 0
    assert simhash.keep_one_of_each(table(spark, texts)).count() == len(set(group.values()))


def test_all_pairs_within_three_bits_are_linked(spark):
    pick = random.Random(1)
    base = [pick.getrandbits(64) for _ in range(40)]
    near = {b ^ sum({1 << pick.randrange(64) for _ in range(n)}) for b in base for n in (0, 1, 2, 3, 4, 5)}
    signed = [x - (x >> 63 << 64) for x in near]
    got = {tuple(r) for r in simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_mix_meets_targets(spark, texts):
    rows = mixing.mixing_plan(table(spark, texts), block_rows=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    total = sum(r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= 3
    for source in ("a", "b", None):
        mine = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 1
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in mine)
    again = mixing.mixing_plan(table(spark, texts), block_rows=4).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in rows}


def test_mix_is_written_in_shards_and_shuffled_there(spark, tmp_path):
    docs = table(spark, [f"text {i} of this mix" for i in range(900)])
    mixing.mix_documents(docs, shards=4, block_rows=16).write.parquet(str(tmp_path / "mix"))
    files = [pq.read_table(f).to_pylist() for f in sorted((tmp_path / "mix").glob("*.parquet"))]
    assert all(len({r["_shard"] for r in rows}) <= 1 for rows in files) and sum(map(bool, files)) == 8
    rows = [r for file in files for r in file]
    order = [(r["_shard"], r["_place"]) for r in rows]
    assert order == sorted(set(order))
    plan = mixing.mixing_plan(docs, shards=4, block_rows=16).collect()
    want = Counter((r["doc_id"], s) for r in plan for s in r["shards"][:round(r["taken"] / r["size"])])
    assert Counter((r["doc_id"], r["_shard"]) for r in rows) == want
    assert max(Counter(r["doc_id"] for r in rows).values()) == 2
    assert sum(a["doc_id"] == b["doc_id"] for a, b in zip(rows, rows[1:])) < 20


def test_a_mix_can_be_mixed_again(spark):
    once = mixing.mix_documents(table(spark, [f"text {i} of this mix" for i in range(60)]), shards=2)
    twice = mixing.mix_documents(once, shards=2)
    assert twice.columns == once.columns and twice.count() > 60


def test_pipeline_keeps_shards_and_places(spark):
    mixed = corpus_pipeline.mix_sources(spark, table(spark, ["some words here"] * 40), "")
    tokens = corpus_pipeline.tokenize(spark, mixed, "")
    assert [tuple(r) for r in tokens.select("_shard", "_place").collect()] == [
        tuple(r) for r in mixed.select("_shard", "_place").collect()]


def test_targets_and_quotas_add_up():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 315, 2) == [20, pytest.approx(590 / 3), pytest.approx(295 / 3)]
    quotas = mixing.split_quotas([7, 0, 90], 5, seed=1)
    assert quotas.sum(axis=0).tolist() == [7, 0, 90] and (quotas >= 0).all()


def test_tokens_equal_the_reference_library(spark, texts):
    with open(rank_file(), "rb") as f:
        known = byte_pairs.Vocabulary(f.read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=known.ranks, special_tokens={})
    got = by_id(byte_pairs.token_report(table(spark, texts), rank_file()))
    for i, t in enumerate(texts):
        ids = other.encode_ordinary(t or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
    pick = random.Random(2)
    for _ in range(300):
        a, b = ("".join(pick.choices("ab'slre  \n.1é中", k=12)) for _ in range(2))
        grown = byte_pairs.EncodedText(known, a)
        grown.append(b)
        assert grown.tokens() == other.encode_ordinary(a + b)
        edited = byte_pairs.PrefixTable(known, b"internationalisation" * 8)
        edited.replace(30, 34, a.encode())
        assert edited.last == byte_pairs.PrefixTable(known, edited.data).last


def test_nearest_vectors_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    x[5], x[250:] = 0, x[249]  # a zero vector, and many copies of one
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (None, [1.0] * 8)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), k=10, centroids=4)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 300, 20):
        order = sorted((i for i in range(300) if i not in (q, 5)), key=lambda i: (-round(float(x[q] @ x[i]), 9), i))
        assert got[q] == order[:10]


def test_recall_of_a_walk_that_stops_early_at_any_scale(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    results = []
    for scale in (1.0, 1e-8, 1e8):
        vectors = spark.createDataFrame(list(enumerate((x * scale).tolist())), "vec_id bigint, embedding array<double>")
        found = vector_search.nearest_vectors(vectors, query_every=60, share=0.1, least=500)
        results.append({(r["query_id"], r["vec_id"]) for r in found.collect()})
    queries = range(0, 6000, 60)
    products = x[::60] @ x.T
    products[np.arange(100), queries] = -np.inf
    want = {(q, int(i)) for q, row in zip(queries, products) for i in np.argsort(-row)[:20]}
    assert len(results[0] & want) / len(want) >= 0.9
    assert all(len(r ^ results[0]) <= 4 for r in results)  # rounding may move a vector to the next cell


def ranked(ids, x, queries, cells, k=20):
    """The nearest entries when every query walks through all cells, as (query, id, score) columns."""
    nearest = vector_search._Nearest(ids[queries], x[queries], np.full((len(queries), -(-cells // 8)), 255, np.uint8), k)
    for cell, entries in enumerate(np.array_split(np.arange(len(x)), cells)):
        nearest.add(cell, ids[entries], x[entries])
    return nearest.settle()


def test_exact_ranking_of_vectors_of_very_different_length():
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (1500, 6)) * 10.0 ** rng.integers(-30, 30, (1500, 1)) + [1e-40, 0, 0, 0, 0, 0]
    x[700:760], x[1000:] = x[3], x[1000:] % 2 + 1  # copies and many ties
    ids, queries = np.arange(1500) * 7, np.arange(0, 1500, 25)
    query, entry, score = ranked(ids, x, queries, 30)
    for place, q in enumerate(queries):
        exact = (x[q] * x).sum(axis=1)
        want = [i for i in np.lexsort((ids, -exact)) if i != q][:20]
        assert entry[query == place].tolist() == ids[want].tolist()
        assert score[query == place].tolist() == exact[want].tolist()


def test_ranking_costs_little_more_than_the_products():
    x = np.random.default_rng(6).normal(size=(8000, 64))
    queries = np.arange(0, 8000, 4)
    start = time.process_time()
    np.partition(x[queries] @ x.T, -20, axis=1)
    plain = time.process_time() - start
    start = time.process_time()
    assert len(ranked(np.arange(8000), x, queries, 256)[0]) == 20 * len(queries)
    assert time.process_time() - start < 16 * max(plain, 0.1)


def test_cells_are_walked_by_summed_distance():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=6), rng.normal(size=7)
    walk = vector_search.walk_cells(a, b, np.ones(42, int), 42)
    sums = [a[c // 7] + b[c % 7] for c in walk]
    assert len(set(walk)) == 42 and sums == sorted(sums)


def labelled(spark, seed):
    """Made-up prose; a third of it holds made-up insults, another third is shouted over and over."""
    pick, texts, labels = random.Random(seed), [], []
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(300)]
    for i in range(360):
        body = pick.choices(words, k=pick.randint(60, 120))
        if i % 3 == 0:
            body[::12] = pick.choices(["zonkhead", "blorfface", "quimpster"], k=len(body[::12]))
        text = " ".join(body)
        texts.append(text.upper().replace(" ", "!! ") if i % 3 == 1 else text)
        labels.append((i, int(i % 3 != 1), int(i % 3 == 0)))
    return table(spark, texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_models_judge_held_out_documents(spark):
    docs, labels = labelled(spark, 1)
    seen, held_out = labels.filter("doc_id < 240"), docs.filter("doc_id >= 240")
    grades = by_id(toxicity.score_toxicity(held_out, toxicity.train_severity(docs, seen)))
    assert all(r["rejected"] == (i % 3 == 0) for i, r in grades.items())
    verdicts = by_id(quality.judge_quality(held_out, quality.train_quality(docs, seen)))
    assert np.mean([r["kept"] == (i % 3 != 1) for i, r in verdicts.items()]) > 0.95


def test_quality_signals():
    text = "a b c d e f g h x a b c d e f g h\n\n#|\n#|"
    found = quality.signals(text, quality._hashes(text.encode().split()))
    assert found == (19, 21, 4, 1, 16)


def test_secrets_by_pattern_and_by_format(spark):
    pick = random.Random(4)  # all credentials here are made up
    key = lambda: "".join(pick.choices("0123456789abcdef", k=20)) + "-" + "".join(pick.choices("0123456789", k=4))
    texts = [f"é token = '{key()}' end" for _ in range(60)] + [f"see {key()} there", "a short token: abc", None, "AKIA" + "Z9" * 8]
    got = by_id(secret_scan.scan_secrets(table(spark, texts)))
    assert got[0]["n_assign"] == 1 and got[0]["spans"] == "assign:2:36"
    assert got[60]["spans"] == "format:4:29" and got[60]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[61]["spans"] == got[62]["spans"] == "" and got[63]["spans"] == "access:0:20"


def test_time_to_scan_grows_with_the_length_of_a_text():
    token = "0123456789abcdef" * 2  # made up
    formats = [secret_scan.Automaton([f"{i:020d}" for i in range(50)])]
    ordinary = np.zeros(784)

    def seconds(n):
        text = f"{token} {'7' * 20}; " * n
        fixed, start = secret_scan.fixed_spans(text), time.process_time()
        assert len(fixed) == n
        secret_scan.format_spans(text, fixed, formats, ordinary)
        return time.process_time() - start

    assert seconds(16_000) < 8 * max(seconds(4_000), 0.05)


@pytest.mark.parametrize("chars, lengths", [
    ("abcdefghijklmnopqrstuvwxyz0123456789", (10,)), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", (12,)), ("abcdef0123456789", (6, 6))])
def test_short_plain_and_dotted_secrets_are_found(spark, chars, lengths):
    pick = random.Random(6)  # all credentials here are made up
    key = lambda: ".".join("".join(pick.choices(chars, k=n)) for n in lengths)
    prose = "ordinary documentation sentences describe something important without containing anything confidential "
    unseen = [key() for _ in range(30)]
    texts = [f"{prose * 3} token = '{key()}' end" for _ in range(200)] + [f"see {k}. {prose}" for k in unseen]
    got = by_id(secret_scan.scan_secrets(table(spark, texts)))
    assert all("format" not in got[i]["spans"] for i in range(200))
    found = [got[200 + i]["spans"] == f"format:4:{4 + len(k)}" for i, k in enumerate(unseen)]
    assert sum(found) >= 27


def test_empty_tables(spark):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for out in (sharding.shard_documents(docs), repeats.repeat_report(docs), line_dedup.line_report(docs),
                simhash.near_duplicates(docs), mixing.mixing_plan(docs), byte_pairs.token_report(docs, rank_file()),
                secret_scan.scan_secrets(docs), toxicity.score_toxicity(docs, toxicity.train_severity(docs, labels)),
                quality.judge_quality(docs, quality.train_quality(docs, labels)),
                vector_search.nearest_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))):
        assert out.count() == 0


def test_repeated_rows_and_null_ids(spark, texts):
    odd = table(spark, texts[:12]).union(table(spark, texts[:12]))
    odd = odd.union(odd.limit(1).selectExpr("CAST(NULL AS BIGINT)", "'x y z'", *odd.columns[2:]))
    for job in (sharding.shard_documents, repeats.repeat_report, line_dedup.line_report, simhash.near_duplicates,
                mixing.mixing_plan, secret_scan.scan_secrets):
        assert job(odd).count() == 25
    assert simhash.keep_one_of_each(odd).groupBy("doc_id").count().filter("count > 1").count() == 0
