"""SimHash groups, ranked search and whitening against brute force, on invented rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from velocast.llm import lexical_search, simhash, singular, whitening

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def odd_texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)] + ["É", "İx", "A1"]
    texts = [" ".join(rng.choice(words, size)) for size in rng.integers(1, 30, 150)]
    long = [" ".join(rng.choice(words, 400)) for _ in range(20)]
    near = [text.replace("w3 ", f"w{k} ", 1) for text in long for k in range(3)]
    return [None, "", " \n ", "one", "ONE", "Two  words", "two\twords", *texts, *texts[:30], *long, *near]


def plain_groups(rows):
    """The smallest id that each (doc_id, fingerprint) can reach, over all pairs."""
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, (a, x) in enumerate(rows):
            for j, (b, y) in enumerate(rows[:i]):
                if group[i] != group[j] and ((x ^ y).bit_count() <= 3 or (a is not None and a == b)):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return [min((a for (a, _), g in zip(rows, group) if g == own and a is not None), default=None) for own in group]


@pytest.mark.parametrize("most_compared", [128, 8])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, most_compared):
    monkeypatch.setattr(simhash, "MOST_COMPARED", most_compared)
    rows = [(100 - i if i % 9 else 100 + i, text, "other") for i, text in enumerate(odd_texts())]
    rows += [(None, "no id", None), (1000, "w1 w2 w3 w4", None), (1000, "w9 w8 w7 w6", None)]
    found = simhash.find_similar(spark.createDataFrame(rows, DOCS)).collect()
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text, _ in rows]
    expected = Counter((a, f"{x:016x}", group) for (a, x), group in zip(prints, plain_groups(prints)))
    assert Counter(map(tuple, found)) == expected


def test_full_blocks_are_split_without_losing_links(spark, monkeypatch):
    """Many fingerprints around one centre, as near copies of one page have."""
    monkeypatch.setattr(simhash, "MOST_COMPARED", 16)
    rng = np.random.default_rng(2)
    values = {0x0123456789ABCDEF ^ sum(1 << int(b) for b in rng.choice(20, 4, replace=False)) for _ in range(400)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {tuple(sorted(row)) for row in simhash.similar_fingerprints(prints).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_no_documents_give_no_groups(spark):
    assert simhash.find_similar(spark.createDataFrame([], DOCS)).collect() == []


def plain_search(docs, items, best):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def counts(text):
        return Counter(terms.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = [(doc_id, counts(text)) for doc_id, text in docs]
    n_docs = sum(1 for _, c in docs if c)
    length = sum(c.total() for _, c in docs)
    out = []
    for item, texts in items.items():
        scores = []
        for doc_id, found in docs:
            score = 0
            for term in counts("\n".join(t or "" for t in texts)):
                if found[term]:
                    holders = sum(1 for _, c in docs if c[term])
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                    size = 50 + 50 * found.total() * n_docs // length
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * size))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best]
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked, 1)]
    return Counter(out)


@pytest.mark.parametrize("limits", [{}, {"TILE_ITEMS": 2, "TILE_TERMS": 3, "PASS_BYTES": 40, "MERGE_ROWS": 10}])
def test_search_equals_scoring_every_document(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs = list(enumerate(odd_texts())) + [(None, "w1 w2"), (3, "w1 w2"), (3, "w1 w2"), (-1, "w1 w2 w2 w2")]
    items = {1: ["W1, w2! w2"], 2: ["É w5 a1 unseen"], 3: [None], 4: [""], 5: ["?!"], None: ["w7"], 6: ["w8", "w9 w8"], 7: ["w1 w2"]}
    table = spark.createDataFrame([(i, t, 0) for i, ts in items.items() for t in ts], "item_id long, text string, doc_id int")
    found = lexical_search.search(spark.createDataFrame([(i, t, "") for i, t in docs], DOCS), table, best=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_search(docs, items, 20)


def test_search_of_empty_tables_finds_nothing(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, items).collect() == []
    docs = spark.createDataFrame([(1, "a", "")], DOCS)
    assert lexical_search.search(docs, items.where("item_id > 1")).collect() == []


def matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    gap = rng.standard_normal((30, 30))
    gap[:, 4] = 0
    gap[:, 7] = gap[:, 8]
    return {
        "random": rng.standard_normal((30, 30)), "one": np.array([[2.0]]), "zero": np.zeros((5, 5)), "equal": np.eye(12),
        "clustered": (turn * np.r_[np.full(15, 3.0), np.full(15, 3.0000001)]) @ turn.T, "deficient": gap,
        "graded": np.diag(10.0 ** -np.arange(20)) @ rng.standard_normal((20, 20)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_vectors_of_odd_matrices(name):
    matrix = matrices()[name]
    squares, vectors = singular.leading_right_singular(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(expected[0], 1.0)
    assert np.abs(squares - expected).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-12 * scale


def test_whitening_equals_an_eigenvalue_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0] @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), None), (None, vectors[1].tolist(), None)]
    usable = np.array([v for _, v, _ in rows])
    rows += [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (903, [float("inf")] * 6, ""),
             (904, [float("nan")] * 6, ""), (905, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * usable).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    for i in (5, 17, 299):
        one = found[found["vec_id"] == i].sort_values("component")
        assert np.allclose(one["whitened"].abs(), np.abs(expected[i]), atol=1e-8)
        assert (one["deviation"] == ((n * x[i] - sums) ** 2).sum()).all()
        assert np.allclose(one["explained"], values[::-1][:4] / values.sum())
    assert len(found[found["vec_id"] == 0]) == 8 and found["vec_id"].isna().sum() == 4


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(table).where(F.lit(True)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    centring = whitening.Centring(10**9, [10**9 * 1_000_000] * 2)
    assert centring.deviations(np.array([[1_000_001, 1_000_000], [1_000_500, 1_000_000]])) == [10**18, None]
