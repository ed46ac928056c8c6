"""Exact Jaccard of candidate pairs and the exact similarity join, against brute force."""

import random

from soliloquy.operators import dedup as D
from soliloquy.plans import dedup


def _shingle_set(text, k=24):
    if len(text) < k:
        return {text} if text else set()
    return {text[i : i + k] for i in range(len(text) - k + 1)}


def _jaccard(x, y):
    sx, sy = _shingle_set(x), _shingle_set(y)
    return len(sx & sy) / len(sx | sy)


def _texts():
    rng = random.Random(9)
    words = ["casa", "perro", "luz", "mar", "sol", "cielo", "tierra", "agua", "fuego", "viento", "noche"]
    base = [rng.choice(words) for _ in range(60)]
    texts = {}
    # A hub with identical copies and near copies: a star of pairs.
    for i in range(12):
        w = list(base)
        for _ in range(i % 4):
            w[rng.randrange(len(w))] = rng.choice(words)
        texts[i] = " ".join(w)
    # Unrelated texts, one short text and one with emoji.
    for i in range(12, 18):
        texts[i] = " ".join(rng.choice(words) for _ in range(60))
    texts[18] = "corto"
    texts[19] = "😀 " * 40
    return texts


def test_exact_jaccard_matches_brute_force_on_a_star(spark):
    texts = _texts()
    ids = sorted(texts)
    pairs = [(0, j) for j in ids[1:]] + [(j, 0) for j in (3, 5)] + [(12, 13), (18, 19)]
    rows = spark.createDataFrame(list(texts.items()), "id long, content string")
    sets = dedup.distinct_shingles(rows, "id", "content")
    pdf = spark.createDataFrame(pairs, "src long, dst long")
    got = {(r.src, r.dst): r.inter / r.union for r in dedup.exact_jaccard(pdf, sets).collect()}
    want = {(x, y): _jaccard(texts[x], texts[y]) for x, y in pairs}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-12 for p in want)


def test_similar_pairs_match_brute_force(spark):
    texts = _texts()
    # Copies of one text under other ids: counted, not enumerated.
    rows = [(i, t) for i, t in texts.items()] + [(100, texts[0]), (101, texts[0]), (102, texts[12])]
    df = spark.createDataFrame(rows, "dedup_id long, content string")
    got = dedup.similar_pairs(df, 0.5).collect()
    count = sum(r.ma * (r.ma - 1) // 2 if r.a == r.b else r.ma * r.mb for r in got)
    want = sum(
        1 for i in range(len(rows)) for j in range(i + 1, len(rows)) if _jaccard(rows[i][1], rows[j][1]) >= 0.5
    )
    assert count == want
    for r in got:
        if r.a != r.b:
            assert abs(r.inter / r.union - _jaccard(dict(rows)[r.a], dict(rows)[r.b])) < 1e-12


def test_shingles_are_hashed_once_per_text(spark):
    texts = {1: "😀 " * 40, 2: "corto", 3: "", 4: None, 5: "la casa del perro y la luz del mar"}
    rows = spark.createDataFrame(list(texts.items()), "id long, content string")
    got = {}
    for r in D.shingle_hashes(rows, "id", "content").collect():
        got.setdefault((r.id, r.n), set()).add(r.shingle)
    assert {k: len(v) for k, v in got.items()} == {(i, n): n for i, n in ((1, 2), (2, 1), (5, 11))}


def test_only_texts_on_pairs_get_shingle_sets(spark):
    rows = spark.createDataFrame([(i, "texto") for i in range(6)] + [(1, "texto")], "id long, content string")
    pairs = spark.createDataFrame([(1, 4), (4, 1), (2, 4)], "src long, dst long")
    assert sorted(r.id for r in dedup.rows_on_pairs(rows, "id", pairs).collect()) == [1, 1, 2, 4]
