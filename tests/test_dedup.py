"""Dedup building blocks: shingles, signatures, edges, components, removal."""

import random

import pytest
from pyspark.sql import functions as F

from soliloquy.operators import dedup as D


def test_shingle_counts(spark):
    texts = ["a" * 23, "abcdefghijklmnopqrstuvw" + "x", "abcdefghijklmnopqrstuvwx" + "😀", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r.id: r.n for r in df.select("id", F.size(D.shingles(F.col("t"))).alias("n")).collect()}
    assert got[0] == 1 and got[1] == 1 and got[2] == 2 and got[3] == 0 and got[4] is None


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_components_small(spark):
    comps = D.connected_components(_edges(spark, [(1, 2), (2, 3), (7, 8)]))
    got = {r.node: r.group_id for r in comps.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}
    ids = sorted(r.dedup_id for r in D.duplicate_ids(comps).collect())
    assert ids == [2, 3, 8]


def test_long_shuffled_chain_converges(spark):
    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    chain = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    comps = D.connected_components(_edges(spark, chain))
    got = comps.groupBy("group_id").count().collect()
    assert len(got) == 1 and got[0]["group_id"] == 0 and got[0]["count"] == 1000


def test_size_estimate_does_not_grow_with_the_rounds(spark):
    chain = [(i, i + 1) for i in range(100)]
    comps = D.connected_components(_edges(spark, chain))
    assert comps.count() == 101
    # Handed on from round to round, the digits of this number double each time.
    assert comps._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200


def test_unconverged_raises(spark):
    chain = [(i, i + 1) for i in range(200)]
    with pytest.raises(D.NotConverged):
        D.connected_components(_edges(spark, chain), max_rounds=1)


def test_identical_texts_share_everything(spark):
    text = "la misma frase repetida una y otra vez en el texto " * 4
    df = spark.createDataFrame([(i, text) for i in range(1000)], "id long, t string")
    sigs = D.minhash_signatures(df, "id", "t")
    assert sigs.select("signature").distinct().count() == 1
    edges = D.candidate_edges(D.band_keys(sigs, "id"), "id")
    assert edges.count() == 999
    assert edges.where(F.col("dst") != 0).count() == 0


def test_signature_estimates_jaccard(spark):
    rng = random.Random(3)
    words = ["casa", "perro", "luz", "mar", "sol", "cielo", "tierra", "agua", "fuego", "viento"]
    base = [rng.choice(words) for _ in range(200)]
    rows = []
    for i in range(40):
        w = list(base)
        for _ in range(i * 3):
            w[rng.randrange(len(w))] = rng.choice(words) + "s"
        rows.append((i, " ".join(w)))
    df = spark.createDataFrame(rows, "id long, t string")
    sigs = {r.id: r.signature for r in D.minhash_signatures(df, "id", "t").collect()}
    shingle_sets = {i: {t[j : j + 24] for j in range(len(t) - 23)} for i, t in rows}
    errs = []
    for i in range(1, 40):
        est = sum(a == b for a, b in zip(sigs[0], sigs[i])) / 260
        a, b = shingle_sets[0], shingle_sets[i]
        errs.append(abs(est - len(a & b) / len(a | b)))
    assert sum(errs) / len(errs) <= 0.03


def test_remove_ids_keeps_multiplicity(spark):
    corpus = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "id long, t string")
    ids = spark.createDataFrame([(2,), (2,), (99,)], "dedup_id long")
    got = sorted(tuple(r) for r in D.remove_ids(corpus, ids, "id", "dedup_id").collect())
    assert got == [(1, "a"), (1, "a"), (3, "c")]
    empty = spark.createDataFrame([], "dedup_id long")
    assert D.remove_ids(corpus, empty, "id", "dedup_id").count() == 4


def test_components_match_union_find_on_random_graphs(spark):
    rng = random.Random(21)
    # A hub linked to many nodes, random sparse edges, repeated and reversed edges.
    pairs = [(0, rng.randrange(1, 3000)) for _ in range(400)]
    pairs += [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1500)]
    pairs += [(b, a) for a, b in pairs[:100]] + pairs[:50]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p if p[0] != p[1]}
    members = {}
    for x in nodes:
        members.setdefault(find(x), []).append(x)
    want = {x: min(group) for group in members.values() for x in group}
    got = {r.node: r.group_id for r in D.connected_components(_edges(spark, pairs)).collect()}
    assert got == want


def test_duplicate_ids_of_ordered_chains_leave_one_node_each(spark):
    chains = [(i, i + 2) for i in range(120)]
    ids = D.duplicate_ids(D.connected_components(_edges(spark, chains)))
    assert ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200
    assert sorted(r.dedup_id for r in ids.collect()) == list(range(2, 122))
