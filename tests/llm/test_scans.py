"""Periodic runs, secret scans and spelling variants against brute force on small, built rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from soliloquy.llm import periodic_runs, secret_scans, spelling_variants

SCHEMA = "doc_id long, text string, blob string, word string, n long"  # names that operators use


def frame(spark, rows):
    return spark.createDataFrame([(i, text, None, None, 7) for i, text in rows], SCHEMA).repartition(3)


def plain_runs(words, least_words, least_times):
    """Every stretch by its definition: for each period, the longest ones that no smaller period fills."""
    found = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(a <= start and start + length <= a + n for a, n, _ in found)
            if stop > start and length >= max(least_words, least_times * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_their_definition():
    draw = random.Random(1)
    for trial in range(400):
        words = []
        while len(words) < draw.randrange(80):
            part = draw.choices(range(draw.choice([1, 2, 3, 9])), k=draw.randrange(1, 9))
            words += part * draw.randrange(1, 6)
        for least_words, least_times in [(24, 3), (6, 3), (4, 2)]:
            got = sorted(periodic_runs.find_runs(np.array(words, np.int64), least_words, least_times), key=lambda run: (run[0], run[2]))
            assert got == plain_runs(words, least_words, least_times), words


def test_runs_and_collapsed_texts_of_odd_rows(spark):
    draw = random.Random(2)
    own = [f"w{i}" for i in range(40)]
    long = [f"v{draw.randrange(10**6)}" for _ in range(90_000)] + ["la"] * 5_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, " ".join(own)), (5, "\n".join([*own[:5], *own[5:15] * 4, *own[15:]])), (6, "ha " * 24), (6, "ha " * 24), (None, "ha " * 23), (7, " ".join(long))]
    found = periodic_runs.periodic_runs(frame(spark, rows)).collect()
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in found}
    assert len(found) == len(rows)
    assert got[5] == ([(5, 40, 10)], " ".join(own)) and got[6] == ([(0, 24, 1)], "ha")
    assert got[None][0] == [] and got[4] == ([], " ".join(own)) and got[1] == got[2] == got[3] == ([], "")
    assert got[7] == ([(90_000, 5_000, 1)], " ".join(long[:90_001]))
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(frame(spark, []))).count() == 0


def test_findings_reach_every_path_and_version(spark, tmp_path):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 9
    texts = {"a": f'say\npassword = "hunter22" and {key}', "b": f"é {'0af1' * 7} api-key: x", "c": None, "d": "", "e": "https://joe:s3cretpass@example.org/x"}
    rows = [("one", 1, "a"), ("one", 2, "b"), ("two", 1, "a"), ("two", 1, "a"), (None, 3, "a"), ("three", 1, "c"), ("three", 2, "d"), ("four", 1, "e")]
    versions = spark.createDataFrame([(path, at, texts[t]) for path, at, t in rows], "path string, version int, text string")
    scan = lambda df, rules=secret_scans.RULES: {(r.path, r.version): [(f.kind, f.start, f.stop) for f in r.findings] for r in secret_scans.scan_versions(df, ledger, rules, ["path", "version"]).collect()}
    ledger = f"{tmp_path}/ledger"
    got = scan(versions)
    start = texts["a"].index(key)
    assert got["one", 1] == got["two", 1] == got[None, 3] == [("assign", 4, 24), ("access", start, start + 22)]
    assert got["one", 2] == [("hex", 2, 30)] and got["three", 1] == got["three", 2] == []
    assert got["four", 1] == [("address", 0, 23)]


def test_only_new_texts_and_rules_are_scanned(spark, tmp_path):
    ledger, rule = f"{tmp_path}/ledger", secret_scans.Rule("digits", r"\d+", 3)
    applied = lambda: Counter(tuple(r.rules) for r in spark.read.parquet(ledger).collect())
    run = lambda rows, *rules: {r.doc_id: [(f.start, f.stop) for f in r.findings] for r in secret_scans.scan_versions(frame(spark, rows), ledger, rules).collect()}
    assert run([(1, "a 123"), (2, "a 123"), (3, "12")], rule) == {1: [(2, 5)], 2: [(2, 5)], 3: []}
    assert applied() == {("digits@1",): 2}
    assert run([(4, "a 123"), (5, "1234")], rule) == {4: [(2, 5)], 5: [(0, 4)]}
    assert applied() == {("digits@1",): 3}
    wider = secret_scans.Rule("digits", r"\d+", 2, version=2)
    assert run([(3, "12"), (4, "a 123")], rule, wider)[3] == [(0, 2)]
    assert applied() == {("digits@1",): 3, ("digits@2",): 2}
    assert run([], rule) == {}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group", [2_000, 5])
def test_near_words_match_all_pairs(spark, group):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abé", k=draw.randrange(2, 8))) for _ in range(500)})
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near, r.near_n) for r in spelling_variants.near_words(table, group).collect()]
    assert sorted(got) == [(a, b, i + 1) for a in words for i, b in enumerate(words) if near(a, b)]


def test_variants_lead_to_the_common_form(spark):
    texts = ["Kitchen " * 200, "kitchin " * 30 + "kitcin " * 5, "KITCHENS " * 60 + "other " * 9, None, "", "Élan élan's " * 20, "short " * 4]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(frame(spark, enumerate(texts))).collect()}
    assert found == {
        "kitchen": (None, "kitchen", 200, 2, None), "kitchens": (None, "kitchens", 60, 1, None),
        "kitchin": ("kitchen", "kitchen", 30, 2, 200), "kitcin": ("kitchin", "kitchen", 5, 1, 30),
    }
    assert spelling_variants.spelling_variants(frame(spark, [])).count() == 0


def test_counts_fold_plain_letters_only(spark):
    words = ["ÀBCDEF", "àbcdef", "Abcdefg", "aBCDEFG"]
    draw = random.Random(4)
    text = " 1".join(draw.choices(words, k=500))
    want: dict = defaultdict(int)
    for word in re.findall("[A-Za-zÀ-ÿ]+", text):
        want[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    assert {r.word: r.n for r in spelling_variants.word_counts(frame(spark, [(1, text)])).collect()} == want
