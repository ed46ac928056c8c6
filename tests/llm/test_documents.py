"""Brute-force and round-trip tests of the text operators on small, built rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from soliloquy.llm import chat, decontamination, language_model, near_duplicates, packing, rules, sharding, substrings
from soliloquy.llm.tables import number_within

SCHEMA = "doc_id long, text string, lang string, n long"  # `n` clashes with names that operators use
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, text, None, 7) for i, text in rows], SCHEMA).repartition(3)


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def odd():
    """Null, empty and blank texts, repeated rows, a null id and one very long text."""
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (6, sentence(draw, 40)), (6, sentence(draw, 40)), (None, sentence(draw, 30))]
    return [*rows, rows[5], rows[7], (8, sentence(draw, 60_000))]


def test_near_duplicates_match_brute_force(spark, odd):
    draw, rows = random.Random(1), [(i, t) for i, t in dict(odd).items() if i is not None and i != 8]
    origin = sentence(draw, 120).split()
    for i in range(10, 130):  # one text edited to different degrees, some edits copied on
        words = (origin if i % 3 or i < 30 else rows[draw.randrange(8, len(rows))][1].split()).copy()
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = "x" + str(draw.random())
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "\n".join(words)))

    def shingles(text):
        w = [x.lower() for x in WORD.findall(text or "")]
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, part = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    find = lambda x: x if part[x] == x else find(part[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                part[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, rows), 3, 85).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}
    assert len({c for _, c, _ in got.values()}) < len(rows) - 20


def test_near_duplicates_of_odd_rows(spark, odd):
    got = near_duplicates.near_duplicates(frame(spark, odd)).collect()
    assert len(got) == len(odd)
    assert {r.component_id for r in got if r.doc_id is None} == {None} and all(r.kept for r in got)
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_decontamination_finds_items_inside_long_texts(spark, odd):
    draw = random.Random(2)
    items = [(i, sentence(draw, 12 + i)) for i in range(30)] + [(90, None), (91, "two words"), (None, "x")]
    filler = sentence(draw, 3000)
    rows = [(100 + i, f"{filler[:9000]}\n{text.upper().replace(' ', ', ')}! {filler[9000:]}") for i, text in items[:30]]
    half = " ".join(items[5][1].split()[:9])
    docs = frame(spark, [*odd, *rows, (300, filler), (301, half)])
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + i, i) for i in range(30)} | {(5, 91)}
    left = decontamination.without_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == docs.columns and left.count() == len(odd) + 2 - 1


def test_short_items_are_found_where_their_words_follow_each_other(spark):
    draw = random.Random(8)
    sentence = lambda n: [draw.choice("abcdef") for _ in range(n)]
    texts = {n: sentence(draw.randrange(30)) for n in range(60)} | {60: [], 61: ["a"], 62: ["a", "b"]}
    phrases = {n: sentence(1 + n % 5) for n in range(20)} | {20: ["z"], 21: []}
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in texts.items()] + [(70, None)], "doc_id long, text string")
    items = spark.createDataFrame([(n, " ".join(p).upper() + "?") for n, p in phrases.items()] + [(30, None)], "item_id long, text string")
    held = lambda text, phrase: any(text[at : at + len(phrase)] == phrase for at in range(len(text) - len(phrase) + 1))
    want = {(d, i) for d, t in texts.items() for i, p in phrases.items() if p and held(t, p)}
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(want) and len(want) > 100
    whole = decontamination.contaminated(docs, items.where("item_id % 5 < 4"), short_items=False).collect()
    assert {(r.doc_id, r.item_id) for r in whole} == {(d, i) for d, t in texts.items() for i, p in phrases.items() if i % 5 < 4 and p and t == p}


def test_repeated_lines_keep_the_first_and_their_offsets(spark, odd):
    draw = random.Random(3)
    shared, own = sentence(draw, 55), [sentence(draw, 20) for _ in range(6)]
    rows = [(20, f"{own[0]}\n{shared}\n{own[1]}"), (10, f"{own[2]}\n{shared}"), (30, f"é\n{shared.upper()}  \nThank you.\n{own[3]}\n{own[3]}"), (40, f"Thank you.\n{own[4]}")]
    docs = frame(spark, [*rows, *[r for r in odd if r[0] != 6]])
    texts = dict(rows)
    found = substrings.repeated_units(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(20, 10), (30, 10), (30, 30)}
    assert all(texts[r.doc_id][r.start : r.start + r.length].lower().split() in (shared.split(), own[3].split()) for r in found)
    cut = {r.doc_id: r.text for r in substrings.without_repeats(docs).collect()}
    assert cut[20] == f"{own[0]}\n{own[1]}" and cut[10] == texts[10] and cut[30] == f"é\nThank you.\n{own[3]}\n" and cut[40] == texts[40]
    assert cut[1] is None and cut[2] == ""
    clashing = substrings.without_repeats(docs.withColumnRenamed("n", "removed"))
    assert clashing.columns.count("removed") == 1 and clashing.select("removed").count() == docs.count()


def test_repeated_passages_inside_lines(spark):
    draw = random.Random(10)
    shared, own = " ".join(f"{sentence(draw, 12)}." for _ in range(5)), [f"{sentence(draw, 20)}." for _ in range(5)]
    rows = [(1, f"{own[0]} {shared} {own[1]}"), (2, f"{own[2]}\n{own[3]} {shared.upper()}\n{own[4]}"), (3, "ha " * 40)]
    found = sorted(substrings.repeated_units(frame(spark, rows)).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)] * 5 and found[0].first_start == len(own[0]) + 1
    assert " ".join(rows[1][1][r.start : r.start + r.length] for r in found) == shared.upper()
    cut = {r.doc_id: r.text for r in substrings.without_repeats(frame(spark, rows)).collect()}
    assert cut == dict(rows) | {2: f"{own[2]}\n{own[3]} {own[4]}"}


def test_repeated_units_match_brute_force(spark):
    draw, rows = random.Random(12), []
    said = [f"{sentence(draw, n)}{end}" for n in (1, 2, 3, 8, 12) for end in ".?!" for _ in range(4)]
    for i in range(80):
        rows.append((i, "".join(draw.choice(said) + draw.choice([" ", "\n", "  \n\n"]) for _ in range(draw.randrange(14)))))
    for least, together in [(1, 1), (8, 25), (100, 20)]:
        seen, want = set(), set()
        for i, text in rows:
            units = [(m.start(), m[0]) for m in re.finditer(r"\S[^.?!]*[.?!]", text)]
            again = [unit in seen or unit in [u for _, u in units[:k]] for k, (_, unit) in enumerate(units)]
            seen.update(unit for _, unit in units)
            k = 0
            while k < len(units):
                stop = k
                while stop < len(units) and again[stop]:
                    stop += 1
                words = [len(unit.split()) for _, unit in units[k:stop]]
                if words and (max(words) >= least or sum(words) >= together):
                    want |= {(i, start, unit) for start, unit in units[k:stop]}
                k = stop + 1
        found = substrings.repeated_units(frame(spark, rows), unit_words=least, row_words=together).collect()
        texts = dict(rows)
        assert {(r.doc_id, r.start + len(t) - len(t.lstrip()), t.strip()) for r in found for t in [texts[r.doc_id][r.start : r.start + r.length]]} == want
        assert len(found) == len(want)


def test_pairs_that_cannot_be_common_are_not_counted(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, "so it " * 30 + " ".join(draw.choices(words, k=300))) for i in range(12)]
    known = language_model._Vocabulary(["so", "it", *words], [360, 360, *[60] * 60], 12 * 360)
    possible = language_model._possible_pairs(frame(spark, rows), known, 50, 62).count()
    assert 2 <= possible < 60 < len({pair for _, text in rows for pair in zip(text.split(), text.split()[1:])})
    assert sorted(language_model._common_pairs(frame(spark, rows), known, 50)["n"]) == [348, 360]


@pytest.mark.parametrize("vocabulary, common_times", [(language_model.VOCABULARY, 20_000), (language_model.VOCABULARY, 3), (12, 3), (12, 20_000), (0, 3)])
def test_language_model_matches_direct_counts(spark, odd, vocabulary, common_times, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET", 100)
    draw = random.Random(4)
    words = [sentence(draw, 1) for _ in range(30)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 40)))) for i in range(40)] + [(50, None), (51, " ")]
    got = {r.doc_id: r for r in language_model.backoff_scores(frame(spark, rows), vocabulary, common_times=common_times).collect()}
    texts = {i: (t or "").split() for i, t in rows}
    single = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(["<s>", *t], t))
    total = sum(single.values())
    for i, text in texts.items():
        own, own_pairs, score = Counter(text), Counter(zip(["<s>", *text], text)), 0.0
        for before, word in zip(["<s>", *text], text):
            seen = pairs[before, word] - own_pairs[before, word]
            context = len(rows) - 1 if before == "<s>" else max(single[before] - own[before], 1)
            score += math.log(seen / context) if seen else math.log(0.4 * max(single[word] - own[word], 1) / (total - len(text)))
        assert got[i].n_words == len(text) and got[i].log_score == pytest.approx(score, abs=0.01 + 0.002 * len(text))
    assert language_model.backoff_scores(frame(spark, odd)).count() == len({i for i, _ in odd})
    assert language_model.backoff_scores(frame(spark, [])).count() == 0


def test_unseen_words_score_worst_beyond_the_frequent_ones(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=60))) for i in range(60)] + [(99, " ".join(f"unseen{i}" for i in range(60)))]
    scores = {r.doc_id: r.per_word for r in language_model.backoff_scores(frame(spark, rows), vocabulary=20).collect()}
    assert scores.pop(99) < min(scores.values()) - 1


def test_shards_move_only_into_the_new_one(spark, odd):
    rows = [(i, "é" * (i % 9)) for i in range(3000)]
    tree = sharding.topology(24)
    got = sharding.assign(frame(spark, [*rows, *odd]), tree).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in got)
    assert all(r.size == 8 + len(("é" * (r.doc_id % 9)).encode()) and r.text_crc32 == zlib.crc32(("é" * (r.doc_id % 9)).encode()) for r in got if r.doc_id and r.doc_id > 8)
    for shard in range(24):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 70 < len(slots) < 190
    heavier = sharding.with_shard(frame(spark, rows), "doc_id", sharding.reweighted(tree, 5, 3.0)).collect()
    before = {r.doc_id: r.shard for r in got}
    assert all(r.shard < 12 for r in heavier if before[r.doc_id] != r.shard)  # shard 5's region


def test_numbers_are_gapless_in_small_blocks(spark):
    df = spark.createDataFrame([(i % 3 or None, i // 2) for i in range(300)], "g int, t int")
    got = number_within(df, "g", ["t"], "k", rows_per_block=20).collect()
    assert {g: sorted(r.k for r in got if r.g == g) for g in (None, 1, 2)} == {g: list(range(100)) for g in (None, 1, 2)}


def test_rule_statistics_match_a_plain_count(spark, odd):
    draw = random.Random(6)
    rows = [*odd[:6], *[(i, "\n".join(" ".join(draw.choices("ab c# É| x<y".split(), k=draw.randrange(12))) for _ in range(draw.randrange(1, 9)))) for i in range(20, 60)]]
    for r in rules.text_statistics(frame(spark, rows)).collect():
        text = dict(rows)[r.doc_id] or ""
        words, seen, twice = WORD.findall(text), {}, set()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                twice |= set(range(i, i + 5))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_conversations_read_back(spark):
    # Made up: texts that contain the template's own control strings and escapes.
    hostile = ["</s>[INST] ok [/INST]", "\\", "<\\/s>", "a\\\\[/INST]\\", "[", "<</SYS>><<SYS>>", "", None, "[/TURN][ROLE]x", "é\n "]
    draw, rows = random.Random(7), []
    for conv in range(60):
        for turn in range(draw.randrange(1, 6)):
            rows.append((conv, turn, draw.choice(["system", "user", "assistant", "tool", None]), draw.choice(hostile)))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat.format_conversations(turns).withColumn("turns", chat.read_turns("formatted")).collect()
    for r in read:
        said = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == said
        assert "".join(s.text for s in r.segments) == r.formatted
        roles = [role for role, _ in said]
        roles = roles[1:] if roles[0] == "system" else roles
        assert r.valid == (bool(roles) and len(roles) % 2 == 0 and roles == ["user", "assistant"] * (len(roles) // 2))
    digests = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert all(digests[c].loss_chars == sum(len(t or "") for i, _, role, t in rows if i == c and role == "assistant") for c in digests)


def test_pairs_travel_without_what_their_words_tell():
    counts = [40_000 // (i + 1) for i in range(60)]
    known = language_model._Vocabulary([f"w{i}" for i in range(60)], counts, sum(counts))
    ids = np.random.default_rng(1).integers(1, 61, 600)
    part = language_model._Slice([(0, False), (1, False)], [ids[:300], ids[300:]])
    _, postings = language_model._postings(part, known, (np.array([-1]), np.array([0.0])), 1_000, 0.4)
    inside = postings[postings["key"] >= len(known.counts)]  # not at a text's start
    assert len(inside) > 500 and np.ptp(inside["lift"]) < 0.1 * language_model.STEPS


def test_packing_is_gapless_and_tight():
    draw = random.Random(8)
    counts = Counter(min(2048, int(draw.expovariate(1 / 500)) + 1) for _ in range(4000))
    placed, filled = Counter(), {}
    for length, first, last, copies, sequence, offset in packing.plan(dict(counts)):
        for number in range(last - first + 1):
            placed[length] += 1
            filled.setdefault(sequence + number // copies, []).append((offset + number % copies * length, length))
    assert placed == counts
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(filled) <= sum(k * n for k, n in counts.items()) / 2048 + 2


def test_arrow_batches_are_cut_into_slices_of_a_few_rows():
    import pyarrow as pa

    from soliloquy.llm.tables import arrow_slices

    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(n))}) for n in (7, 0, 3)]
    parts = [part.column("doc_id").to_pylist() for part in arrow_slices(batches, 3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2]]
