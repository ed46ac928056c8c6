"""Recurring lines, vocabulary, lost monologues, abbreviations and unknown languages."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import clean_text
from soliloquy.functions.sentences import split_sentences
from soliloquy.operators import language as L
from soliloquy.operators.abbreviations import learn_abbreviations, stop_counts
from soliloquy.operators.language_spans import language_spans, spans_of
from soliloquy.plans import recurring, sentences, tables
from soliloquy.plans import language as language_jobs

TURN = "document_ref string, content string, metadata struct<year:string>"


def test_recurring_lines_match_a_plain_count(spark, sf001):
    lines = tables.dump_lines(spark, sf001).dropDuplicates(["line_uid"])
    documents, count, every = defaultdict(set), defaultdict(int), set()
    for r in lines.select("source_file", "subtitle_id", clean_text(F.col("text")).alias("text")).collect():
        text = re.sub(r"\d+", "#", r.text.lower())
        every.add((r.source_file, r.subtitle_id))
        if text:
            documents[text].add((r.source_file, r.subtitle_id))
            count[text] += 1
    want = {t: (len(d), count[t], len({file for file, _ in d})) for t, d in documents.items() if len(d) >= max(3, 0.01 * len(every))}
    got = recurring.recurring_lines(spark, sf001).collect()
    assert {r.template: (r.documents, r.lines, r.files) for r in got} == want
    assert all(0 <= r.monologues <= r.lines for r in got) and any(r.monologues for r in got)


def test_vocabulary_of_spans_from_separate_releases(spark, tmp_path):
    turns = [(None, f"Uno dos{'' if year == '2013' else ' tres'} w{'x' * i} 12 - É.", (year,)) for year in ("2013", "2016", "2018") for i in range(300)]
    frame = spark.createDataFrame([*turns, (None, "SOLO uno", ("2018",))], TURN)
    for year in ("2016", "2013", "2016", "2018"):  # one release comes twice
        recurring.summarize_vocabulary(frame.where(F.col("metadata.year") == year), f"{tmp_path}/words")
    got = {(r.year_from, r.year_to): r.words for r in recurring.vocabulary_spans(spark, f"{tmp_path}/words").collect()}
    want = {("2013", "2013"): 303, ("2013", "2016"): 304, ("2013", "2018"): 305, ("2016", "2016"): 304, ("2016", "2018"): 305, ("2018", "2018"): 305}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in want.items())


def test_monologues_cut_by_hyphens(spark):
    words = lambda n: " ".join(["uno"] * n)
    rows = [("a", f"{words(60)} ex-novio {words(60)}"), ("b", f"{words(120)} ex-novio"), ("c", words(100)), ("d", f"{words(99)}-"), ("e", f"{words(99)} --> dos")]
    got = recurring.cut_monologues(spark.createDataFrame([(ref, text, ("2013",)) for ref, text in rows], TURN)).collect()
    assert {(r.document_ref, r.word_count, r.pieces, r.longest_piece) for r in got} == {("a", 121, 2, 61), ("e", 101, 3, 99)}


def test_abbreviations_are_learned_and_used(spark, tmp_path):
    draw, words = random.Random(6), "la casa de un perro que nunca come pan y duerme al sol".split()
    texts = []
    for _ in range(300):
        said = []
        for _ in range(8):
            part = draw.choices(words, k=6)
            part[draw.randrange(1, 5)] = draw.choice(["núm.", "Pág.", "perro", "sol"])
            said.append(" ".join(part).capitalize() + draw.choice([". ", ". ", "? "]) + "Fin. ")
        texts.append(("".join(said),))
    frame = spark.createDataFrame(texts, "content string")
    found = sentences.learned_abbreviations(frame, f"{tmp_path}/list").collect()
    tokens = [t.lower() for (text,) in texts for t in text.split()]
    assert {(r.abbreviation, r.with_stop, r.without_stop) for r in found} == {(w, tokens.count(w + "."), tokens.count(w)) for w in ("núm", "pág")}
    known = sentences.load_abbreviations(spark, f"{tmp_path}/list")
    text = spark.createDataFrame([("Mira la PÁG. 3 y el núm. 4. Fin.",)], "t string")
    assert text.select(split_sentences(F.col("t"), known)).first()[0] == ["Mira la PÁG. 3 y el núm. 4.", "Fin."]
    assert learn_abbreviations(stop_counts(frame.limit(0))).count() == 0


def test_sentences_keep_control_characters_and_single_letters(spark):
    texts = ["Uno\x00dos.\x00 Tres \x00\x02 x.)))))) Y \x00\x01.", "Va (J.) Ruiz. Bien."]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    first, second = [r[0] for r in frame.select(split_sentences(F.col("t"))).collect()]
    assert " ".join(first) == texts[0] and len(first) == 2
    assert second == ["Va (J.) Ruiz.", "Bien."]


@pytest.fixture(scope="module")
def familiar(spark, data_root):
    train, held = L.training_split(tables.langid_samples(spark, f"{data_root}/sf0.1"))
    return L.fit_familiarity(train), held.toPandas()


def test_unknown_languages_get_low_scores(spark, data_root):
    for r in language_jobs.unknown_language_check(spark, f"{data_root}/sf0.1").collect():
        if r.left_out == r.language:
            assert r.rejected >= 0.9 * r.held_out and r.correct == 0
        else:
            assert r.correct >= 0.95 * r.held_out and r.rejected <= 0.1 * r.held_out


def test_language_changes_are_found_near_their_place(spark, familiar):
    model, held = familiar
    long = held[held.text.str.split().str.len() >= 20].sort_values("sample_id")
    pairs = [(a, b) for a, b in zip(long.iloc[::2].itertuples(), long.iloc[1::2].itertuples())]
    near, changes, further = 0, 0, 0
    for a, b in pairs:
        spans, at = spans_of(f"{a.text} {b.text}", model), len(a.text.split())
        assert [s[0] for s in spans] == [0, *[s[1] + 1 for s in spans[:-1]]] and all(x[2] != y[2] for x, y in zip(spans, spans[1:]))
        assert spans == spans_of(f"{a.text} {b.text}".upper(), model)
        found = a.language != b.language and any(abs(s[0] - at) <= 10 for s in spans[1:])
        near, changes, further = near + found, changes + (a.language != b.language), further + len(spans) - 1 - found
    assert changes > 50 and near >= 0.9 * changes and further <= 0.2 * len(pairs)
    texts = spark.createDataFrame([(1, None), (2, " "), (3, "12 34"), (4, "que la casa")], "id int, text string")
    assert {(r.id, r.span_no, r.first_word, r.last_word) for r in language_spans(texts, model, "id", "text").collect()} == {(3, 0, 0, 1), (4, 0, 0, 2)}


def test_scores_without_familiarity_stay(spark, familiar, sf001):
    model = language_jobs.fitted_model(spark, sf001)
    texts = familiar[1].text.head(50)
    plain, knowing = model.score_texts(texts), replace(model, familiar=familiar[0]).score_texts(texts)
    assert (plain.language == knowing.language).all() and (knowing.language_score <= plain.language_score).all()
