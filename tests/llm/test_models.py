"""Held-out accuracy of the learned models, token ids, and the pipeline as a whole."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from soliloquy.llm import calibration, packing, queries, quality, rules, tables, tokens, toxicity


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _accuracy(found, labels, column):
    held = found.where("held_out").join(labels, "doc_id")
    return held.select(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_quality_of_held_out_documents(spark, sf001):
    assert _accuracy(queries.document_quality(spark, sf001), tables.read(spark, sf001, "labels"), "quality") > 0.93


def test_toxicity_of_held_out_documents(spark, sf001):
    assert _accuracy(queries.document_toxicity(spark, sf001), tables.read(spark, sf001, "labels"), "toxic") > 0.92


def test_learned_rules_agree_with_labels(spark, sf001):
    judged = rules.judge(tables.read(spark, sf001, "documents"), tables.read(spark, sf001, "labels"))
    held = judged.join(tables.read(spark, sf001, "labels"), "doc_id")
    assert held.select(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("double"))).first()[0] > 0.93


def test_models_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([(9, None, None)], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality.quality_scores(docs, none).collect()] == [0.5] * 4
    assert [r.score for r in toxicity.toxicity_scores(docs, none).collect()] == [0.5] * 4
    assert all(r.kept for r in rules.judge(docs, none).collect())
    empty = docs.limit(0)
    assert quality.quality_scores(empty, none).count() == toxicity.toxicity_scores(empty, none).count() == rules.judge(empty, none).count() == 0


@pytest.mark.parametrize("ones", [[0, 0, 1, 1], [1, 0, 0, 1, 0, 1], [0], [1, 1], [0, 1, 1, 1, 1, 1, 1]])
def test_calibration_rises_with_small_pools(spark, ones):
    rows = [(i / 10, float(y)) for i, y in enumerate(ones)]
    scores, shares = calibration.isotonic(spark.createDataFrame(rows, "score double, label double"), -1.0, 2.0)
    assert all(np.diff(scores) > 0) and all(np.diff(shares) > 0) and 0 < shares[0] and shares[-1] < 1


def test_grammar_weighs_clauses():
    model = toxicity.ToxicityModel({"idiot$": 1.0})
    plain, aimed, denied, quoted = (model.clause(x) for x in ("what an idiot", "you idiot", "not an idiot", "he wrote a long idiot"))
    assert denied < plain < aimed and quoted < aimed
    assert model.clause("kill the lights") == 0 < model.clause("i will hurt you and kill")


def test_words_are_encoded_once_whatever_stands_around_them(vocabulary):
    words = tokens.WordTokenizer(vocabulary)
    # Made up: one word between different marks.
    words.encode(["Éclair, (éclair) ÉCLAIR's\néclair... «éclair» 7éclair"])
    assert sum("clair" in piece.lower() for piece in words._ids) == 2  # «éclair» is left to the tokenizer


def test_ids_of_every_letter_and_mark(vocabulary):
    from tokenizers import Tokenizer

    tokenizer, words = Tokenizer.from_file(vocabulary), tokens.WordTokenizer(vocabulary)
    texts = [f"{c} a{c}b {c}{c}'s {c}. 9{c}" for c in map(chr, range(0x3000))]
    want = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(texts) == want


def test_texts_reach_python_in_small_batches(spark):
    rows = spark.range(2 * tables.TEXTS_PER_BATCH + 1).coalesce(1)
    sizes = rows.mapInPandas(lambda batches: (batch.head(1).assign(id=len(batch)) for batch in batches), "id long")
    before = spark.conf.get(tables._BATCH_KEY)
    found = tables.Stages(spark, "batches").save_from_texts(sizes, "sizes").collect()
    assert sorted(r.id for r in found) == [1, tables.TEXTS_PER_BATCH, tables.TEXTS_PER_BATCH]
    assert spark.conf.get(tables._BATCH_KEY) == before


def test_pieces_have_the_tokenizer_s_ids(spark, vocabulary):
    from tokenizers import Tokenizer

    # Made up: special strings, odd spaces, marks and scripts inside words.
    draw, bits = random.Random(1), ["Hello,", "it's", "...", "x.,", "<|endoftext|>", "a<|startoftext|>b", " ", "é", "ΟΔΟΣ.", "12.5", "日本", "\r", "\t", "İ", "don't.", "", "ALİ.", "क़.", "שׁ,", "café."]
    rows = [(i, draw.choice([" ", "\n", "  "]).join(draw.choices(bits, k=draw.randrange(1, 900)))) for i in range(25)] + [(90, None), (91, "")]
    tokenizer, want = Tokenizer.from_file(vocabulary), {}
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            want[i, piece] = (at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, capacity=64).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == want
    spans = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    ends: dict = {}
    for sequence, offset, length in spans:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64


def test_pipeline_from_documents_to_sequences(spark, sf001):
    import corpus_pipeline

    docs = tables.read(spark, sf001, "documents")
    packed = corpus_pipeline.run(spark, sf001)
    left = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < left < docs.count()
