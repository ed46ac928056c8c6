"""Language identifier quality, language filter bounds, sentences and corpus stats."""

import os

import pandas as pd
from pyspark.sql import functions as F

from soliloquy.functions.sentences import split_sentences
from soliloquy.operators import language as L
from soliloquy.operators import monologues as M
from soliloquy.plans import language as LJ
from soliloquy.plans import tables
from soliloquy.plans.cleaning import stats


def test_holdout_accuracy_bar(spark, sf001):
    acc = LJ.language_holdout_accuracy(spark, sf001).collect()
    for r in acc:
        if r.held_out >= 20:
            assert r.accuracy >= 0.95, r


def test_mixture_is_not_confident_and_case_free(spark, sf001):
    samples = tables.langid_samples(spark, sf001)
    model, _ = L.fit_language_model(spark, samples)
    _, held = L.training_split(samples)
    pdf = held.toPandas()
    parts = [" ".join(pdf[pdf.language == lab].text.head(6))[:400] for lab in ("es", "en", "fr", "pt")]
    mix = " ".join(parts)
    scored = model.score_texts(pd.Series([mix, mix.upper(), "123 !!! ...", None]))
    assert scored.language_score[0] < 0.7
    assert scored.language[0] == scored.language[1] and scored.language_score[0] == scored.language_score[1]
    assert scored.language[2] is None and scored.language[3] is None


def test_filter_language_bounds(spark):
    df = spark.createDataFrame(
        [("a", "es", 0.69), ("b", "es", 0.70), ("c", "en", 0.99), ("d", None, None)],
        "document_ref string, language string, language_score double",
    )
    assert sorted(r.document_ref for r in M.filter_language(df).collect()) == ["b", "c"]
    assert [r.document_ref for r in M.filter_language(df, languages=["es"]).collect()] == ["b"]


def test_word_bounds(spark):
    texts = [" ".join(["w"] * n) for n in (99, 100, 101)] + [" ".join(["w"] * 99) + " <br>"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    kept = M.filter_monologues(df).collect()
    assert sorted(r.word_count for r in kept) == [100, 101]


def test_sentences_example(spark):
    df = spark.createDataFrame([("¿Viene el Sr. Ruiz? ¡Claro! Trae 3.5 kilos.",)], "t string")
    got = df.select(split_sentences(F.col("t")).alias("s")).first().s
    assert got == ["¿Viene el Sr. Ruiz?", "¡Claro!", "Trae 3.5 kilos."]
    assert " ".join(got) == "¿Viene el Sr. Ruiz? ¡Claro! Trae 3.5 kilos."


def test_stats_example(spark):
    df = spark.createDataFrame([(100,), (200,), (300,)], "word_count long")
    r = stats(df).first()
    assert (r.documents, r.words, r.mean_words) == (3, 600, 200.0)
    empty = stats(spark.createDataFrame([], "word_count long")).first()
    assert (empty.documents, empty.words, empty.mean_words) == (0, 0, None)


def test_clean_monologues_is_exact_on_candidates(spark, sf001):
    from soliloquy.plans.cleaning import monologue_candidates

    mono = LJ.clean_monologues(spark, sf001)
    cands = monologue_candidates(spark, sf001).select("document_ref", "content", "word_count")
    assert mono.select("document_ref", "content", "word_count").subtract(cands).count() == 0
    assert mono.where(F.col("language_score") < 0.7).count() == 0


def test_odd_tables_language(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = LJ.fit_language_model(spark, odd).collect()
    assert {r.language for r in got} <= {"es", "en", "fr", "pt", "it"}
