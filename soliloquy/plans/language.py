"""Language jobs: fit the identifier, score turns, measure it, filter monologues."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import clean_text
from soliloquy.operators import language as L
from soliloquy.operators import monologues
from soliloquy.plans import tables
from soliloquy.plans.extraction import distinct_turns, dump_turns
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def fitted_model(spark: SparkSession, root: str, save_to: str | None = None) -> L.LanguageModel:
    """The identifier fitted on the training split of the labelled samples."""
    model, _ = L.fit_language_model(spark, tables.langid_samples(spark, root), save_to=save_to)
    return model


def knowing_model(spark: SparkSession, root: str) -> L.LanguageModel:
    """The identifier, with a low score for texts in a language that it doesn't know."""
    train, _ = L.training_split(tables.langid_samples(spark, root))
    return replace(fitted_model(spark, root), familiar=L.fit_familiarity(train))


def fit_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the identifier; report training and held-out rows per label."""
    samples = tables.langid_samples(spark, root)
    path = f"{run_dir(spark, 'language-model')}/model"
    L.fit_language_model(spark, samples, save_to=path)
    train, held = L.training_split(samples)
    tr = train.groupBy("language").agg(F.count(F.lit(1)).alias("training_rows"))
    ho = held.groupBy("language").agg(F.count(F.lit(1)).alias("held_out_rows"))
    return tr.join(ho, "language", "left").select(
        "language",
        F.col("training_rows").cast("long"),
        F.coalesce(F.col("held_out_rows"), F.lit(0)).cast("long").alias("held_out_rows"),
    )


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Most likely language and its probability for each distinct saved turn."""
    model = fitted_model(spark, root)
    saved = distinct_turns(tables.saved_turns(spark, root)).select(
        "document_ref", clean_text(F.col("content")).alias("content")
    )
    return L.identify_language(spark, saved, model).select("document_ref", "language", "language_score")


def holdout_accuracy(spark: SparkSession, samples: DataFrame, model: L.LanguageModel) -> DataFrame:
    """Per label of the held-out rows: rows, correct predictions, accuracy, confident ones."""
    _, held = L.training_split(samples)
    scored = L.identify_language(spark, held.withColumnRenamed("language", "label"), model, "text")
    per_label = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sum(F.when(F.col("language") == F.col("label"), 1).otherwise(0)).alias("correct"),
        F.sum(F.when(F.col("language_score") >= 0.7, 1).otherwise(0)).alias("confident"),
    )
    return per_label.select(
        F.col("label").alias("language"),
        F.col("held_out").cast("long"),
        F.col("correct").cast("long"),
        (F.col("correct") / F.col("held_out")).cast("double").alias("accuracy"),
        F.col("confident").cast("long"),
    )


def language_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the identifier on held-out labelled samples, per language."""
    samples = tables.langid_samples(spark, root)
    model, _ = L.fit_language_model(spark, samples)
    return holdout_accuracy(spark, samples, model)


def unknown_language_check(spark: SparkSession, root: str) -> DataFrame:
    """How many held-out rows are rejected, and how many given their own label, by models that each
    lack one language.

    A language's own texts and counts say alone how familiar a text is to it, so they are fitted
    once for all models.
    """
    run = run_dir(spark, "unknown-languages")
    train, held = L.training_split(tables.langid_samples(spark, root))
    counts, familiar = write_table(L.fit_counts(train), f"{run}/counts"), L.fit_familiarity(train)
    held = write_table(held.select(F.col("language").alias("label"), "text"), f"{run}/held-out")
    labels = sorted(r[0] for r in train.select("language").union(held.select("label")).distinct().collect())
    parts = []
    for left_out in labels:
        model = replace(L.LanguageModel.from_counts(counts.where(F.col("language") != left_out)), familiar=familiar)
        scored = L.identify_language(spark, held, model, "text")
        low = F.coalesce(F.col("language_score") < monologues.DEFAULT_MIN_LANGUAGE_SCORE, F.lit(True))
        count = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).cast("long")
        parts.append(scored.groupBy(F.lit(left_out).alias("left_out"), F.col("label").alias("language")).agg(
            F.count(F.lit(1)).alias("held_out"), count(low).alias("rejected"), count(F.col("language") == F.col("label")).alias("correct"),
        ))
    return reduce(DataFrame.union, parts)


def scored_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Monologue candidates of the dumps with their identified language."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return L.identify_language(spark, cands, fitted_model(spark, root))


def language_mix_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Share of each identified language among monologue candidates, per year."""
    scored = scored_candidates(spark, root)
    per = scored.groupBy("year", "language").agg(
        F.count(F.lit(1)).alias("monologues"),
        F.sum(F.when(F.col("language_score") >= 0.7, 1).otherwise(0)).cast("long").alias("confident"),
    )
    # A year has one row per language here.
    year_total = F.sum("monologues").over(Window.partitionBy("year"))
    return per.select(
        "year",
        "language",
        F.col("monologues").cast("long"),
        "confident",
        (F.col("monologues") / year_total).cast("double").alias("share"),
    )


def language_threshold_sweep(spark: SparkSession, root: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Monologue candidates and words kept at each language-confidence threshold."""
    scored = scored_candidates(spark, root).select("word_count", F.round("language_score", 4).alias("s"))
    aggs = []
    for i, t in enumerate(thresholds):
        keep = F.col("s") >= F.lit(t)
        aggs.append(F.sum(F.when(keep, 1).otherwise(0)).cast("long").alias(f"k{i}"))
        aggs.append(F.coalesce(F.sum(F.when(keep, F.col("word_count"))), F.lit(0)).cast("long").alias(f"w{i}"))
    one = scored.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"), F.col(f"k{i}").alias("kept"), F.col(f"w{i}").alias("kept_words")
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.threshold", "r.kept", "r.kept_words")


def clean_and_identify(
    spark: SparkSession,
    turn_table: DataFrame,
    model: L.LanguageModel,
    min_words: int = monologues.DEFAULT_MIN_WORDS,
    threshold: float = monologues.DEFAULT_MIN_LANGUAGE_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Clean turns, keep monologues (the cheap length filter first), score and keep
    confident ones.  Output: the turn columns with cleaned content, plus
    ``word_count, language, language_score``."""
    kept = monologues.filter_monologues(turn_table, min_words)
    scored = L.identify_language(spark, kept, model)
    return monologues.filter_language(scored, threshold, languages)


def clean_monologues(spark: SparkSession, root: str) -> DataFrame:
    """The monologue table of the dumps, written as Parquet and read back."""
    out = clean_and_identify(spark, dump_turns(spark, root), fitted_model(spark, root))
    return write_table(out, f"{run_dir(spark, 'monologues')}/monologues")
