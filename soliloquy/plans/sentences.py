"""Sentence jobs over the monologue candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import word_count
from soliloquy.functions.sentences import segment_sentences, split_sentences
from soliloquy.operators import monologues
from soliloquy.operators.abbreviations import learn_abbreviations, stop_counts
from soliloquy.plans.extraction import dump_turns
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir


def segment_sentences_job(spark: SparkSession, root: str) -> DataFrame:
    """Each monologue candidate split into numbered sentences, punctuation kept."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return segment_sentences(cands)


def sentence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentences per monologue and words per sentence, per release year."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    lengths = cands.select("year", F.transform(split_sentences(F.col("content")), word_count).alias("words"))
    words = F.aggregate("words", F.lit(0).cast("long"), lambda total, n: total + n)
    per_year = lengths.groupBy("year").agg(
        F.count(F.lit(1)).alias("monologues"),
        F.coalesce(F.sum(F.size("words")), F.lit(0)).cast("long").alias("sentences"),
        F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("words"),
    )
    return per_year.select(
        "year",
        F.col("monologues").cast("long"),
        "sentences",
        (F.col("sentences") / F.col("monologues")).cast("double").alias("sentences_per_monologue"),
        F.when(F.col("sentences") > 0, F.col("words") / F.col("sentences")).cast("double").alias("words_per_sentence"),
    )


def learned_abbreviations(texts: DataFrame, save_to: str | None = None) -> DataFrame:
    """The abbreviations of a corpus (``content``), learned from it and saved: ``abbreviation,
    with_stop, without_stop``.  ``load_abbreviations`` reads them for ``segment_sentences``."""
    run = run_dir(texts.sparkSession, "abbreviations")
    counts = write_table(stop_counts(texts), f"{run}/stop-counts")
    return write_table(learn_abbreviations(counts), save_to or f"{run}/abbreviations")


def load_abbreviations(spark: SparkSession, path: str) -> list[str]:
    """A saved list of abbreviations; a language has some hundreds at most."""
    return sorted(r["abbreviation"] for r in spark.read.parquet(path).select("abbreviation").collect())
