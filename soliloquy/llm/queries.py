"""Training-data jobs over the tables of one folder; each returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.llm import rules, tables
from soliloquy.llm.decontamination import contaminated
from soliloquy.llm.language_model import backoff_scores
from soliloquy.llm.near_duplicates import near_duplicates
from soliloquy.llm.packing import pack
from soliloquy.llm.quality import quality_scores
from soliloquy.llm.secret_scans import finding_digests, scan_versions
from soliloquy.llm.sharding import assign, topology
from soliloquy.llm.substrings import repeated_units
from soliloquy.llm.toxicity import toxicity_scores
from soliloquy.session import run_dir


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(tables.read(spark, sf_dir, "documents"), width=3, percent=85)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its five-word shingles."""
    return contaminated(tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentences and lines of documents that an earlier place of the corpus has, with their offsets."""
    return repeated_units(tables.read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents as training sequences of 2048 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack(tables.read(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 24 shards by their id, and where they go with one shard more."""
    return assign(tables.read(spark, sf_dir, "documents"), topology(24)).withColumn("law", F.lit("key"))


def _remainder(of: int) -> Column:
    """By this remainder, documents are held out from what a model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that a document is of good quality; a quarter of the labels is held out."""
    labels = tables.read(spark, sf_dir, "labels").where(_remainder(4) != 2)
    return _decided(quality_scores(tables.read(spark, sf_dir, "documents"), labels), _remainder(4) == 2)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that a document is toxic; a third of the labels is held out."""
    labels = tables.read(spark, sf_dir, "labels").where(_remainder(3) != 1)
    return _decided(toxicity_scores(tables.read(spark, sf_dir, "documents"), labels), _remainder(3) == 1)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well each document reads by the word pairs of all others."""
    return backoff_scores(tables.read(spark, sf_dir, "documents"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics, the fixed base rule (too short or too repetitive) and the learned rules."""
    judged = rules.judge(tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in documents, scanned with a new ledger."""
    return finding_digests(scan_versions(tables.read(spark, sf_dir, "documents"), f"{run_dir(spark, 'secret-ledger')}/ledger"))
