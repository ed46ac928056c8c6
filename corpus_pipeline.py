"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and
read again as the next one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.llm import tables
from soliloquy.llm.decontamination import without_contaminated
from soliloquy.llm.near_duplicates import near_duplicates
from soliloquy.llm.packing import pack
from soliloquy.llm.quality import quality_scores
from soliloquy.llm.substrings import without_repeats

#: Documents that are likelier bad than good go.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; rows without an id can't be told apart and stay."""
    scores = quality_scores(docs, tables.read(spark, sf_dir, "labels"))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY), "rejected")


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five words, similarity 0.8)."""
    return _without(docs, near_duplicates(docs).where("not kept"), "copies")


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut sentences and lines that an earlier place has; a document left without words goes."""
    cut = without_repeats(docs)
    left = cut.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; a few common words in a row are no leak."""
    return without_contaminated(docs, tables.read(spark, sf_dir, "benchmark"), short_items=False)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    ids = tables.Stages(docs.sparkSession, name).save(dropped.select("doc_id").where("doc_id is not null").distinct(), "ids")
    return docs.join(tables.sized(ids), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_per_group),
    ("repeated lines", unrepeated_text),
    ("benchmark leaks", unseen_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder and return the packed pieces."""
    docs, stages = tables.read(spark, sf_dir, "documents"), tables.Stages(spark, "corpus-pipeline")
    for at, (name, stage) in enumerate(STAGES):
        docs = stages.save(stage(spark, docs, sf_dir), f"{at}-{name.replace(' ', '-')}")
    return docs
