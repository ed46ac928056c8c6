"""Lines that recur across subtitle documents, words used by releases, and monologues lost to hyphens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import clean_text, word_count
from soliloquy.functions.patterns import DIGIT
from soliloquy.operators import monologues
from soliloquy.operators.turns import LINE_INITIAL_DASH
from soliloquy.plans import tables
from soliloquy.plans.extraction import dump_turns
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

#: A line recurs if so large a share of all subtitle documents holds it, and at least so many.
LEAST_SHARE, LEAST_DOCUMENTS = 0.01, 3
#: 2^16 registers keep a distinct count within 1% in all but a few of a thousand cases.
SKETCH_BITS = 16


# --- credits and adverts ----------------------------------------------------------------


def template(text: Column) -> Column:
    """A line as it reads in any document: cleaned, in lower case, with '#' for each number."""
    return F.regexp_replace(F.lower(clean_text(text)), f"{DIGIT}+", "#")


def recurring_lines(spark: SparkSession, root: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """Credits, adverts and other lines that recur in many subtitle documents, whatever their numbers.

    Returns, for each template, in how many documents and files it occurs, on how many lines, and
    how many monologues hold such a line.  A template is first counted within each document, so one
    that fills a document costs one row, and a frequent one is summed before it is shuffled.
    """
    run = run_dir(spark, "recurring-lines")
    lines = tables.dump_lines(spark, root).dropDuplicates(["line_uid"])
    named = write_table(lines.select("line_uid", "source_file", "subtitle_id", template(F.col("text")).alias("template")), f"{run}/templates")
    documents = named.select("source_file", "subtitle_id").distinct().count()
    within = named.where("template != ''").groupBy("template", "source_file", "subtitle_id").agg(F.count(F.lit(1)).alias("n"))
    found = within.groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("lines"), F.count_distinct("source_file").alias("files"))
    often = write_table(found.where(F.col("documents") >= max(LEAST_DOCUMENTS, least_share * documents)), f"{run}/recurring")

    turns = monologues.filter_monologues(dump_turns(spark, root, keep_text_lines=True))
    sources = turns.select("document_ref", F.explode("text_lines").alias("line_uid"))
    # A document has a bounded number of lines, so few templates reach a share of all documents.
    held = named.join(often.select("template"), "template").select("line_uid", "template").join(sources, "line_uid")
    holders = held.groupBy("template").agg(F.count_distinct("document_ref").alias("monologues"))
    return often.join(holders, "template", "left").select("template", "documents", "lines", "files", F.coalesce("monologues", F.lit(0)).cast("long").alias("monologues"))


# --- vocabulary -------------------------------------------------------------------------


def summarize_vocabulary(turns: DataFrame, store: str) -> None:
    """Add one sketch of the distinct words of each release in ``turns`` to the folder ``store``.

    A sketch has a fixed size and merges with others, so a release is read once.  If one is added
    twice, for example after late lines, its sketches merge and no word counts twice.
    """
    words = F.regexp_extract_all(F.lower(clean_text(F.col("content"))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    per_release = turns.select(F.col("metadata.year").alias("year"), F.explode(words).alias("word")).groupBy("year")
    per_release.agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words")).write.mode("append").parquet(store)


def vocabulary_spans(spark: SparkSession, store: str) -> DataFrame:
    """Distinct words of each release and each span of releases, from their sketches alone."""
    sketches = spark.read.parquet(store)
    years = sketches.select("year").distinct()
    # A few rows per release.
    spans = years.select(F.col("year").alias("year_from")).join(F.broadcast(years.select(F.col("year").alias("year_to"))), F.col("year_from") <= F.col("year_to"))
    inside = F.broadcast(spans).join(sketches, F.col("year").between(F.col("year_from"), F.col("year_to")))
    return inside.groupBy("year_from", "year_to").agg(F.hll_sketch_estimate(F.hll_union_agg("words")).alias("words"))


def vocabulary_by_release(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct words each release and each span of releases uses (within 1%)."""
    store = f"{run_dir(spark, 'vocabulary')}/words"
    summarize_vocabulary(dump_turns(spark, root), store)
    return vocabulary_spans(spark, store)


# --- hyphens ----------------------------------------------------------------------------


def cut_monologues(turns: DataFrame, min_words: int = monologues.DEFAULT_MIN_WORDS) -> DataFrame:
    """Turns of ``min_words`` words or more that fall below it in every piece between two hyphens:
    ``document_ref, year, word_count, pieces, longest_piece``."""
    # Only long turns are cut, and they are few.
    long = monologues.filter_monologues(turns.withColumn("raw", F.col("content")), min_words)
    pieces = F.transform(F.split("raw", "-", -1), lambda piece: word_count(clean_text(piece)))
    counted = long.select("document_ref", F.col("metadata.year").alias("year"), "word_count", F.explode(F.array(pieces)).alias("words"))
    return counted.select("document_ref", "year", "word_count", F.size("words").cast("long").alias("pieces"), F.array_max("words").alias("longest_piece")).where(F.col("longest_piece") < min_words)


def lost_monologues(spark: SparkSession, root: str, min_words: int = monologues.DEFAULT_MIN_WORDS) -> DataFrame:
    """Monologues that are lost because hyphens inside words or timecodes cut them too short."""
    return cut_monologues(dump_turns(spark, root, delimiter=LINE_INITIAL_DASH), min_words)
