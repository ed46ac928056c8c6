"""Subtitle documents of different releases that are versions of one film or share passages.

Two documents are compared by the lines that both have, in their order.  Comparing all pairs is out
of the question, so pairs are found by their rarest common line.  If two documents share ``least``
lines, then in any fixed order of texts the rarest common one has at least that many lines from it
on, in both.  So the few most frequent texts of a document, which make up fewer than ``least`` of
its lines, are never needed to find a pair, and credits or adverts that everyone has link nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import clean_text, cleaned_word_count
from soliloquy.operators.alignment import longest_alignments
from soliloquy.operators.turns import accepted_lines
from soliloquy.plans import tables
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

#: Shorter lines are said in every film.
LEAST_WORDS = 4
#: An alignment of fewer lines is no sign of a common source.
LEAST_LINES = 10
_DOCUMENT, _PAIR = ["year", "subtitle_id"], ["year_a", "subtitle_a", "year_b", "subtitle_b"]


def compared_lines(dump_lines: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``year, subtitle_id, line_uid, text_key``: lines of accepted files with enough words.

    The key is a 128-bit digest of the cleaned text in lower case.
    """
    lines = accepted_lines(dump_lines.select("source_file", "subtitle_id", "line_uid", "text").dropDuplicates(["line_uid"]))
    # The explode keeps the filter from cleaning each line a second time.
    cleaned = lines.select(*_DOCUMENT, "line_uid", F.explode(F.array(clean_text(F.col("text")))).alias("text"))
    return cleaned.where(cleaned_word_count("text") >= least_words).select(*_DOCUMENT, "line_uid", F.unhex(F.md5(F.lower("text"))).alias("text_key"))


def _as(table: DataFrame, side: str) -> DataFrame:
    """``table`` with its document columns named for one side of a pair."""
    return table.withColumnsRenamed({"year": f"year_{side}", "subtitle_id": f"subtitle_{side}"})


def _candidates(shared: DataFrame, least: int) -> DataFrame:
    """Pairs of documents that have one of their rarer texts in common.

    ``shared`` has one row per document and text, with ``lines`` in the document and ``documents``
    in all.
    """
    common_first = Window.partitionBy(*_DOCUMENT).orderBy(F.desc("documents"), "text_key")
    # Only the first rows of each document leave a task, whatever its length.
    top = shared.withColumn("at", F.row_number().over(common_first)).where(F.col("at") < least)
    spare = top.withColumn("so_far", F.sum("lines").over(common_first)).where(F.col("so_far") < least)
    rare = shared.join(spare.select(*_DOCUMENT, "text_key"), [*_DOCUMENT, "text_key"], "left_anti").select(*_DOCUMENT, "text_key")
    return _as(rare, "a").join(_as(rare, "b"), "text_key").where("year_a < year_b").select(*_PAIR).distinct()


def aligned_documents(lines: DataFrame, folder: str, least: int = LEAST_LINES) -> DataFrame:
    """Pairs of documents of different years whose longest alignment has ``least`` lines or more.

    Takes ``compared_lines`` and writes its stage tables to ``folder``.  ``share`` is the length of
    the alignment as part of the shorter document's compared lines.
    """
    lines = write_table(lines, f"{folder}/lines")
    counted = lines.groupBy(*_DOCUMENT, "text_key").agg(F.count(F.lit(1)).alias("lines"))
    texts = counted.groupBy("text_key").agg(F.count(F.lit(1)).alias("documents"), F.min("year").alias("first"), F.max("year").alias("last"))
    shared = write_table(counted.join(texts.where("first < last").select("text_key", "documents"), "text_key"), f"{folder}/shared")
    sizes = write_table(lines.groupBy(*_DOCUMENT).agg(F.count(F.lit(1)).alias("size")), f"{folder}/sizes")

    sized = _candidates(shared, least).join(_as(sizes, "a").withColumnRenamed("size", "size_a"), ["year_a", "subtitle_a"])
    sized = sized.join(_as(sizes, "b").withColumnRenamed("size", "size_b"), ["year_b", "subtitle_b"])
    pairs = write_table(sized, f"{folder}/pairs")

    # The lines of the shorter document are looked up in the longer one, so a huge document is
    # never copied for each of its partners.
    usable = lines.join(shared.select("text_key").distinct(), "text_key", "left_semi")

    def matches(short: str, long: str, chosen: DataFrame) -> DataFrame:
        probes = chosen.select(*_PAIR).join(_as(usable, short).withColumnRenamed("line_uid", f"line_{short}"), [f"year_{short}", f"subtitle_{short}"])
        targets = _as(usable, long).withColumnRenamed("line_uid", f"line_{long}")
        return probes.join(targets, [f"year_{long}", f"subtitle_{long}", "text_key"]).select(*_PAIR, "line_a", "line_b")

    both = matches("a", "b", pairs.where("size_a <= size_b")).union(matches("b", "a", pairs.where("size_a > size_b")))
    found = longest_alignments(both, _PAIR, least).join(pairs, _PAIR)
    share = F.col("matched_lines") / F.least("size_a", "size_b")
    return found.select(*_PAIR, "matched_lines", share.alias("share"), "first_line_a", "last_line_a", "first_line_b", "last_line_b")


def subtitle_versions(spark: SparkSession, root: str, least: int = LEAST_LINES) -> DataFrame:
    """Documents of different releases that share a passage, with the lines where it begins and ends."""
    run = run_dir(spark, "versions")
    return write_table(aligned_documents(compared_lines(tables.dump_lines(spark, root)), run, least), f"{run}/versions")
