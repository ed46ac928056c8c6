"""Bringing a published turn table up to date after late lines landed.

A late line renumbers every turn behind it, but it only changes the turns that it is part of.  All
others keep their text.  So only line numbers and delimiter counts, a narrow table, are computed
again for whole files; texts are read again just for the turns that a late line touches.

Each turn remembers where it began: a line, and the piece of that line between two delimiters.
Both stay the same however many lines land around it, which leads each turn to its new number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.functions.release import year_from_path
from soliloquy.operators import turns as T
from soliloquy.plans import tables
from soliloquy.plans.extraction import FAMILY, PREFIX, raw_lines
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

SECONDS_PER_DAY = 86_400
_LINE = ["source_file", "line_uid"]
_CHUNK = ["source_file", "line_id"]


def publish(lines: DataFrame, prefix: str = PREFIX, family: str = FAMILY) -> DataFrame:
    """The turn table of ``lines`` that ``refresh`` can bring up to date: it keeps where each turn
    began (``first_line_uid, first_piece``)."""
    return T.extract_turns(lines, prefix, family, keep_first_line=True, keep_first_piece=True)


def refresh(published: DataFrame, lines: DataFrame, late: DataFrame, prefix: str = PREFIX, family: str = FAMILY) -> DataFrame:
    """``published`` with the ``late`` lines (source_file, line_uid) in their places.

    ``lines`` are all lines, late ones included.  Returns the turn table that ``publish`` makes of
    them, with ``old_ref``, the ref under which a turn was published (null for a new turn), and
    ``change``: 'new', 'changed' (its text), 'moved' (only its ref) or 'same'.
    """
    spark = lines.sparkSession
    run = run_dir(spark, "refresh")
    good = T.accepted_lines(lines).drop("year")
    index = write_table(T.index_lines(good), f"{run}/index")
    chunks = index.select(*_LINE, F.explode(F.sequence("chunk_base", F.col("chunk_base") + F.col("delimiters"))).alias("line_id"))
    touched = write_table(chunks.join(late.select(*_LINE), _LINE, "left_semi").select(*_CHUNK).distinct(), f"{run}/touched")

    at = index.select(F.col("source_file").alias("_file"), F.col("line_uid").alias("first_line_uid"), "chunk_base")
    old = published.select(F.col("metadata.source_file").alias("_file"), "document_ref", "content", "metadata", "file_name", "first_line_uid", "first_piece")
    moved = old.join(at.hint("merge"), ["_file", "first_line_uid"]).select(
        F.col("_file").alias("source_file"), (F.col("chunk_base") + F.col("first_piece")).alias("line_id"),
        F.col("document_ref").alias("old_ref"), "content", "metadata", "file_name", "first_line_uid", "first_piece",
    )
    moved = write_table(moved, f"{run}/moved")
    ref = F.concat(F.lit(f"{prefix}-"), year_from_path("source_file"), F.lit("-line-"), F.col("line_id").cast("string"))
    columns = ["document_ref", "content", "metadata", "line_id", "file_name", "first_line_uid", "first_piece", "old_ref"]
    is_moved = F.when(F.col("document_ref") != F.col("old_ref"), "moved").otherwise("same")
    kept = moved.join(touched, _CHUNK, "left_anti").withColumn("document_ref", ref).select(*columns, is_moved.alias("change"))

    part = lines.join(chunks.join(touched, _CHUNK, "left_semi").select(*_LINE).distinct(), _LINE, "left_semi")
    again = T.extract_turns(part, prefix, family, keep_first_line=True, keep_first_piece=True, index=index).withColumn("source_file", F.col("metadata.source_file"))
    before = moved.join(touched, _CHUNK, "left_semi").select(*_CHUNK, "old_ref", F.col("content").alias("old_content"))
    # The lines of a touched turn also hold pieces of its neighbours, which are not whole here.
    cut = again.join(touched, _CHUNK, "left_semi").join(before, _CHUNK, "left")
    change = F.when(F.col("old_ref").isNull(), "new").when(F.col("content") != F.col("old_content"), "changed").otherwise(is_moved)
    return kept.union(cut.select(*columns, change.alias("change")))


def refresh_late_turns(spark: SparkSession, root: str, days: float = 10) -> DataFrame:
    """The turn table after late shards, from the one of lines that landed within ``days`` of the
    first line of their file."""
    run = run_dir(spark, "late-turns")
    landed = tables.dump_lines(spark, root).groupBy(*_LINE).agg(F.min("landed_at").alias("landed_at"))
    # One row per dump file.
    first = F.broadcast(landed.groupBy("source_file").agg(F.min("landed_at").alias("first")))
    seconds = F.col("landed_at").cast("double") - F.col("first").cast("double")
    late = write_table(landed.join(first, "source_file").where(seconds > days * SECONDS_PER_DAY).select(*_LINE), f"{run}/late-lines")
    lines = raw_lines(spark, root)
    published = write_table(publish(lines.join(late, _LINE, "left_anti")), f"{run}/published")
    fresh = refresh(published, lines, late).drop("first_line_uid", "first_piece")
    return write_table(fresh, f"{run}/turns")
