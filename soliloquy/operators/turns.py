"""Speaker-turn extraction from dump lines.

A dump file's content is its lines in ``line_uid`` order joined by LF, with CR LF and
lone CR turned into LF.  The content is cut at every delimiter (by default each ASCII
hyphen), chunks are numbered from 0 per file with empty chunks counted, then trimmed,
and blank chunks are dropped.

Nothing here sends a whole file to one task.  Each line only needs two numbers: its
position in the file and the number of delimiters before it.  They come from a
distributed prefix sum: lines are range-partitioned into ordered blocks, each block is
summed, a running sum over the (small) block table gives each block's offset, and a
window inside each block finishes the count.  A line's pieces then carry their chunk
numbers, and one shuffle on ``(source_file, chunk_no)`` glues the pieces of chunks that
span lines back together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import has_text, strip_ws
from soliloquy.functions.release import file_name, year_from_path
from soliloquy.operators.ranking import running_totals

DEFAULT_DELIMITER = "-"
LINE_INITIAL_DASH = "\n-"


def _occurrences(text: Column, delimiter: str) -> Column:
    removed = F.length(text) - F.length(F.replace(text, F.lit(delimiter), F.lit("")))
    return (removed / F.lit(len(delimiter))).cast("long")


def _counted_text(text: Column, delimiter: str) -> Column:
    # The text a line contributes when counting delimiters.  A delimiter without LF is
    # counted on the text as it is.  One that begins with LF sees every CR as LF (a final
    # CR either vanishes or ends the file, and neither can start a delimiter) and the LF
    # joining the line to the one before.
    if not delimiter.startswith("\n"):
        return text
    return F.concat(F.lit("\n"), F.replace(text, F.lit("\r"), F.lit("\n")))


def _check_delimiter(delimiter: str) -> None:
    if not delimiter or "\n" in delimiter[1:] or "\r" in delimiter:
        raise ValueError("the delimiter must be non-empty and hold LF only as its first character")


def index_lines(lines: DataFrame, delimiter: str = DEFAULT_DELIMITER, blocks: int | None = None) -> DataFrame:
    """Position of each line in its file and the delimiters that precede it.

    Input: ``source_file, line_uid, text``, one row per line; rows repeated with the
    same ``(source_file, line_uid)`` count once.  Output:
    ``source_file, line_uid, line_no`` (1-based), ``n_lines`` (lines in the file),
    ``chunk_base`` (delimiters in all earlier lines of the file) and ``delimiters`` (in
    this line).  ``blocks`` sets the number of ordered blocks of the prefix sum.
    """
    _check_delimiter(delimiter)
    # Repeated rows (a shard landed twice) count once.  Deduplicating this narrow
    # projection is a hash aggregation over two longs and a name, never over the text.
    narrow = lines.select(
        "source_file",
        "line_uid",
        _occurrences(_counted_text(F.col("text"), delimiter), delimiter).alias("delimiters"),
    ).dropDuplicates(["source_file", "line_uid"])
    totals = running_totals(narrow, ["source_file"], "line_uid", ["delimiters"], blocks)
    return totals.select(
        "source_file",
        "line_uid",
        F.col("rank").alias("line_no"),
        F.col("group_rows").alias("n_lines"),
        F.col("delimiters_before").alias("chunk_base"),
        "delimiters",
    )


def normalize_line_end(text: Column, is_last_line: Column) -> Column:
    """A line's text as it reads in the normalized file content.

    The LF that joins a line to the next turns a final CR into CR LF, so the final CR
    goes; on the file's last line it becomes LF.  Every other CR becomes LF.
    """
    final_cr = text.endswith("\r") & ~is_last_line
    kept = F.when(final_cr, F.substring(text, F.lit(1), F.length(text) - F.lit(1))).otherwise(text)
    return F.replace(kept, F.lit("\r"), F.lit("\n"))


def numbered_lines(
    lines: DataFrame, delimiter: str = DEFAULT_DELIMITER, blocks: int | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Lines with their 1-based ``line_no``, normalized ``text`` and delimiter offsets.

    A repeated input row appears as often as it was given.  ``index`` is a stored result of
    ``index_lines`` over all lines of the files, of which ``lines`` may then be a part.
    """
    idx = index_lines(lines, delimiter, blocks) if index is None else index
    # The narrow index is the hashed build side, so the text is shuffled once and never
    # sorted here.  Repeated input rows stay repeated.
    joined = lines.join(idx.hint("shuffle_hash"), ["source_file", "line_uid"])
    return joined.select(
        "source_file",
        "line_uid",
        "line_no",
        "n_lines",
        "chunk_base",
        normalize_line_end(F.col("text"), F.col("line_no") == F.col("n_lines")).alias("text"),
    )


def chunk_pieces(
    lines: DataFrame,
    delimiter: str = DEFAULT_DELIMITER,
    limit: int | None = None,
    blocks: int | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Each line cut at the delimiter: ``source_file, line_uid, chunk_no, piece, piece_no``.

    A piece is the part of one line that belongs to one chunk; the LF joining a line to
    the one before starts its first piece.  ``limit`` keeps pieces of chunks numbered
    below it, before any shuffle.
    """
    nl = numbered_lines(lines, delimiter, blocks, index)
    lead = "\n" if delimiter.startswith("\n") else ""
    joined_text = F.concat(F.when(F.col("line_no") > 1, F.lit("\n")).otherwise(F.lit(lead)), F.col("text"))
    pieces = nl.select(
        "source_file",
        "line_uid",
        "chunk_base",
        F.posexplode(F.split(joined_text, re.escape(delimiter), -1)).alias("k", "piece"),
    ).select("source_file", "line_uid", (F.col("chunk_base") + F.col("k")).alias("chunk_no"), "piece", F.col("k").alias("piece_no"))
    if limit is not None:
        pieces = pieces.where(F.col("chunk_no") < F.lit(int(limit)))
    return pieces


def split_chunks(
    lines: DataFrame,
    delimiter: str = DEFAULT_DELIMITER,
    limit: int | None = None,
    blocks: int | None = None,
    first_text_line: bool = False,
    text_lines: bool = False,
    first_piece: bool = False,
    index: DataFrame | None = None,
) -> DataFrame:
    """Raw chunks of every file: ``source_file, chunk_no, chunk``, empty chunks included.

    Joining one file's chunks in ``chunk_no`` order with the delimiter gives its content.
    With ``first_text_line`` a ``first_line_uid`` column names the line holding the
    chunk's first non-whitespace character (null for a blank chunk), and with ``text_lines``
    a column of that name lists all lines that hold one.  ``first_piece`` adds which piece of its
    line that first character is in, from 0.
    """
    pieces = chunk_pieces(lines, delimiter, limit, blocks, index)
    # Each line gives one piece to a chunk, so (line_uid, piece) is unique per line and
    # array_distinct removes exactly the copies of repeated input rows.
    grouped = pieces.groupBy("source_file", "chunk_no").agg(
        F.array_distinct(F.array_sort(F.collect_list(F.struct("line_uid", "piece", *["piece_no"] * first_piece)))).alias("parts")
    )
    # A chunk of the file's first line starts with the artificial LF of a line-initial
    # delimiter; it is not part of the content.
    chunk = F.array_join(F.col("parts.piece"), "")
    if delimiter.startswith("\n"):
        chunk = F.when(F.col("chunk_no") == 0, F.regexp_replace(chunk, "\\A\n", "")).otherwise(chunk)
    cols = ["source_file", F.col("chunk_no").cast("long").alias("chunk_no"), chunk.alias("chunk")]
    with_text = F.filter(F.col("parts"), lambda p: has_text(p["piece"]))
    if first_text_line:
        cols.append(F.element_at(with_text, 1)["line_uid"].alias("first_line_uid"))
    if first_piece:
        cols.append(F.element_at(with_text, 1)["piece_no"].alias("first_piece"))
    if text_lines:
        cols.append(with_text["line_uid"].alias("text_lines"))
    return grouped.select(*cols)


def accepted_files(lines: DataFrame) -> DataFrame:
    """``source_file, year`` of each file whose name gives a release year.

    Two such files with the same year would give colliding turn refs, so the job fails
    when it meets one.  The table has one row per file; the check runs inside the plan,
    on the per-file aggregate, without a separate pass over the data.
    """
    # The year also depends on the count, or Spark would look for it in the path of every line.
    year = F.when(F.col("_rows") > 0, year_from_path("source_file"))
    files = (
        lines.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("source_file", year.alias("year"))
        .where(F.col("year").isNotNull())
    )
    counted = files.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("year")))
    clash = F.raise_error(F.concat(F.lit("two dump files give release year "), F.col("year")))
    return counted.where(F.when(F.col("_files") > 1, clash).otherwise(F.lit(True))).select("source_file", "year")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name gives a release year, with that ``year``."""
    # One row per accepted dump file.
    return lines.join(F.broadcast(accepted_files(lines)), "source_file")


def extract_turns(
    lines: DataFrame,
    prefix: str = "subs-es",
    family: str = "SUBS ES",
    delimiter: str = DEFAULT_DELIMITER,
    record_limit: int | None = None,
    file_name_column: str | None = "file_name",
    blocks: int | None = None,
    keep_first_line: bool = False,
    keep_text_lines: bool = False,
    keep_first_piece: bool = False,
    index: DataFrame | None = None,
) -> DataFrame:
    """Numbered speaker turns with provenance, from a lines table.

    Output: ``document_ref, content, metadata<family, year, source_file>, line_id`` and,
    unless ``file_name_column`` is None, the file name.  ``record_limit`` keeps chunks
    numbered below it in each file (blank chunks count toward the limit).
    ``keep_first_line`` adds ``first_line_uid``, the line of the turn's first character, and
    ``keep_text_lines`` adds ``text_lines``, all lines that hold some of its text.
    ``keep_first_piece`` adds ``first_piece``, the piece of the line that the turn begins in.
    """
    good = accepted_lines(lines).drop("year")
    chunks = split_chunks(good, delimiter, record_limit, blocks, keep_first_line, keep_text_lines, keep_first_piece, index)
    content = strip_ws(F.col("chunk"))
    extra = ["first_line_uid"] * keep_first_line + ["text_lines"] * keep_text_lines + ["first_piece"] * keep_first_piece
    # Trimming cannot change whether a chunk has a non-whitespace character, so blank
    # chunks are dropped before the trim is computed.
    turns = chunks.where(has_text(F.col("chunk"))).select(
        "source_file", year_from_path("source_file").alias("year"), "chunk_no", content.alias("content"), *extra
    )
    cols = [
        F.concat(F.lit(prefix), F.lit("-"), F.col("year"), F.lit("-line-"), F.col("chunk_no").cast("string")).alias(
            "document_ref"
        ),
        F.col("content"),
        F.struct(
            F.lit(family).alias("family"), F.col("year").alias("year"), F.col("source_file").alias("source_file")
        ).alias("metadata"),
        F.col("chunk_no").alias("line_id"),
    ]
    if file_name_column:
        cols.append(file_name("source_file").alias(file_name_column))
    return turns.select(*cols, *extra)
