"""Dump lines that were stored in Latin-1, or encoded as UTF-8 twice, as the text they were.

One line alone can't tell: ``niÃ±o`` may be ``niño`` encoded twice, or may stand so in the subtitle.
But a subtitle document comes from one file, so its lines share one encoding, and most lines with
letters outside ASCII speak for one only:

* a line that isn't valid UTF-8 speaks for Latin-1
* a line that is valid UTF-8 again when its characters are taken as bytes speaks for two encodings
* any other line speaks for plain UTF-8
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATIN, _TWICE = "latin-1", "twice"
_DOCUMENT = ["source_file", "subtitle_id"]


def _from_latin(stored: Column) -> Column:
    return F.decode(stored.cast("binary"), "ISO-8859-1")


def _readings(lines: DataFrame) -> DataFrame:
    """``lines`` with the other ways to read each one, null where there is none:

    ``_latin``, a line whose bytes can be Latin-1 only, or could be; ``_once``, one encoding less;
    ``_speaks``, what the line says about its document.
    """
    stored = F.col("text")
    valid = F.is_valid_utf8(stored)
    # Latin-1 has no character above U+00FF, so a line with one was never stored in it.
    narrow = F.when(valid, ~stored.rlike(r"[^\x{00}-\x{FF}]"))
    ascii_only = F.when(valid, ~stored.rlike(r"[^\x{00}-\x{7F}]"))
    inner = F.when(narrow & ~ascii_only, F.encode(stored, "ISO-8859-1").cast("string"))
    read = lines.withColumns({"_valid": valid, "_ascii": ascii_only, "_latin": F.when(~valid | narrow, _from_latin(stored)), "_inner": inner})
    once = F.when(F.is_valid_utf8("_inner"), F.col("_inner"))
    speaks = F.when(~F.col("_valid"), _LATIN).when(once.isNotNull(), _TWICE).when(~F.col("_ascii"), "plain")
    return read.withColumns({"_once": once, "_speaks": speaks}).drop("_inner", "_ascii")


def restored_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``text`` restored and a column ``repaired``: whether it is not what the bytes say.

    Needs ``source_file``, ``subtitle_id`` and ``text``, whose bytes are as stored; other columns stay.
    A document is read as most of its telling lines are; a tie leaves it as it is.  Bytes that are
    not valid UTF-8 are read as Latin-1 in any document, and null stays null.
    """
    read = _readings(lines)
    says = lambda what: F.count(F.when(F.col("_speaks") == what, 1))
    all_lines = F.count("_speaks")
    encoding = F.when(2 * says(_LATIN) > all_lines, _LATIN).when(2 * says(_TWICE) > all_lines, _TWICE)
    # One row for each document that isn't in plain UTF-8.
    documents = read.groupBy(*_DOCUMENT).agg(encoding.alias("_encoding")).where("_encoding is not null")
    known = read.join(documents, _DOCUMENT, "left")
    other = F.when(~F.col("_valid") | (F.col("_encoding") == _LATIN), F.col("_latin")).when(F.col("_encoding") == _TWICE, F.col("_once"))
    text = F.coalesce(other, "text")
    repaired = F.coalesce(~F.col("_valid") | (text != F.col("text")), F.lit(False))
    return known.select(*[text.alias(c) if c == "text" else F.col(c) for c in lines.columns], repaired.alias("repaired"))
