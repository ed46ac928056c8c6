"""Spanish sentence boundaries as one Java regular expression, split in the JVM.

A sentence ends after a run of terminators ('.', '?', '!', '…'), optionally followed by
closing quotes or brackets, when whitespace or the end of the text follows.  There is
no boundary after a listed abbreviation (as a whole word, any case), after a single
capital letter with a period, or inside 'p. ej.'.  Opening '¿' and '¡' never split, and
a period between digits ('3.5') is never followed by whitespace, so it cannot split.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soliloquy.functions.patterns import WS

# Abbreviations after which a period does not end a sentence.
ABBREVIATIONS = ("Sr", "Sra", "Srta", "Dr", "Dra", "Ud", "Uds", "Lic", "etc")

_CLOSERS = "\"'»”’)\\]}"
_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"


def _any_of(abbreviations: Sequence[str]) -> str:
    # Case is ignored beyond ASCII too, as in 'NÚM.'.
    return f"(?iu:{'|'.join(re.escape(a) for a in sorted(abbreviations, key=len, reverse=True))})"


def sentence_boundary(abbreviations: Sequence[str] = ABBREVIATIONS) -> str:
    """The white space between two sentences, as a regular expression."""
    return (
        f"(?<=[.?!…][{_CLOSERS}]{{0,4}})"
        f"(?<!{_NOT_WORD_BEFORE}{_any_of(abbreviations)}\\.[{_CLOSERS}]{{0,4}})"
        f"(?<!{_NOT_WORD_BEFORE}\\p{{Lu}}\\.[{_CLOSERS}]{{0,4}})"
        f"(?<!{_NOT_WORD_BEFORE}(?i:p\\.{WS}{{1,4}}ej)\\.)"
        f"(?!(?<={_NOT_WORD_BEFORE}(?i:p)\\.){WS}+(?i:ej)\\.)"
        f"{WS}+"
    )


# Lookbehinds are bounded, so ends with more closing marks are found by a match of their own and
# marked.  A text's own U+0000 is escaped, so that no text holds the mark.
_MARK, _ESCAPED = "\x00\x02", "\x00\x01"


def split_sentences(text: Column, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """Array of the sentences of a text, trimmed, empty ones removed.  No sentence ends after one of
    the ``abbreviations``, given without their last full stop; there must be at least one."""
    long_end = f"((?:[?!…]|(?<!{_NOT_WORD_BEFORE}{_any_of(abbreviations)})\\.)[{_CLOSERS}]{{5,}}+){WS}+"
    marked = F.regexp_replace(F.replace(text, F.lit("\x00"), F.lit(_ESCAPED)), long_end, f"$1{_MARK}")
    parts = F.split(marked, f"{sentence_boundary(abbreviations)}|{_MARK}", -1)
    whole = F.transform(parts, lambda s: F.trim(F.replace(s, F.lit(_ESCAPED), F.lit("\x00"))))
    return F.filter(whole, lambda s: F.length(s) > 0)


def segment_sentences(
    df: DataFrame, id_col: str = "document_ref", text_col: str = "content", abbreviations: Sequence[str] = ABBREVIATIONS
) -> DataFrame:
    """One row per sentence: ``id, sentence_no`` (from 0), ``sentence``."""
    return df.select(id_col, F.posexplode(split_sentences(F.col(text_col), abbreviations)).alias("sentence_no", "sentence")).select(
        id_col, F.col("sentence_no").cast("int").alias("sentence_no"), "sentence"
    )
