"""Subtitle cleaning rules as Spark Column expressions.

Each rule maps a string column to a string column, replaces every match and never drops
a row; null stays null.  ``clean_text`` chains them in their fixed order as one nested
JVM expression.  Rules only delete characters or turn white space into spaces, so a text
never gains words or length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from soliloquy.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(c: Column, pattern: str, replacement: str = "") -> Column:
    return F.regexp_replace(c, F.lit(pattern), F.lit(replacement))


def _if_any(c: Column, marks: str, rule: Callable[[Column], Column]) -> Column:
    """Apply ``rule`` to texts that hold one of the ``marks`` it needs; most hold none, and a plain
    search costs far less than a regular expression."""

    def checked(text: Column) -> Column:
        return F.when(reduce(or_, [F.contains(text, F.lit(mark)) for mark in marks]), rule(text)).otherwise(text)

    # As a lambda's argument the text is computed once, however often it is named.
    return F.transform(F.array(c), checked)[0]


def unwrap_stage_direction(c: Column | str) -> Column:
    """'[Suena un timbre]' -> 'Suena un timbre'; a bracketed text spanning lines stays."""
    return _if_any(_col(c), "[", lambda t: _replace(t, P.STAGE_DIRECTION, "$1"))


def strip_brackets(c: Column | str) -> Column:
    """Delete every '[' and ']' that is not escaped by a preceding backslash."""
    return _if_any(_col(c), "[]", lambda t: _replace(t, P.BRACKETS))


def blank_timestamp(c: Column | str) -> Column:
    """Empty a text that is only a clock time such as '1:02:03,456' or '١٢:٣٠'."""
    return _if_any(_col(c), ":", lambda t: _replace(t, P.CLOCK_TIME))


def strip_leading_timestamp(c: Column | str) -> Column:
    """Delete a leading 'SS, mmm ' timecode fragment ('09, 450 Vale.' -> 'Vale.')."""
    return _if_any(_col(c), ",", lambda t: _replace(t, P.LEADING_TIMECODE))


def strip_trailing_timestamp(c: Column | str) -> Column:
    """Delete a trailing 'N HH:' fragment ('Hasta luego. 41 00:' -> 'Hasta luego.')."""
    return _if_any(_col(c), ":", lambda t: _replace(t, P.TRAILING_TIMECODE))


def strip_html_tags(c: Column | str) -> Column:
    """Delete every non-empty '<...>' tag, across lines, without inserting a space."""
    # The second branch matches a '<' with no '>' anywhere after it and keeps it with the
    # rest of the text, so a long run of '<' at the end is passed in one step instead of
    # being rescanned from every '<'.
    return _if_any(_col(c), "<", lambda t: _replace(t, P.HTML_TAG_OR_TAIL, "$1"))


def strip_html_entities(c: Column | str) -> Column:
    """Delete named ('&ntilde;') and decimal ('&#241;') entities; hexadecimal ones stay."""
    return _if_any(_col(c), "&", lambda t: _replace(t, P.HTML_ENTITY))


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse every whitespace run to one space and trim both ends."""
    # After the collapse the only whitespace left is U+0020, which F.trim removes.
    return F.trim(_replace(_col(c), P.WS_RUN, " "))


RULES: dict[str, Callable[[Column | str], Column]] = {
    "unwrap_stage_direction": unwrap_stage_direction,
    "strip_brackets": strip_brackets,
    "blank_timestamp": blank_timestamp,
    "strip_leading_timestamp": strip_leading_timestamp,
    "strip_trailing_timestamp": strip_trailing_timestamp,
    "strip_html_tags": strip_html_tags,
    "strip_html_entities": strip_html_entities,
    "normalize_whitespace": normalize_whitespace,
}
RULE_NAMES: tuple[str, ...] = tuple(RULES)


def _pick(rules: Sequence[str] | None) -> list[str]:
    if rules is None:
        return list(RULE_NAMES)
    unknown = [r for r in rules if r not in RULES]
    if unknown:
        raise ValueError(f"unknown cleaning rules: {unknown}")
    chosen = set(rules)
    return [r for r in RULE_NAMES if r in chosen]


def clean_text(c: Column | str, rules: Sequence[str] | None = None) -> Column:
    """Apply the cleaning rules in their fixed order; ``rules`` picks a subset."""
    out = _col(c)
    for name in _pick(rules):
        out = RULES[name](out)
    return out


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends, keeping inner line breaks."""
    return F.btrim(_col(c), F.lit(P.WS_CHARS))


def has_text(c: Column | str) -> Column:
    """True when the string holds at least one non-whitespace character."""
    return _col(c).rlike(P.NOT_WS)


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; null for null text."""
    return F.regexp_count(_col(c), F.lit(P.NOT_WS + "+")).cast("long")


def cleaned_word_count(c: Column | str) -> Column:
    """``word_count`` of a text whose whitespace is normalized: its spaces and one."""
    text = _col(c)
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(text == "", F.lit(0)).otherwise(spaces + 1).cast("long")
