"""Cleaning stage: clean turn text, count words, keep monologues, filter by language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import clean_text, cleaned_word_count, word_count

DEFAULT_MIN_WORDS = 100
DEFAULT_MIN_LANGUAGE_SCORE = 0.7


def clean_turns(turns: DataFrame, text_col: str = "content", rules: Sequence[str] | None = None) -> DataFrame:
    """Replace the text column by its cleaned form and add ``word_count``."""
    cleaned = turns.withColumn(text_col, clean_text(F.col(text_col), rules))
    normalized = rules is None or "normalize_whitespace" in rules
    return cleaned.withColumn("word_count", (cleaned_word_count if normalized else word_count)(F.col(text_col)))


def keep_word_range(
    df: DataFrame, min_words: int = DEFAULT_MIN_WORDS, max_words: int | None = None, score_col: str = "word_count"
) -> DataFrame:
    """Keep rows with ``min_words <= word_count`` (and ``<= max_words`` when given)."""
    cond = F.col(score_col) >= F.lit(int(min_words))
    if max_words is not None:
        cond = cond & (F.col(score_col) <= F.lit(int(max_words)))
    return df.where(cond)


def filter_monologues(
    turns: DataFrame,
    min_words: int = DEFAULT_MIN_WORDS,
    max_words: int | None = None,
    text_col: str = "content",
    rules: Sequence[str] | None = None,
) -> DataFrame:
    """Cleaned turns of at least ``min_words`` words, with the count kept as a column.

    The cleaned text is computed once per row: the projection is fenced off from the
    filter so the optimizer does not copy the cleaning expression into the predicate.
    Only turns long enough for so many words are cleaned, as cleaning adds none.
    """
    long_enough = turns.where(F.length(text_col) >= 2 * int(min_words) - 1)
    cleaned = clean_turns(long_enough, text_col, rules)
    fenced = cleaned.select(
        *[c for c in cleaned.columns if c not in (text_col, "word_count")],
        F.explode(F.array(F.struct(F.col(text_col).alias("t"), F.col("word_count").alias("w")))).alias("_c"),
    )
    out = fenced.select(
        *[c for c in cleaned.columns if c not in (text_col, "word_count")],
        F.col("_c.t").alias(text_col),
        F.col("_c.w").alias("word_count"),
    )
    return keep_word_range(out, min_words, max_words).select(*cleaned.columns)


def monologue_candidates(turns: DataFrame, min_words: int = DEFAULT_MIN_WORDS) -> DataFrame:
    """``document_ref, line_id, year, content, word_count`` of monologue turns."""
    kept = filter_monologues(turns, min_words)
    return kept.select(
        "document_ref", "line_id", F.col("metadata.year").alias("year"), "content", "word_count"
    )


def filter_language(
    df: DataFrame,
    threshold: float = DEFAULT_MIN_LANGUAGE_SCORE,
    languages: Sequence[str] | None = None,
    language_col: str = "language",
    score_col: str = "language_score",
) -> DataFrame:
    """Keep rows whose language score reaches ``threshold`` (inclusive).

    Scores are compared after rounding to 4 decimals, so 0.70 passes and 0.69 fails
    whatever the float representation.  Null scores never pass.  ``languages`` is an
    optional allow-list compared exactly.
    """
    cond = F.round(F.col(score_col), 4) >= F.lit(round(float(threshold), 4))
    if languages is not None:
        cond = cond & F.col(language_col).isin(list(languages))
    return df.where(cond)
