"""Abbreviations learned from a corpus: words whose full stop belongs to them.

Two likelihood ratios decide, both from counts of one pass over the texts and without a list:

* a word is an abbreviation only if it has a full stop far more often than words in general, and
  almost always;
* its full stop need not end a sentence only if the next word begins in lower case far more often
  than after full stops in general.

Words that merely end many sentences fail the first test (they also stand inside sentences) or
the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soliloquy.functions.patterns import WS

#: Both likelihood ratios must reach this value; by chance, one word in two million does.
LEAST_RATIO = 25.0
#: Abbreviations have their full stop at least this often ...
LEAST_STOPPED = 0.9
#: ... and are followed by a word in lower case at least this often, where a word follows.
LEAST_INSIDE = 0.2


def _log_likelihood(hits: Column, rows: Column, share: Column) -> Column:
    """Log-likelihood of so many hits among independent rows; 0 * log(0) counts as 0."""
    part = lambda n, p: F.when(n > 0, n * F.log(F.greatest(p, F.lit(1e-12)))).otherwise(0.0)
    return part(hits, share) + part(rows - hits, 1 - share)


def likelihood_ratio(hits: Column, rows: Column, share: Column) -> Column:
    """Twice the log of how much better the hits fit their own share than ``share``."""
    own = hits / F.greatest(rows, F.lit(1))
    return 2 * (_log_likelihood(hits, rows, own) - _log_likelihood(hits, rows, share))


def stop_counts(texts: DataFrame, text_col: str = "content") -> DataFrame:
    """For each token with a letter, in lower case and without one last full stop: ``word, with_stop,
    without_stop``, and of those with one, ``followed`` (by a word) and ``inside`` (in lower case)."""
    tokens = F.filter(F.split(F.col(text_col), f"{WS}+"), lambda t: F.length(t) > 0)
    after = F.concat(F.slice("tokens", 2, F.size("tokens")), F.array(F.lit("")))
    pairs = texts.select(tokens.alias("tokens")).where(F.size("tokens") > 0).select(F.explode(F.arrays_zip(F.col("tokens"), after.alias("after"))).alias("t"))
    token, following = F.col("t.tokens"), F.col("t.after")
    stopped = F.endswith(token, F.lit("."))
    word = F.lower(F.when(stopped, F.substring(token, F.lit(1), F.length(token) - 1)).otherwise(token))
    count = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).cast("long")
    return (
        pairs.select(word.alias("word"), stopped.alias("stopped"), following.alias("following")).where(F.col("word").rlike(r"\p{L}"))
        .groupBy("word").agg(
            count(F.col("stopped")).alias("with_stop"),
            count(~F.col("stopped")).alias("without_stop"),
            count(F.col("stopped") & F.col("following").rlike(r"^\p{L}")).alias("followed"),
            count(F.col("stopped") & F.col("following").rlike(r"^\p{Ll}")).alias("inside"),
        )
    )


def learn_abbreviations(counts: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``abbreviation, with_stop, without_stop`` from a stored table of ``stop_counts``."""
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("with_stop", "without_stop", "followed", "inside")]).first()
    rows = F.col("with_stop") + F.col("without_stop")
    often = likelihood_ratio(F.col("with_stop"), rows, F.lit(total["with_stop"] / max(total["with_stop"] + total["without_stop"], 1)))
    inside = likelihood_ratio(F.col("inside"), F.col("followed"), F.lit(total["inside"] / max(total["followed"], 1)))
    plain = F.col("word").rlike(r"^[\p{L}\p{M}]+(?:\.[\p{L}\p{M}]+)*$")
    kept = plain & (F.col("with_stop") >= LEAST_STOPPED * rows) & (often >= least_ratio) & (inside >= least_ratio) & (F.col("inside") >= LEAST_INSIDE * F.col("followed"))
    return counts.where(kept).select(F.col("word").alias("abbreviation"), "with_stop", "without_stop")
