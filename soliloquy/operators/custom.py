"""Caller-supplied logic: text modifiers, scorers and record extractors.

Each takes a plain function instead of a subclass.  A function that builds a Column
stays in the JVM; a ``pandas_udf`` works too and runs Arrow-batched.  Only where
Python logic is unavoidable does it leave the JVM, and then a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnFn = Callable[[Column], Column]


def modify(
    df: DataFrame,
    fn: ColumnFn,
    input_cols: str | Sequence[str],
    output_cols: str | Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``fn`` to each input column, writing to the paired output column.

    With no output columns the inputs are overwritten.
    """
    ins = [input_cols] if isinstance(input_cols, str) else list(input_cols)
    outs = ins if output_cols is None else ([output_cols] if isinstance(output_cols, str) else list(output_cols))
    if len(ins) != len(outs):
        raise ValueError("input and output column lists differ in length")
    for src, dst in zip(ins, outs):
        df = df.withColumn(dst, fn(F.col(src)))
    return df


def score_filter(
    df: DataFrame,
    scorer: ColumnFn,
    text_col: str,
    score_col: str,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``score_col = scorer(text_col)`` and keep rows where ``keep(score)`` holds."""
    scored = df.withColumn(score_col, scorer(F.col(text_col)))
    return scored if keep is None else scored.where(keep(F.col(score_col)))


def extract_records(
    df: DataFrame,
    text_col: str,
    splitter: ColumnFn,
    extractor: Callable[[DataFrame], DataFrame],
    position_col: str = "record_no",
    record_col: str = "record",
) -> DataFrame:
    """A one-to-many splitter followed by a map-or-drop step.

    ``splitter`` maps the text column to an array; each element becomes a row with its
    0-based position.  ``extractor`` maps those rows to records and drops the ones it
    rejects (for example with ``where``).
    """
    keep = [c for c in df.columns if c != text_col]
    split = df.select(*keep, F.posexplode(splitter(F.col(text_col))).alias(position_col, record_col))
    return extractor(split.withColumn(position_col, F.col(position_col).cast("long")))


@F.pandas_udf(T.StringType())
def unicode_nfc(texts: pd.Series) -> pd.Series:
    """Compose decomposed accents (Unicode NFC), so 'e' + U+0301 reads as 'é'."""
    return texts.str.normalize("NFC")


def letter_share(text: Column) -> Column:
    """Share of a text's non-whitespace characters that are letters; null when none."""
    from soliloquy.functions.patterns import NOT_WS

    visible = F.regexp_count(text, F.lit(NOT_WS))
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return F.when(visible > 0, letters / visible)
