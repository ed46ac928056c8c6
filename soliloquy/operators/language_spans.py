"""Where a text changes language: the best path through the languages of its words.

Each word is scored by the trigrams of every language.  A change costs as much as ``CHANGE`` says,
so single foreign words or names don't split a text; of all ways to divide it, the cheapest one is
found by dynamic programming in one pass over the words (Viterbi).
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.operators.language import Familiarity, trigram_buckets

#: What a change of language costs, in units of log probability.
CHANGE = 14.0
_WORD = re.compile(r"\S+")


def spans_of(text: str | None, model: Familiarity, change: float = CHANGE) -> list[tuple[int, int, str]]:
    """The stretches (first word, last word, language) of a text, from word 0 on."""
    words = _WORD.findall(text or "")
    if not words or not model.labels:
        return []
    best, paths = np.zeros(len(model.labels)), np.zeros((len(words), len(model.labels)), np.int32)
    own = np.arange(len(model.labels))
    for at, word in enumerate(words):
        ids = trigram_buckets(word)
        leader = int(best.argmax())
        stays = best >= best[leader] - change
        paths[at] = np.where(stays, own, leader)
        best = np.where(stays, best, best[leader] - change)
        if len(ids):
            best = best + model.log_p[:, ids].sum(axis=1)
    label, spans, last = int(best.argmax()), [], len(words) - 1
    for at in range(len(words) - 1, -1, -1):
        before = int(paths[at, label])
        if before != label or at == 0:
            spans.append((at, last, model.labels[label]))
            last, label = at - 1, before
    return spans[::-1]


def language_spans(texts: DataFrame, model: Familiarity, id_col: str, text_col: str, change: float = CHANGE) -> DataFrame:
    """One row for each stretch of a text in one language: ``id_col, span_no, first_word, last_word,
    language``.  Words are runs of anything but white space, numbered from 0.  A text without words
    has no row."""
    shipped = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<first_word:bigint,last_word:bigint,language:string>>")
    def find(values: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("first_word", "last_word", "language"), span)) for span in spans_of(t, shipped.value, change)] for t in values], dtype=object)

    found = texts.select(id_col, F.posexplode(find(F.col(text_col))).alias("span_no", "span"))
    return found.select(id_col, F.col("span_no").cast("int").alias("span_no"), "span.first_word", "span.last_word", "span.language")
