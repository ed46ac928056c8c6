"""Substring deduplication: sentences, lines or paragraphs that repeat an earlier place of a corpus.

Each text is cut into units.  Units are normalised (case, white space) and hashed, digests are
grouped over the whole corpus, and only the earliest occurrence (by doc_id, then offset)
stays.  Removed units keep their offsets in the original text, so a cut can be traced.

Short units ("Thank you.") recur by chance in independent texts.  They are repeats only in
company: in an unbroken row of repeated units that has a long one, or many words in all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages

#: What ends a unit: the end of a sentence or line, of a line, or of a paragraph.
SENTENCE = r"(?<=[.!?…])[\x20\t]+|\n"
LINE, PARAGRAPH = r"\n", r"\n[\x20\t\r]*\n\s*"
#: A row of repeated units counts if one has so many words, or all have so many together.
UNIT_WORDS, ROW_WORDS = 8, 25

_COLUMNS = ["doc_id", "text_key", "unit", "words", "start", "length", "digest"]
_UNITS = "doc_id long, text_key long, unit int, words int, start long, length long, digest binary"


def _units(docs: DataFrame, ends: str) -> DataFrame:
    """Each unit with a word; ``unit`` numbers those of a text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, rows = re.compile(ends), []
        for batch in batches:
            for doc_id, key, text in zip(batch.doc_id, batch.text_key, batch.text):
                start = unit = 0
                while text and start < len(text):
                    found = end.search(text, start)
                    stop, after = found.span() if found else (len(text), len(text))
                    words = text[start:stop].lower().split()
                    if words:
                        rows.append((doc_id, key, unit, len(words), start, stop - start, xxhash.xxh3_128_digest(" ".join(words).encode())))
                        unit += 1
                    start = after
                    if len(rows) >= 20_000:  # a very long text doesn't grow the batch
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=_COLUMNS)

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("doc_id is not null")
    return keyed.mapInPandas(cut, _UNITS)


def repeated_units(docs: DataFrame, ends: str = SENTENCE, unit_words: int = UNIT_WORDS, row_words: int = ROW_WORDS) -> DataFrame:
    """The units of documents (doc_id, text) that repeat an earlier one.

    Returns doc_id, text_key (hash of the text), start and length (code points in the original
    text), and first_doc_id and first_start of the occurrence that stays.  A unit repeated inside
    one text counts too.  ``unit_words=1`` returns every repeated unit, however short and alone.
    Null and empty texts have no units, and rows without doc_id are left alone.  Rows that agree
    in doc_id and text are one document.
    """
    stages = Stages(docs.sparkSession, "repeated-units")
    units = stages.save(_units(docs, ends), "units")
    place = F.struct("doc_id", "text_key", "start")
    # Stored, so that the join shuffles both sides and a frequent unit's rows can be split.
    firsts = stages.save(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("digest", "first"), "firsts")
    text = ["doc_id", "text_key"]
    # One shuffle by text serves all that follows.
    repeated = (
        units.join(firsts, "digest").where(place != F.col("first"))
        .select(*text, "unit", "words", "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
        .repartition(*text).dropDuplicates([*text, "unit"])
    )
    # Repeated units that follow each other differ from their rank by the same number.
    row = Window.partitionBy(*text, "_row")
    rows = repeated.withColumn("_row", F.col("unit") - F.row_number().over(Window.partitionBy(*text).orderBy("unit")))
    long = (F.max("words").over(row) >= unit_words) | (F.sum("words").over(row) >= row_words)
    return rows.withColumn("_long", long).where("_long").select(*text, "start", "length", "first_doc_id", "first_start")


def without_repeats(docs: DataFrame, ends: str = SENTENCE, unit_words: int = UNIT_WORDS, row_words: int = ROW_WORDS) -> DataFrame:
    """``docs`` with repeated units cut out of ``text`` and a column ``removed``: their offsets
    in the original text, as array<struct<start, length>> (empty if nothing went).  A column of that
    name in ``docs`` is replaced."""

    def cut(text: pd.Series, removed: pd.Series) -> pd.Series:
        end = re.compile(ends)

        def kept(text: str, spans: list) -> str:
            parts, at = [], 0
            for start, length in sorted((s["start"], s["length"]) for s in spans):
                parts.append(text[at:start])
                found = end.match(text, start + length)  # a unit goes with what ends it
                at = found.end() if found else start + length
            return "".join([*parts, text[at:]])

        return pd.Series([t if s is None or t is None else kept(t, s) for t, s in zip(text, removed)], dtype=object)

    spans = repeated_units(docs, ends, unit_words, row_words).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length")).alias("removed"))
    stored = Stages(docs.sparkSession, "cut-units").save(spans.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("removed").alias("_removed")), "spans")
    joined = docs.join(stored, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.pandas_udf(cut, "string")("text", "_removed"))
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "removed"], F.coalesce("_removed", none).alias("removed"))
