"""Best-fit packing of token sequences by minimum bin slack.

For each sequence in turn, a subset-sum over the available lengths (bits of one integer) finds
the fullest feasible combination, which is then taken out.  The method only needs to know how
many pieces of each length there are.  That histogram has at most one row per length, whatever the size of
the corpus, so the plan is made from it, and a combination is used as often as its lengths
last.  Spark then numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages, number_within, sized
from soliloquy.llm.tokens import word_tokenizer

CAPACITY = 2048
END_ID = 0


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents (doc_id, text), each closed by ``END_ID``, into pieces of at most ``capacity``
    tokens: doc_id, piece, start, length, ids_crc32.  A null text counts as empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        end, step = END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at : at + 256], []
                for doc_id, ids in zip(part.doc_id, words.encode(part.text)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        held = ids[start : start + step]
                        rows.append((doc_id, piece, start // 4, len(held) // 4, zlib.crc32(held)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        words.forget()

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(available: dict[int, int], seed: int, capacity: int) -> Counter:
    """The combination of available lengths that holds ``seed`` and leaves the least slack."""
    room = capacity - seed
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        for _ in range(min(available[length] - (length == seed), room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter({seed: 1})
    for length, before in reversed(steps):
        if not before >> total & 1:  # only reached with this piece
            chosen[length] += 1
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: rows (length, first, last, copies,
    sequence, offset).  Of the pieces of a length, numbers first to last go, ``copies`` to a
    sequence, into the sequences from ``sequence`` on, from ``offset`` on."""
    left, used, rows, sequence = {k: n for k, n in counts.items() if n}, Counter(), [], 0
    while left:
        chosen = fullest(left, max(left), capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * n - 1, n, sequence, offset))
            used[length] += times * n
            offset += length * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Only longer documents are cut, into full pieces and a rest.  Returns ``pieces`` with
    sequence_id and offset, gapless from 0 in each sequence.  Null and empty texts take one
    token.  Repeated rows are packed as often as they occur; ids may be null.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "packing")
    cut = stages.save_from_texts(pieces(docs, tokenizer, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `capacity` rows
    places = spark.createDataFrame(plan(counts, capacity), "of long, first long, last long, copies long, sequence long, begin long")
    numbered = number_within(cut, "length", ["doc_id", "piece", "ids_crc32"], "number")
    place = F.col("number") - F.col("first")
    return (
        numbered.join(sized(stages.save(places, "places")), (F.col("length") == F.col("of")) & F.col("number").between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(place / F.col("copies"))).alias("sequence_id"),
            (F.col("begin") + place % F.col("copies") * F.col("length")).alias("offset"),
        )
    )
