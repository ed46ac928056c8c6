"""Benchmark decontamination: find short test items inside long documents.

Similarity of whole texts says little about a short item in a long document, so the search
is by containment.  Each item is represented by its minimum shingles: for each of several
hash functions, the shingle with the smallest hash.  If a document holds a share c of the
item's shingles, it holds each of these minima with probability c, however long it is.  Items are
partitioned by size, and each size class takes as many hash functions, and asks for as many
hits, as keep the chance of a miss low.  Candidates are then verified on all their shingles.

Everything is DataFrame functions.  Only shingles that match an item leave the scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages, let, sized

WIDTH = 5
CONTAINMENT = 0.8
#: (smallest number of shingles, hash functions): larger items are probed by more minima,
#: so that documents that share only a common phrase with them fall below the needed hits.
SIZE_CLASSES = ((1, 12), (32, 24), (256, 48))
MISS = 1e-6


def _needed_hits(functions: int, containment: float) -> int:
    """The most hits that a document at the wanted containment still reaches, but for MISS."""
    below = 0.0
    for hits in range(functions + 1):
        below += math.comb(functions, hits) * containment**hits * (1 - containment) ** (functions - hits)
        if below > MISS:
            return max(hits, 1)
    return functions


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; case, punctuation and layout don't count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, width: int = WIDTH) -> Column:
    """All ``width``-word shingles in order; a shorter text is one shingle of all its words.
    Null for a null text, empty for a text without words."""
    return let(
        words(text),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1))), lambda i: F.array_join(F.slice(w, i, width), " "))
        ),
    )


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """The hashes of ``shingles``, without building the strings."""
    gap = F.lit(" ")

    def hashed(w: Column, i: Column) -> Column:
        return F.xxhash64(*[part for k in range(width) for part in (F.get(w, i + k), gap)])

    return let(
        words(text),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))), lambda i: hashed(w, i))
        ),
    )


def _minima(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, shingle, weight, needed): the minimum shingles of each item, with the number
    of hash functions that chose them and the hits its size class needs."""
    parts = []
    for at, (least, functions) in enumerate(SIZE_CLASSES):
        size = F.size("hashes")
        of_class = size >= least
        if at + 1 < len(SIZE_CLASSES):
            of_class = of_class & (size < SIZE_CLASSES[at + 1][0])
        chosen = F.array(*[
            F.array_min(F.transform("hashes", lambda h, k=k: F.struct(F.xxhash64(h, F.lit(k)).alias("rank"), h.alias("shingle"))))["shingle"]
            for k in range(functions)
        ])
        parts.append(items.where(of_class).select("item_id", F.explode(chosen).alias("shingle"), F.lit(_needed_hits(functions, containment)).alias("needed")))
    minima = parts[0]
    for part in parts[1:]:
        minima = minima.union(part)
    return minima.groupBy("item_id", "shingle", "needed").agg(F.count(F.lit(1)).alias("weight"))


def contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, containment: float = CONTAINMENT, short_items: bool = True) -> DataFrame:
    """Pairs (doc_id, item_id, n_shingles, found, containment) of documents (doc_id, text) that
    hold at least ``containment`` of the shingles of an item (item_id, text).

    An item shorter than ``width`` words is one shingle of its own length and matches every document
    with these words in a row; without ``short_items``, only a document of just these words.  Null
    or empty texts match nothing, and rows without an id are left out.  Rows with the same id count
    as one text that holds the shingles of all of them; the longest one sets the shingle length.
    """
    if not short_items:
        return _search(docs, items, width, containment)
    longest = items.groupBy("item_id").agg(F.max(F.size(words(F.col("text")))).alias("n"))
    by_width = Stages(docs.sparkSession, "item-widths").save(longest.select("item_id", F.least("n", F.lit(width)).alias("n")).where("n > 0"), "widths")
    # At most ``width`` numbers; documents are searched once for each length that occurs.
    widths = sorted((r["n"] for r in by_width.select("n").distinct().collect()), reverse=True) or [width]
    parts = [_search(docs, items.join(by_width.where(F.col("n") == n).select("item_id"), "item_id", "left_semi"), n, containment) for n in widths]
    return reduce(DataFrame.union, parts)


def _search(docs: DataFrame, items: DataFrame, width: int, containment: float) -> DataFrame:
    """``contaminated`` with shingles of one length."""
    stages = Stages(docs.sparkSession, "decontamination")
    held = items.where("item_id is not null").select("item_id", F.explode(shingles(F.col("text"), width)).alias("words"))
    by_item = stages.save(held.distinct(), "item-shingles")
    hashed = items.where("item_id is not null").select("item_id", F.explode(shingle_hashes(F.col("text"), width)).alias("h"))
    minima = stages.save(_minima(hashed.groupBy("item_id").agg(F.collect_set("h").alias("hashes")), containment), "minima")

    known = docs.where("doc_id is not null")
    probes = known.select("doc_id", F.explode(F.array_distinct(shingle_hashes(F.col("text"), width))).alias("shingle"))
    hits = probes.join(sized(minima), "shingle").groupBy("doc_id", "item_id", "needed", "shingle").agg(F.max("weight").alias("weight"))
    candidates = stages.save(hits.groupBy("doc_id", "item_id", "needed").agg(F.sum("weight").alias("hits")).where("hits >= needed").select("doc_id", "item_id"), "candidates")

    suspects = stages.save(candidates.select("doc_id").distinct(), "suspects")
    texts = known.join(sized(suspects), "doc_id", "left_semi")
    exact = (
        texts.select("doc_id", F.explode(F.array_distinct(shingles(F.col("text"), width))).alias("words"))
        .join(sized(by_item), "words")
        .select("doc_id", "item_id", "words").distinct()
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("found"))
        .join(candidates, ["doc_id", "item_id"])
    )
    sizes = by_item.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"))
    share = F.col("found") / F.col("n_shingles")
    return exact.join(sizes, "item_id").select("doc_id", "item_id", "n_shingles", "found", share.alias("containment")).where(F.col("containment") >= containment)


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold an item; rows without doc_id stay."""
    found = Stages(docs.sparkSession, "contaminated").save(contaminated(docs, items, **options).select("doc_id").distinct(), "ids")
    return docs.join(sized(found), "doc_id", "left_anti")
