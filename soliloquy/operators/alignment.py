"""Longest alignments of documents: the most lines that two documents share in the same order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIGNMENT = "matched_lines long, first_line_a long, last_line_a long, first_line_b long, last_line_b long"


class _Alignment:
    """The longest alignment of one pair, from its matches in order of line a, then falling line b.

    For each length it keeps the alignment that ends earliest in document b, by its first and last
    match only, so the memory grows with the alignment and not with the number of matches.
    """

    def __init__(self) -> None:
        self.last_b: list[int] = []
        self.ends: list[tuple[int, int, int]] = []

    def add(self, a: int, b: int) -> None:
        at = bisect_left(self.last_b, b)
        first_a, first_b = self.ends[at - 1][:2] if at else (a, b)
        if at == len(self.last_b):
            self.last_b.append(b)
            self.ends.append((first_a, first_b, a))
        else:
            self.last_b[at], self.ends[at] = b, (first_a, first_b, a)

    def row(self) -> tuple[int, int, int, int, int]:
        first_a, first_b, last_a = self.ends[-1]
        return len(self.last_b), first_a, last_a, first_b, self.last_b[-1]


def longest_alignments(matches: DataFrame, pair: list[str], least: int = 1) -> DataFrame:
    """One row per pair of documents with an alignment of ``least`` matches or more.

    ``matches`` has the columns ``pair``, never null, and ``line_a, line_b``: two lines with equal
    text.  An alignment moves forward in both documents, so no line is in it twice.  A task reads
    its sorted matches as a stream and holds one pair's alignment at a time.
    """
    schema = ", ".join(f"{c} {matches.schema[c].dataType.simpleString()}" for c in pair) + ", " + ALIGNMENT
    names = [*pair, *(column.split()[0] for column in ALIGNMENT.split(", "))]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, found = None, _Alignment()
        for batch in batches:
            done = []
            for *key, a, b in zip(*(batch[c].tolist() for c in [*pair, "line_a", "line_b"])):
                if key != current:
                    if current is not None and len(found.last_b) >= least:
                        done.append((*current, *found.row()))
                    current, found = key, _Alignment()
                found.add(a, b)
            if done:
                yield pd.DataFrame(done, columns=names)
        if current is not None and len(found.last_b) >= least:
            yield pd.DataFrame([(*current, *found.row())], columns=names)

    ordered = matches.select(*pair, "line_a", "line_b").repartition(*pair).sortWithinPartitions(*pair, "line_a", F.desc("line_b"))
    return ordered.mapInPandas(align, schema)
