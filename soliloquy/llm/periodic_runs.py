"""Periodic runs of words: stretches of a text that repeat themselves at a fixed distance.

Two places that share many following words lie in one class of suffixes.  Classes are united by
falling length of the shared part (LCP), as Kruskal's method unites trees by rising weight, and
each keeps its positions in order.  Where two positions become neighbours and lie no further
apart than their shared part is long, the text repeats itself at that distance: they start a
run.  At that moment no closer repeat lies between them, so the distance is the smallest period.

Suffixes are only sorted in texts that can hold a run, i.e. in which a window of the shortest
shared part recurs; a batch of such texts is sorted at once.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and its period so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Words handled at once; a longer text is handled by itself.
_SLICE = 300_000


def _ranks(ids: np.ndarray) -> list[np.ndarray]:
    """For each k, the rank of the 2^k words from each place on; -1 behind the end."""
    _, first = np.unique(ids, return_inverse=True)
    levels, width = [np.append(first, -1)], 1
    while levels[-1].max() < len(ids) - 1:
        now = levels[-1]
        ahead = np.full(len(ids), -1)
        ahead[: max(len(ids) - width, 0)] = now[width:-1]
        _, wider = np.unique(now[:-1] * (len(ids) + 1) + ahead + 1, return_inverse=True)
        levels.append(np.append(wider, -1))
        width *= 2
    return levels


def _neighbours(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted list of suffixes, with the words they share if ``least`` or more,
    by falling number."""
    levels = _ranks(ids)
    order = np.argsort(levels[-1][:-1])
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
    for k in reversed(range(len(levels))):
        same = levels[k][left] == levels[k][right]
        for part in (left, right, shared):
            part[same] += 1 << k
    kept = np.flatnonzero(shared >= least)
    kept = kept[np.argsort(-shared[kept], kind="stable")]
    return order[kept], order[kept + 1], shared[kept]


def find_runs(ids: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of a sequence of numbers, in any order."""
    if len(ids) < least_words:
        return []
    runs, parent, places = [], {}, {}

    def root(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[above]
        return x

    for a, b, shared in zip(*(part.tolist() for part in _neighbours(ids, least_words - least_words // least_times))):
        a, b = root(a), root(b)
        few, many = places.pop(a, [a]), places.pop(b, [b])
        if len(few) > len(many):
            few, many = many, few
        at = [bisect(many, x) for x in few]
        new = [(many[i - 1], x) for k, (i, x) in enumerate(zip(at, few)) if i and (not k or few[k - 1] < many[i - 1])]
        new += [(x, many[i]) for k, (i, x) in enumerate(zip(at, few)) if i < len(many) and (k + 1 == len(few) or few[k + 1] > many[i])]
        for start, after in new:
            period = after - start
            # A run is taken at its first word only.
            if period <= shared and shared + period >= max(least_words, least_times * period) and (not start or ids[start - 1] != ids[after - 1]):
                runs.append((start, shared + period, period))
        for i, x in zip(reversed(at), reversed(few)):
            many.insert(i, x)
        parent[a] = b
        places[b] = many
    return runs


def _may_hold_runs(ids: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Whether each text repeats a window of so many words; ``text`` numbers each word's text."""
    found = np.zeros(text[-1] + 1, bool)
    if len(ids) >= window:
        value = np.zeros(len(ids) - window + 1, np.uint64)
        for k in range(window):
            value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(value)].astype(np.uint64)
        order = np.argsort(value)
        found[text[order[1:][value[order[1:]] == value[order[:-1]]]]] = True
    return found


def _runs_of_texts(texts: list[list[bytes]], least_words: int, least_times: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has some, by start and period."""
    held = [i for i, words in enumerate(texts) if len(words) >= least_words]
    if not held:
        return {}
    sizes = np.array([len(texts[i]) for i in held])
    hashes = np.fromiter(map(hash, chain.from_iterable(texts[i] for i in held)), np.int64, sizes.sum())
    text = np.repeat(np.arange(len(held)), sizes)
    suspect = _may_hold_runs(hashes + text, text, least_words - least_words // least_times)
    held, sizes = [i for i, chosen in zip(held, suspect) if chosen], sizes[suspect]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for i in held for w in texts[i]), np.int64, sizes.sum())
    ids += np.repeat(np.arange(len(held)), sizes) * len(numbers)  # texts share no word
    starts = np.concatenate([[0], np.cumsum(sizes)])
    runs: dict[int, list] = {}
    for start, length, period in sorted(find_runs(ids, least_words, least_times), key=lambda run: (run[0], run[2])):
        of = int(np.searchsorted(starts, start, "right")) - 1
        runs.setdefault(held[of], []).append((start - int(starts[of]), length, period))
    return runs


def _slices(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list, list[list[bytes]]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.doc_id, batch.text):
            words = text.encode().split() if text else []
            if texts and size + len(words) > _SLICE:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
        if texts:
            yield ids, texts


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The periodic runs of each document (doc_id, text), and its text without their repeats.

    Words are divided by ASCII white space.  A run has a smallest period p, at least ``least_words``
    words and ``least_times`` * p, and can't be extended either way.  Returns, for each row, doc_id,
    n_words, runs (array<struct<start, length, period>> in words from 0, by start and period) and
    collapsed: the words that no run holds after its first p ones, joined by one space.  Null,
    empty and blank texts have no words, no runs and an empty ``collapsed``.  Repeated rows give
    repeated results; doc_id may be null.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _slices(batches):
            found, rows = _runs_of_texts(texts, least_words, least_times), []
            for i, (doc_id, words) in enumerate(zip(ids, texts)):
                runs = found.get(i, [])
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    kept_words = [words[k] for k in np.flatnonzero(kept)]
                rows.append((doc_id, len(words), *([run[k] for run in runs] for k in range(3)), b" ".join(kept_words if runs else words).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "start", "length", "period", "collapsed"])

    found = docs.select("doc_id", "text").mapInPandas(search, "doc_id long, n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_digests(found: DataFrame) -> DataFrame:
    """Each row of ``periodic_runs`` as numbers and hashes: its most repeated run (by length over
    period, then the first), all its runs and its collapsed text."""
    times = lambda run: run["length"] / run["period"]
    most = F.array_min(F.transform("runs", lambda run: F.struct((-times(run)).alias("times"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines: Column = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("most.start").alias("start"),
        F.col("most.length").alias("length"),
        F.col("most.period").alias("period"),
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
