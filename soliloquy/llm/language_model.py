"""Stupid-backoff language model scores, computed relationally.

Each document is scored against the word pairs of all others: its own occurrences are taken off
the counts, else each text would vouch for itself.  A pair that no other document has backs off
to the frequency of its word.

Pairs are dealt into buckets by hash, once.  A bucket holds every occurrence of its pairs, so it
counts them and scores them in place, and only sums by document leave it.  On the way, the
occurrences of many documents travel as one packed row for each bucket.

Every word counts as itself.  Counts of the most frequent words travel with the tasks.  A pair with
a rarer word is dealt by that word, whose count its bucket then knows too; with two such words
it goes to the buckets of both, and each adds its own part of the score.  Pairs that are frequent
enough to fill a bucket are counted first and looked up in place.  Where a count comes from doesn't
change a score, but for rounding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages

#: So many of the most frequent words are looked up in place.
VOCABULARY = 100_000
BACKOFF = 0.4
#: Pairs with more than 1/COMMON of all occurrences, and more than COMMON_TIMES, are looked up in
#: place; there are fewer than COMMON.
COMMON, COMMON_TIMES = 400_000, 20_000
#: Id of a text's start.  Frequent words have the ids after it, all others negative hashes.
START = 0
#: Words whose pairs are packed together, and words for each bucket.
SLICE, BUCKET = 250_000, 1_000_000
#: Logarithms are packed as short integers in these steps.
STEPS = 512

_FREQUENT, _BY_BEFORE, _BY_WORD = range(3)
#: An occurrence: what deals it, the pair's other word if one is rare, the text's place in its slice,
#: how often, what is to be taken off, and which of the three kinds above it is.
_POSTING = np.dtype([("key", "<i8"), ("other", "<i8"), ("doc", "<u2"), ("n", "<u4"), ("lift", "<i2"), ("kind", "u1")])
_GAIN = np.dtype([("doc", "<u2"), ("gain", "<f4")])
_TEXT = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_words", "<i8"), ("score", "<f8")])
_TEXTS = 2**16  # in a slice at most


def _words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: Counter = Counter()
            for text in batch.text:
                held.update(_words(text))
            if held:
                yield pd.DataFrame({"word": list(held.keys()), "n": list(held.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Ids(dict):
    def __missing__(self, word: str) -> int:
        return ~(xxhash.xxh64_intdigest(word.encode(), 42) >> 1)


class _Vocabulary:
    """Ids and counts of the frequent words, in descending order of their counts."""

    def __init__(self, words: list[str], counts: list[int], total: int):
        self._ids = _Ids((word, i + 1) for i, word in enumerate(words))
        self.size = len(words) + 1
        self.counts = np.array([0, *counts], float)
        self.logs = np.log(np.maximum(self.counts, 1))
        self.total = total

    def ids_up_to(self, last: int) -> Callable[[list[str]], Iterable[int]]:
        """Ids of the ``last`` most frequent words, and -1 for all others."""
        few = {word: i for word, i in self._ids.items() if i <= last}
        return lambda words: map(few.get, words, repeat(-1))

    def ids(self, words: list[str]) -> Iterable[int]:
        return map(self._ids.__getitem__, words)

    def slices(self, batches: Iterator[pd.DataFrame], ids_of: Callable[[list[str]], Iterable[int]] | None = None) -> Iterator[_Slice]:
        names, ids, size, ids_of = [], [], 0, ids_of or self.ids
        for batch in batches:
            for doc_id, unnamed, text in zip(batch.doc_id, batch.unnamed, batch.text):
                words = _words(text)
                names.append((doc_id, unnamed))
                ids.append(np.fromiter(ids_of(words), np.int64, len(words)))
                size += len(words)
                if size >= SLICE or len(ids) == _TEXTS:
                    yield _Slice(names, ids)
                    names, ids, size = [], [], 0
        if ids:
            yield _Slice(names, ids)


class _Slice:
    """The words of some texts: of each, its text's place, its id and the id before it."""

    def __init__(self, names: list[tuple[int, bool]], ids: list[np.ndarray]):
        self.names = names
        self.lengths = np.array([len(x) for x in ids])
        self.doc = np.repeat(np.arange(len(ids)), self.lengths)
        self.ids = np.concatenate(ids)
        self.starts = (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]
        self.before = self.behind(self.ids, START)

    def behind(self, values: np.ndarray, start: float) -> np.ndarray:
        """For each word, the value of the word before it."""
        moved = np.roll(values, 1)
        moved[self.starts] = start
        return moved


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("unnamed"), "text")


def _frequent_pairs(batches: Iterator[pd.DataFrame], known: _Vocabulary, often: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each slice, its pairs of the ``often`` most frequent words, and how many words it has."""
    for part in known.slices(batches, known.ids_up_to(often)):
        both = (part.before >= 0) & (part.ids >= 0)
        yield part.before[both] * known.size + part.ids[both], len(part.ids)


def _possible_pairs(docs: DataFrame, known: _Vocabulary, times: float, often: int) -> DataFrame:
    """The pairs that can have more than ``times`` occurrences: such a pair has more than its share
    of them in at least one slice.  All others never leave their task."""

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.array([], np.int64)
        for pairs, words in _frequent_pairs(batches, known, often):
            pairs, n = np.unique(pairs, return_counts=True)
            found = np.union1d(found, pairs[n * known.total > times * words])
        yield pd.DataFrame({"pair": found})

    return _named(docs).mapInPandas(reach, "pair long").distinct()


def _common_pairs(docs: DataFrame, known: _Vocabulary, times: float) -> pd.DataFrame:
    """(pair, n) of the pairs with more than ``times`` occurrences, sorted; both words have as many."""
    often = int((known.counts > times).sum())
    wanted = _possible_pairs(docs, known, times, often).orderBy("pair").toPandas()["pair"].to_numpy(np.int64) if often else []
    if not len(wanted):
        return pd.DataFrame({"pair": [], "n": []})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(wanted), np.int64)
        for pairs, _ in _frequent_pairs(batches, known, often):
            place = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
            n += np.bincount(place[wanted[place] == pairs], minlength=len(wanted))
        yield pd.DataFrame({"pair": wanted[n > 0], "n": n[n > 0]})

    counts = _named(docs).mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") > times).orderBy("pair").toPandas()


def _expected_lift(pairs: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The part of a pair's lift that comes from the counts of its two frequent words, in whole steps."""
    return np.rint((logs[pairs // len(logs)] + logs[pairs % len(logs)]) * STEPS) / STEPS


def _postings(part: _Slice, known: _Vocabulary, common: tuple[np.ndarray, np.ndarray], texts: int, backoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's score as far as it is known here, and the postings that complete it."""
    doc, ids, before = part.doc, part.ids, part.before
    frequent = ids >= 0
    _, group, own = np.unique(doc[frequent] * known.size + ids[frequent], return_inverse=True, return_counts=True)
    others = np.ones(len(ids))  # the bucket of a rare word adds the logarithm of its count
    others[frequent] = np.maximum(known.counts[ids[frequent]] - own[group], 1)
    alone = np.log(backoff * others / np.maximum(known.total - part.lengths, 1)[doc])
    context = np.log(part.behind(others, max(texts - 1, 1)))

    both = np.flatnonzero(frequent & (before >= 0))
    pairs = before[both] * known.size + ids[both]
    _, first, n = np.unique(doc[both] * known.size**2 + pairs, return_index=True, return_counts=True)
    at, pairs, (common_pairs, common_counts) = both[first], pairs[first], common
    place = np.minimum(np.searchsorted(common_pairs, pairs), len(common_pairs) - 1)
    here = common_pairs[place] == pairs
    seen = np.where(here, common_counts[place] - n, 0)
    scores = n * np.where(seen > 0, np.log(np.maximum(seen, 1)) - context[at], alone[at])
    rare = np.flatnonzero(~frequent | (before < 0))
    known_here = np.bincount(np.append(doc[at], doc[rare]), np.append(scores, alone[rare]), len(part.lengths))

    def rows(key: np.ndarray, other: np.ndarray | int, at: np.ndarray, n: np.ndarray | int, lift: np.ndarray, kind: int) -> np.ndarray:
        made = np.empty(len(at), _POSTING)
        made["key"], made["other"], made["doc"], made["n"], made["kind"] = key, other, doc[at], n, kind
        made["lift"] = np.rint(lift * STEPS)
        return made

    # What a pair's bucket can work out from its words is left out, and what stays packs well.
    left = np.rint((alone + context)[at] * STEPS) / STEPS - _expected_lift(pairs, known.logs)
    open_, by_before, by_word = at[~here], np.flatnonzero(before < 0), np.flatnonzero(~frequent)
    return known_here, np.concatenate([
        rows(pairs[~here], 0, open_, n[~here], left[~here], _FREQUENT),
        rows(before[by_before], ids[by_before], by_before, 1, alone[by_before], _BY_BEFORE),
        rows(ids[by_word], before[by_word], by_word, 1, (alone + context)[by_word], _BY_WORD),
    ])


def _dealt(postings: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Postings by bucket.  Sorted keys are stored as differences and bytes of one rank side by side,
    so that most of them are zeros, which compression removes."""
    compress = zstandard.ZstdCompressor(1).compress
    bucket = (postings["key"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(postings["key"])
    bucket = bucket[order].astype(np.min_scalar_type(buckets))  # small numbers are sorted in linear time
    dealt = np.argsort(bucket, kind="stable")
    postings, bucket = postings[order[dealt]], bucket[dealt]
    starts = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
    keys = postings["key"].copy()
    postings["key"][1:] = np.diff(keys)
    postings["key"][starts] = keys[starts]
    for start, end in zip(starts, [*starts[1:], len(bucket)]):
        yield int(bucket[start]), compress(postings[start:end].view(np.uint8).reshape(-1, _POSTING.itemsize).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(_POSTING.itemsize, -1).T.copy().view(_POSTING)[:, 0]
    rows["key"] = np.cumsum(rows["key"])
    return rows


def _groups(*columns: np.ndarray) -> np.ndarray:
    """For each row, the number of its group of equal rows."""
    found = np.unique(columns[0], return_inverse=True)[1]
    for column in columns[1:]:
        found = np.unique(found * len(column) + np.unique(column, return_inverse=True)[1], return_inverse=True)[1]
    return found


def _bucket_gains(rows: np.ndarray, doc: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """What each posting adds to its text's score, from all postings of a bucket."""
    gain, lift = np.zeros(len(rows)), rows["lift"] / STEPS
    frequent = rows["kind"] == _FREQUENT
    lift[frequent] += _expected_lift(rows["key"][frequent], logs)
    n, pair = rows["n"][frequent].astype(float), _groups(rows["key"][frequent])
    others = np.bincount(pair, n)[pair] - n if len(pair) else n
    gain[frequent] = np.where(others > 0, n * (np.log(np.maximum(others, 1)) - lift[frequent]), 0)

    rare = np.flatnonzero(~frequent)
    if len(rare):
        held, doc, lift = rows[rare], doc[rare], lift[rare]
        size = lambda group, weights=None: np.bincount(group, weights)[group]
        by_word, key, pair = held["kind"] == _BY_WORD, _groups(held["key"]), _groups(held["key"], held["other"], held["kind"])
        others = size(pair) - size(_groups(pair, doc))
        # Each occurrence of a rare word has one posting of this kind, so these count the word.
        word = np.log(np.maximum(size(key, by_word) - size(_groups(key, doc), by_word), 1))
        seen = np.log(np.maximum(others, 1)) - lift
        of_word = np.where(others == 0, word, np.where(held["other"] >= 0, seen, 0))
        gain[rare] = np.where(by_word, of_word, np.where(others > 0, seen - word, 0))
    return gain


def _score_bucket(bucket: pd.DataFrame, logs: np.ndarray) -> pd.DataFrame:
    parts = [_unpacked(packed) for packed in bucket.packed]
    doc = np.concatenate([part["doc"] + np.int64(i * _TEXTS) for i, part in enumerate(parts)])
    docs, place = np.unique(doc, return_inverse=True)
    sums = np.bincount(place, _bucket_gains(np.concatenate(parts), doc, logs))
    gains = np.empty(len(docs), _GAIN)
    gains["doc"], gains["gain"] = docs % _TEXTS, sums
    ends = np.searchsorted(docs, np.arange(1, len(parts)) * _TEXTS)
    return pd.DataFrame({"slice": bucket.slice, "packed": [part[part["gain"] != 0].tobytes() for part in np.split(gains, ends)]})


def _sum_slice(rows: pd.DataFrame) -> pd.DataFrame:
    texts = np.frombuffer(rows.texts.dropna().iloc[0], _TEXT)
    gains = np.frombuffer(b"".join(rows.packed.dropna()), _GAIN)
    score = texts["score"] + np.bincount(gains["doc"], gains["gain"], len(texts))
    names = pd.arrays.IntegerArray(texts["doc_id"].copy(), texts["unnamed"].copy())
    return pd.DataFrame({"doc_id": names, "n_words": texts["n_words"], "log_score": score})


def backoff_scores(docs: DataFrame, vocabulary: int = VOCABULARY, backoff: float = BACKOFF, common_times: int = COMMON_TIMES) -> DataFrame:
    """Score every document (doc_id, text): n_words, log_score (natural log over all its words)
    and per_word, the mean.  Texts that read like others score higher.

    Null and empty texts have no words, log_score 0 and a null per_word.  Rows with the same
    doc_id are summed into one, as are rows without one.
    """
    stages = Stages(docs.sparkSession, "language-model")
    words = stages.save(word_counts(docs), "words")
    texts = docs.count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = words.orderBy(F.desc("n"), "word").limit(vocabulary).collect()
    known = _Vocabulary([r["word"] for r in top], [r["n"] for r in top], total)
    found = _common_pairs(docs, known, max(total / COMMON, common_times))
    common = np.append(found["pair"], -1).astype(np.int64), np.append(found["n"], 0).astype(float)
    common = tuple(np.roll(column, 1) for column in common)  # no pair is -1, so a look-up always has a row
    buckets = total // BUCKET + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(known.slices(batches), first):
            score, postings = _postings(part, known, common, texts, backoff)
            held = np.empty(len(score), _TEXT)
            held["doc_id"], held["unnamed"] = zip(*part.names)
            held["n_words"], held["score"] = part.lengths, score
            yield pd.DataFrame({"slice": [number], "bucket": [-1], "texts": [held.tobytes()], "packed": [None]})
            if len(postings):
                bucket, packed = zip(*_dealt(postings, buckets))
                yield pd.DataFrame({"slice": number, "bucket": bucket, "texts": None, "packed": packed})

    # Stored, as a slice that is made again may hold other texts.
    slices = stages.save(_named(docs).mapInPandas(pack, "slice long, bucket long, texts binary, packed binary"), "slices")
    logs = known.logs
    packed = slices.where("bucket >= 0").select("bucket", "slice", "packed")
    gains = packed.groupBy("bucket").applyInPandas(lambda bucket: _score_bucket(bucket, logs), "slice long, packed binary")
    parts = slices.where("bucket = -1").select("slice", "texts", F.lit(None).cast("binary").alias("packed"))
    parts = parts.unionByName(gains, allowMissingColumns=True)
    scores = parts.groupBy("slice").applyInPandas(_sum_slice, "doc_id long, n_words long, log_score double")
    summed = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return summed.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
