"""Spelling variants: words of a corpus that are one edit apart, each led to its common form.

An edit changes one place, so two words one edit apart agree outside some window: first the left
or the right half.  Words that agree outside a window form a group, and only what they have inside
it is compared.  A group that is still large is divided again by halving its window; at the end a
window is one character wide, and the alphabet bounds its group.

Inside a group the texts are sorted.  For each, the ones behind it are scanned with the rows of
the edit matrix (three cells of each, as more edits don't count).  The next text reuses the rows of
the start that it shares with the one before (their LCP), and where a start already needs more
than one edit, all texts that share it are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages, sized

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A form occurs at least so many times as often as its variant.
RATIO = 5
#: Groups with more words are divided again.
GROUP = 2_000
#: Words that a task counts before it passes the counts on.
_COUNTED = 150_000
_FAR = 9


def word_counts(docs: DataFrame, letters: str = LETTERS, least: int = LEAST_LETTERS) -> DataFrame:
    """How often each run of at least ``least`` letters occurs in ``text``, A-Z in lower case: word, n."""

    def counts(held: Counter) -> pd.DataFrame:
        folded: Counter = Counter()
        for word, n in held.items():
            folded[word.encode().lower().decode()] += n
        return pd.DataFrame({"word": list(folded.keys()), "n": list(folded.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, held = re.compile(f"{letters}{{{least},}}"), Counter()
        for batch in batches:
            for text in batch.text:
                held.update(run.findall(text) if text else [])
                if len(held) > _COUNTED:
                    yield counts(held)
                    held = Counter()
        if held:
            yield counts(held)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_texts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Places a < b of sorted, distinct texts that are exactly one edit apart."""
    shared = [0] * len(texts)
    for i in range(1, len(texts)):
        a, b = texts[i - 1], texts[i]
        shared[i] = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for i, own in enumerate(texts):
        # rows[d]: edits from d characters of the scanned text to d-1, d and d+1 of this one.
        rows, at, size = [(_FAR, 0, 1)], i + 1, len(own)
        while at < len(texts):
            other = texts[at]
            del rows[shared[at] + 1 :]
            depth, far = len(rows) - 1, False
            while depth < len(other):
                before, same, after = rows[depth]
                letter = other[depth]
                low = min(before + (own[depth - 1] != letter), same + 1) if 0 < depth <= size else same + 1 if depth <= size else _FAR
                mid = min(same + (own[depth] != letter), after + 1, low + 1) if depth < size else _FAR
                high = min(after + (own[depth + 1] != letter), mid + 1) if depth + 1 < size else _FAR
                rows.append((low, mid, high))
                depth += 1
                if low > 1 and mid > 1 and high > 1:
                    far = True
                    break
            if far:
                at = bisect_left(texts, other[:depth] + "\U0010ffff", at + 1)
                continue
            over = size - len(other)
            if -1 <= over <= 1 and rows[-1][over + 1] == 1:
                yield i, at
            at += 1


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``group``, in parts that end where a group ends."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(batch):
            last = int(np.searchsorted((batch.group == batch.group.iloc[-1]).to_numpy(), True))
            held = batch.iloc[last:]
            yield batch.iloc[:last]
    if held is not None:
        yield held


def _near_in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _whole_groups(batches):
        found, group = [], part.group.to_numpy()
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(part) else np.empty(0, int)
        inner, word, n, base = part.inner.tolist(), part.word.tolist(), part.n.tolist(), part.base.tolist()
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
            for a, b in near_texts(inner[start:stop]) if stop - start > 1 else ():
                a, b = a + start, b + start
                if min(len(word[a]), len(word[b])) == base[a]:  # two longer words have a group of their own
                    found += [(word[a], word[b], n[b]), (word[b], word[a], n[a])]
        if found:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def _halved(rows: DataFrame) -> DataFrame:
    """Each row (word, n, base, low, high) with each half of its window, the text inside it, and the
    group of words that agree outside it.  Windows are places in a word of ``base`` letters."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    half = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    rows = rows.select("word", "n", "base", F.explode(F.array(half(F.col("low"), middle), half(middle, F.col("high")))).alias("w")).select("word", "n", "base", "w.low", "w.high")
    behind = F.col("base") - F.col("high")
    end = F.length("word") - behind
    outer = F.concat(F.substring("word", F.lit(1), F.col("low")), F.substring("word", end + 1, behind))
    inner = F.substring("word", F.col("low") + 1, end - F.col("low"))
    return rows.select("*", F.concat_ws(":", "base", "low", "high", outer).alias("group"), inner.alias("inner"))


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """All pairs of ``words`` (word, n; words distinct, of two letters or more) that are exactly one
    inserted, deleted or replaced character apart, in both directions: word, near, near_n."""
    stages, turn = Stages(words.sparkSession, "near-words"), 0
    # A word is compared with those of its length and one more, and with those of one less.
    bases = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("base"))
    rows = stages.save(_halved(bases.select("*", F.lit(0).alias("low"), F.col("base").alias("high"))), "windows")
    while True:
        large = rows.where("high - low > 1").groupBy("group").count().where(F.col("count") > group)
        large = stages.save(large.select("group"), f"large-{turn}")
        if large.isEmpty():
            break
        turn += 1
        divided = _halved(rows.join(sized(large), "group", "left_semi").select("word", "n", "base", "low", "high"))
        rows = stages.save(rows.join(sized(large), "group", "left_anti").select(*divided.columns).union(divided), f"windows-{turn}")
    ordered = rows.repartition("group").sortWithinPartitions("group", "inner")
    # An edit at the edge of two windows, or in a run of equal letters, is found twice.
    return ordered.mapInPandas(_near_in_groups, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, letters: str = LETTERS, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, ratio: int = RATIO) -> DataFrame:
    """Group the spelling variants among the words of all documents (text).

    Words are whole runs of ``letters`` with A-Z in lower case, at least ``least_letters`` long, that
    occur ``least_times`` or more.  Returns, for each, n (occurrences), n_near (words one edit
    apart), form: the most frequent of these (then the first in code-point order) if it occurs
    ``ratio`` times as often, else null, form_n, and root: where following forms ends, the
    word itself if it has none.  Null and empty texts have no words.
    """
    stages = Stages(docs.sparkSession, "spelling-variants")
    words = stages.save(word_counts(docs, letters, least_letters).where(F.col("n") >= least_times), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = stages.save(near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "near")
    common = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.near"))
    formed = stages.save(
        words.join(near, "word", "left").withColumn("form", common)
        .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form").isNotNull(), -F.col("best.rank")).alias("form_n")),
        "forms",
    )
    # Each turn doubles the steps of a path.  Counts rise with every step, so paths are short.
    paths, turn = stages.save(formed.where("form is not null").select("word", F.col("form").alias("root")), "paths"), 0
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if paths.join(sized(onward), "root", "left_semi").isEmpty():
            break
        turn += 1
        paths = stages.save(paths.join(sized(onward), "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"paths-{turn}")
    return formed.join(sized(paths), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
