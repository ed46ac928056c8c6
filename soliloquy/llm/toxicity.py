"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns words into classes: insults (with learned weights), threats, targets, negations
and reporting verbs.  Four small transducers read a clause's classes and weigh what the lexicon found: a
target or threat makes it count more, a negation or reported speech less.  They are composed
into one machine once; a clause is then scored in a single pass.

Insulting words differ between corpora and languages, so their stems are learned from labelled
documents: prefixes and whole words that toxic documents hold far more often than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.calibration import isotonic, training_labels
from soliloquy.llm.tables import Stages, sized

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of the closed classes.
WORDS = {
    THREAT: "kill hurt destroy attack beat murder burn punch",
    TARGET: "you your yours yourself he she him her they them their u tu te vous toi du dich dir ihr usted ustedes ti",
    NEGATION: "not never no isn't aren't wasn't don't doesn't pas jamais nicht nie kein keine nunca jamás",
    REPORT: "said says say wrote writes quoted claimed reported called dit sagte dijo",
}
#: Insults known beforehand, with the weight of one log-odds unit of evidence each.
KNOWN_INSULTS = "idiot moron stupid loser scum pathetic worthless disgusting trash clown".split()
PREFIXES = range(4, 9)
#: Log-likelihood gain that a learned stem needs over chance, and the least share of toxic documents that hold it.
GAIN, SHARE = 11.0, 0.01
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")

#: One transducer: {(state, class): (next state, factor)}; a missing entry returns to state 0 with
#: factor 1, but for OTHER, which moves one state back.
Transducer = dict[tuple[int, int], tuple[int, float]]
HITS = (INSULT, THREAT)


def _window(trigger: int, words: int, factor: float) -> Transducer:
    """Hits within ``words`` words after ``trigger`` are weighed by ``factor``."""
    machine: Transducer = {}
    for state in range(words + 1):
        for symbol in range(6):
            machine[state, symbol] = (words if symbol == trigger else max(state - 1, 0), factor if state and symbol in HITS else 1.0)
    return machine


def _threats() -> Transducer:
    """A threat only counts once the clause has named someone."""
    named = {(s, c): (int(s or c == TARGET), 1.0) for s in (0, 1) for c in range(6)}
    named[0, THREAT] = (0, 0.0)
    return named


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that runs both side by side and multiplies their factors."""
    wide = 1 + max(state for state, _ in second)
    return {
        (a * wide + b, symbol): (first[a, symbol][0] * wide + second[b, symbol][0], first[a, symbol][1] * second[b, symbol][1])
        for a, b in product(sorted({s for s, _ in first}), sorted({s for s, _ in second}))
        for symbol in range(6)
    }


def grammar() -> Transducer:
    machine = _threats()
    for part in (_window(TARGET, 3, 1.5), _window(NEGATION, 2, 0.3), _window(REPORT, 6, 0.6)):
        machine = compose(machine, part)
    return machine


class ToxicityModel:
    def __init__(self, stems: dict[str, float]):
        """``stems``: insulting words ("word$") and prefixes, with their weights."""
        self._stems = stems
        self._machine = grammar()
        self._classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
        whole = [re.escape(s[:-1]) + r"\b" for s in stems if s.endswith("$")] + [re.escape(w) + r"\b" for w in WORDS[THREAT].split()]
        self._hit = re.compile(r"\b(?:" + "|".join(sorted(whole + [re.escape(s) for s in stems if not s.endswith("$")])) + ")")
        self.curve = np.array([0.0]), np.array([0.5])

    def _weight(self, word: str) -> float:
        return max([self._stems.get(word + "$", 0.0), *(self._stems.get(word[:k], 0.0) for k in PREFIXES if k <= len(word))])

    def clause(self, text: str) -> float:
        """The weight of one lower-case clause."""
        state, total = 0, 0.0
        for word in _WORD.findall(text):
            weight = self._weight(word)
            kind = INSULT if weight else self._classes.get(word, OTHER)
            state, factor = self._machine[state, kind]
            total += factor * (weight if kind == INSULT else 1.0 if kind == THREAT else 0.0)
        return total

    def weigh(self, text: str | None) -> float:
        """log(1 + the clauses' weights).  Only clauses with a hit are read."""
        text, total, at = (text or "").lower(), 0.0, 0
        while found := self._hit.search(text, at):
            start = max(text.rfind(end, at, found.start()) for end in ".!?;\n") + 1
            stop = _CLAUSE_END.search(text, found.end())
            stop = stop.start() if stop else len(text)
            total += self.clause(text[max(start, at) : stop])
            at = stop
        return math.log1p(total)

    def score(self, texts: pd.Series) -> pd.Series:
        return pd.Series(np.interp([self.weigh(t) for t in texts], *self.curve), dtype=float)


def _stems_of(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {w + "$" for w in words if len(w) > 2} | {w[:k] for w in words for k in PREFIXES if k <= len(w)}


def _held_by(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """(stem, docs): how many documents hold each stem; batches count for themselves first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: Counter = Counter()
            for text in batch.text:
                stems = _stems_of(text)
                held.update(stems if among is None else stems & among)
            if held:
                yield pd.DataFrame({"stem": list(held.keys()), "docs": list(held.values())})

    return texts.select("text").mapInPandas(count, "stem string, docs long").groupBy("stem").agg(F.sum("docs").alias("docs"))


def learn_stems(rows: DataFrame) -> dict[str, float]:
    """Insulting stems of labelled texts (text, label), with their log-odds.

    At most 1/SHARE documents' worth of stems pass the first count, so it is safe to collect."""
    toxic, clean = rows.where("label >= 0.5").count(), rows.where("label < 0.5").count()
    stems = {word + "$": 1.0 for word in KNOWN_INSULTS}
    if not toxic or not clean:
        return stems
    frequent = _held_by(rows.where("label >= 0.5")).where(F.col("docs") >= max(3, math.ceil(SHARE * toxic)))
    held = {r["stem"]: r["docs"] for r in frequent.collect()}
    others = {r["stem"]: r["docs"] for r in _held_by(rows.where("label < 0.5"), frozenset(held)).collect()}
    base = toxic / (toxic + clean)
    for stem, ones in sorted(held.items(), key=lambda x: (len(x[0].rstrip("$")), x[0])):
        rest = others.get(stem, 0)
        share = ones / (ones + rest)
        gain = ones * math.log(share / base) + (rest * math.log((1 - share) / (1 - base)) if rest else 0)
        covered = any(stem[:k] in stems for k in PREFIXES if k < len(stem))
        if share >= 0.9 and gain >= GAIN and not covered:
            stems[stem] = max(stems.get(stem, 0.0), math.log((ones + 0.5) / (toxic + 1) / ((rest + 0.5) / (clean + 1))) / 4)
    return stems


def toxicity_scores(docs: DataFrame, labels: DataFrame, column: str = "toxic", training_rows: int = 20_000) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the chance that ``labels`` (doc_id, ``column``
    0 or 1) marks it 1.  At most about ``training_rows`` labelled texts are learned from.  Null
    and empty texts get the score of a text without hits; without labels every score is 0.5."""
    stages = Stages(docs.sparkSession, "toxicity")
    sample = stages.save(training_labels(labels, column, training_rows), "labels")
    rows = stages.save(docs.select("doc_id", "text").join(sized(sample), "doc_id"), "rows")
    model = ToxicityModel(learn_stems(rows.where("not calibrates")))
    weigh = F.pandas_udf(lambda texts: pd.Series([model.weigh(t) for t in texts], dtype=float), "double")
    model.curve = isotonic(rows.where("calibrates").select("label", weigh("text").alias("score")), 0.0, 20.0)
    return docs.select("doc_id", F.pandas_udf(model.score, "double")("text").alias("score"))
