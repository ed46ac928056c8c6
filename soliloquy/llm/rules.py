"""Quality rules: a decision list learned by sequential covering.

Rules are conjunctions of thresholds on text statistics.  Each is grown, literal by literal,
on three quarters of the labelled rows, pruned on the rest, and the rows it covers are set aside for the
next.  The list becomes one ordered Spark conditional expression that reads like a config file.

Everything is DataFrame functions.  What a growth step collects is one row per statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.calibration import training_labels
from soliloquy.llm.tables import Stages, let, sized

#: ASCII white space; everything else belongs to words.
_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5
THRESHOLDS = 24
MAX_RULES, MAX_LITERALS = 12, 4
#: A rule stays if at least this share of what it covers in the pruning rows is bad.
PRECISION = 0.8


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)]))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = lambda s: F.array_sort(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: F.coalesce(F.get(s, k)["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(F.get(s, k)["h"] == F.get(s, k + 1)["h"], F.lit(False))),
            lambda k: F.get(s, k)["i"],
        ))
        grow = lambda so_far, at: F.struct((so_far["n"] + at + _WINDOW - F.greatest(at, so_far["end"])).alias("n"), (at + _WINDOW).alias("end"))
        return F.aggregate(let(placed, twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), grow, lambda so_far: so_far["n"])

    distinct = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    return F.when(F.size(words) < _WINDOW, F.lit(0)).otherwise(let(hashes, distinct))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every document (doc_id, text); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        F.filter(F.split(text, _SPACE), lambda w: w != ""),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
        ),
    )
    counted = docs.select(
        "doc_id", of_words.alias("w"), only(r"#*$%&|<>").alias("n_symbols"), only(r"\p{Lu}").alias("n_upper"), only("!?").alias("n_marks"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
    )
    columns = ("w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "w.n_distinct", "n_upper", "n_marks", "l.n_lines")
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in columns])


def ratios() -> dict[str, Column]:
    """The numbers that rules may test, from the columns of ``text_statistics``."""
    of = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": of("word_chars", "n_words"), "symbol_share": of("n_symbols", "word_chars"),
        "upper_share": of("n_upper", "word_chars"), "mark_share": of("n_marks", "word_chars"),
        "repeated_line_share": of("n_dup_lines", "n_lines"), "repeated_word_share": of("n_repeat_words", "n_words"),
        "distinct_word_share": of("n_distinct", "n_words"),
    }


@dataclass(frozen=True)
class Literal:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = ratios()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def holds_binned(self, cuts: dict[str, list[float]]) -> Column:
        """``holds`` for training rows, whose statistics are replaced by the number of cuts below them."""
        passed = F.col(f"{self.statistic}_bin") > cuts[self.statistic].index(self.threshold)
        return passed if self.above else ~passed

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def verdict(rules: list[tuple[Literal, ...]]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    return reduce(lambda made, rule: made.when(_all([x.holds() for x in rule]), False), rules, F.when(F.lit(False), False)).otherwise(True)


def _best_literal(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Literal | None, float]:
    """The literal with the largest information gain over bad rows, and the precision it leads to."""
    bins = [F.struct(F.lit(name).alias("name"), F.col(f"{name}_bin").alias("bin")) for name in cuts]
    counts: dict[str, dict[int, tuple[float, float]]] = {}
    for r in rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.name", "b.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect():
        counts.setdefault(r["name"], {})[r["bin"]] = (r["bad"], r["good"])
    best, most, precision = None, 1e-9, 0.0
    for name, held in sorted(counts.items()):
        bad, good = (sum(x[i] for x in held.values()) for i in (0, 1))
        for at, threshold in enumerate(cuts[name]):
            low = [sum(x[i] for b, x in held.items() if b <= at) for i in (0, 1)]
            for above, (p, n) in ((False, low), (True, (bad - low[0], good - low[1]))):
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                if gain > most:
                    best, most, precision = Literal(name, above, threshold), gain, p / (p + n)
    return best, precision


def _pruned(rule: tuple[Literal, ...], rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[tuple[Literal, ...], float]:
    """The beginning of ``rule`` that separates the pruning rows best, and its precision there."""
    sums = [F.sum(F.when(_all([x.holds_binned(cuts) for x in rule[: k + 1]]), part)).alias(f"{name}{k}") for k in range(len(rule)) for name, part in (("p", F.col("bad")), ("n", 1 - F.col("bad")))]
    row = rows.agg(*sums).first()
    worth = lambda k: ((row[f"p{k}"] or 0) - (row[f"n{k}"] or 0)) / max((row[f"p{k}"] or 0) + (row[f"n{k}"] or 0), 1)
    best = max(range(len(rule)), key=lambda k: (worth(k), -k))
    return rule[: best + 1], (worth(best) + 1) / 2


def learn(measured: DataFrame, labels: DataFrame, column: str = "quality") -> list[tuple[Literal, ...]]:
    """An ordered list of rules for bad documents, from ``text_statistics`` rows and labels
    (doc_id, ``column`` 1 for good).  Without labels, or without bad rows, there are no rules."""
    stages = Stages(measured.sparkSession, "rules")
    sample = stages.save(training_labels(labels, column), "labels")
    rows = stages.save(measured.join(sized(sample), "doc_id").withColumn("bad", 1 - F.col("label")), "rows")
    points = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    found = rows.groupBy(F.col("bad") >= 0.5).agg(*[F.percentile_approx(c, points, 1000).alias(n) for n, c in ratios().items()]).collect()
    cuts = {name: sorted({t for row in found for t in (row[name] or [])}) for name in ratios()}
    below = lambda name: F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda t: t < ratios()[name])) if cuts[name] else F.lit(0)
    binned = stages.save(rows.select("bad", "calibrates", *[below(name).alias(f"{name}_bin") for name in cuts]), "binned")
    growing, pruning = binned.where("not calibrates"), binned.where("calibrates")
    rules: list[tuple[Literal, ...]] = []
    while len(rules) < MAX_RULES:
        rule, covered = (), growing
        while len(rule) < MAX_LITERALS:
            literal, precision = _best_literal(covered, cuts)
            if literal is None:
                break
            rule += (literal,)
            covered = covered.where(literal.holds_binned(cuts))
            if precision > 0.995:
                break
        if not rule:
            break
        rule, precision = _pruned(rule, pruning, cuts)
        if precision < PRECISION:
            break
        rules.append(rule)
        held = _all([x.holds_binned(cuts) for x in rule])
        growing, pruning = growing.where(~held), pruning.where(~held)
    return rules


def judge(docs: DataFrame, labels: DataFrame, column: str = "quality") -> DataFrame:
    """``text_statistics`` of every document with ``kept``: the learned list's verdict."""
    measured = Stages(docs.sparkSession, "judged").save(text_statistics(docs), "statistics")
    return measured.withColumn("kept", verdict(learn(measured, labels, column)))
