"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Each text becomes a few statistics (length, repetition, symbols, case ...).  Cosines of random
projections approximate a Gaussian kernel over them, so a linear ridge fit separates curved regions.  Its normal equations
are sums over rows: every partition adds up its own, and Spark adds the partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.calibration import isotonic, training_labels
from soliloquy.llm.tables import Stages, sized

FEATURES = 160
BANDWIDTH = 2.5
RIDGE = 1e-3
SEED = 4_099
STATISTICS = (
    "log words", "mean word length", "distinct words", "most frequent word", "word after itself", "repeated lines",
    "log words per line", "upper case", "digits", "symbols", "full stops", "other marks", "beyond ASCII",
)

_CLASSES = np.zeros((256, 6))
for _column, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~=_", b".", b",;:!?\"'()-", bytes(range(128, 256)))):
    _CLASSES[list(_bytes), _column] = 1


def statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS`` for a whole text; a null or empty text has zeros."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    counts = dict.fromkeys(words, 0)
    for word in words:
        counts[word] += 1
    lines = [line for line in text.split("\n") if line.strip()]
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(n), np.log1p(len(text) / n), len(counts) / n, max(counts.values()) / n, same / n, 1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)), *np.sqrt(shares),
    ]


class QualityModel:
    """A fitted classifier: small arrays that travel with the tasks."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray):
        draw = np.random.default_rng(SEED)
        self._centre, self._scale = centre, scale
        self._directions = draw.normal(0, 1 / BANDWIDTH, (len(STATISTICS), FEATURES))
        self._phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = np.array([0.0]), np.array([0.5])

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self._centre) / self._scale, -8, 8)
        return np.hstack([np.cos(z @ self._directions + self._phases) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.curve)


def text_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "numbers": [statistics(t) for t in batch.text]})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, numbers array<double>")


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    width = FEATURES + 1
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, right = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch.numbers))
                gram += x.T @ x
                right += x.T @ batch.label.to_numpy()
        values = np.concatenate([gram[upper], right])
        yield pd.DataFrame({"cell": np.arange(len(values)), "value": values})

    sums = rows.select("numbers", "label").mapInPandas(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.zeros(len(upper[0]) + width)
    for cell, value in sums.collect():  # one row per cell of the matrix
        values[cell] = value
    gram = np.zeros((width, width))
    gram[upper] = values[: len(upper[0])]
    return gram + np.triu(gram, 1).T, values[len(upper[0]) :]


def fit(measured: DataFrame, labels: DataFrame, column: str = "quality") -> QualityModel:
    """Fit on ``text_statistics`` rows with labels.  Without labels every score is 0.5."""
    sample = Stages(measured.sparkSession, "quality-fit").save(training_labels(labels, column), "labels")
    rows = Stages(measured.sparkSession, "quality-rows").save(measured.join(sized(sample), "doc_id"), "rows")
    moments = rows.select(*[f(F.get("numbers", F.lit(i))).alias(f"{name}{i}") for name, f in (("m", F.avg), ("s", F.stddev_pop)) for i in range(len(STATISTICS))]).first()
    numbers = np.array([x or 0.0 for x in moments])
    centre, scale = numbers[: len(STATISTICS)], numbers[len(STATISTICS) :]
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0))
    if rows.isEmpty():
        return model
    gram, right = _normal_equations(rows.where("not calibrates"), model)
    model.weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1.0) / FEATURES * np.eye(len(gram)), right)
    model.curve = isotonic(_scored(rows.where("calibrates"), model.raw), -1.0, 2.0)
    return model


def _scored(rows: DataFrame, scores) -> DataFrame:
    def score(numbers: pd.Series) -> pd.Series:
        return pd.Series(scores(np.stack(numbers)) if len(numbers) else [], dtype=float)

    return rows.withColumn("score", F.pandas_udf(score, "double")("numbers"))


def quality_scores(docs: DataFrame, labels: DataFrame, column: str = "quality") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the chance that ``labels`` (doc_id, ``column``
    0 or 1) marks it 1.  Null and empty texts get the score of a text without words."""
    measured = Stages(docs.sparkSession, "quality").save_from_texts(text_statistics(docs), "statistics")
    return _scored(measured, fit(measured, labels, column).score).select("doc_id", "score")
