"""Labelled training rows, and isotonic calibration of raw scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.  More labels don't make its few
#: parameters better; every document is scored.
TRAINING_ROWS = 100_000
_BINS_PER_UNIT = 500


def training_labels(labels: DataFrame, column: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, label, calibrates): one row per labelled document, at most about ``rows`` of them, chosen by
    a hash of doc_id.  Contradicting labels give their mean.  A quarter ``calibrates``."""
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    label = known.groupBy("doc_id").agg(F.avg(F.col(column).cast("double")).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    return label.where(draw < F.lit(int(share * 1_000_000))).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0)


def isotonic(scored: DataFrame, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit a rising curve from ``score`` to the share of ``label``: its knots (scores, shares).

    Scores are clipped to [low, high] and binned by Spark, so what is collected is bounded by the
    number of bins; neighbouring bins that fall are pooled.
    """
    held = F.round(F.least(F.greatest("score", F.lit(low)), F.lit(high)) * _BINS_PER_UNIT)
    bins = scored.groupBy(held.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).orderBy("bin").collect()
    # Half a row of doubt keeps the ends off 0 and 1.  It counts while pooling, so that the curve rises.
    share = lambda pool: (pool[1] + 0.25) / (pool[0] + 0.5)
    pools: list[list[float]] = []  # rows, ones, sum of score * rows
    for row in bins:
        pools.append([row["n"], row["ones"], row["bin"] / _BINS_PER_UNIT * row["n"]])
        while len(pools) > 1 and share(pools[-2]) >= share(pools[-1]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0]), np.array([0.5])
    return np.array([s / n for n, _, s in pools]), np.array([share(pool) for pool in pools])
