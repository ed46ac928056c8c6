"""Language identification fitted from labelled samples.

The model is a character-trigram naive Bayes over a fixed hashed feature space of
``2**18`` buckets, like the hashed n-gram features of fastText.  Its size is bounded by
the bucket count times the number of labels, whatever the size of the training table, so
it is safe to ship to every executor.

* Fitting is a Spark job: each partition counts its trigram buckets per label with NumPy
  (``mapInPandas``), and a ``groupBy(label, bucket)`` sums the partial counts.
* Scoring is a vectorised pandas UDF.  A text's score for a label is the *mean* log
  probability of its known trigrams times ``scale``; a softmax over the labels gives the
  confidence.  Averaging instead of summing keeps long texts from being pushed to a
  confidence of 1.0, so a mixture of languages stays below a usable threshold.

Texts are lower-cased and reduced to their letters (runs of anything else become one
space) before trigrams are taken, so case and punctuation do not change the result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
DEFAULT_LABELS = ("en", "es", "fr", "it", "pt")
DEFAULT_SCALE = 3.0
DEFAULT_SMOOTHING = 1.0
#: Counts that a trigram starts with in ``Familiarity``.
RARE = 0.1
#: Folds by which a language's own texts are scored without having been counted.
FOLDS = 5
#: How much the mean log probability of long texts of one language varies, and how many
#: deviations below the mean a text begins to be strange.
TEXT_SPREAD, STRANGE = 0.2, -1.7
_LETTERS = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)

SCORE_TYPE = T.StructType(
    [T.StructField("language", T.StringType()), T.StructField("language_score", T.DoubleType())]
)


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hashed bucket ids of the letter trigrams of one text (repeats kept)."""
    if not text:
        return np.empty(0, dtype=np.int64)
    words = _LETTERS.findall(text.lower())
    if not words:
        return np.empty(0, dtype=np.int64)
    padded = " " + " ".join(words) + " "
    cps = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(cps) < 3:
        return np.empty(0, dtype=np.int64)
    key = (cps[:-2] << np.uint64(42)) | (cps[1:-1] << np.uint64(21)) | cps[2:]
    return ((key * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def normalize_label(label: Column) -> Column:
    return F.lower(F.trim(label))


def training_split(
    samples: DataFrame, labels: tuple[str, ...] = DEFAULT_LABELS, holdout_mod: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Usable labelled rows split into (train, held_out) by ``sample_id % holdout_mod``.

    A usable row has a non-null text with a non-whitespace character and a label that,
    lower-cased and trimmed, is one of ``labels``.
    """
    from soliloquy.functions.cleaning import has_text

    usable = samples.select(
        "sample_id", normalize_label(F.col("lang")).alias("language"), "text"
    ).where(F.col("text").isNotNull() & has_text(F.col("text")) & F.col("language").isin(list(labels)))
    held = (F.col("sample_id") % F.lit(holdout_mod)) == 0
    return usable.where(~held), usable.where(held)


def _count_buckets(batches):
    # Counts are summed over all batches of the partition and emitted once, so the
    # shuffle carries at most one row per (label, bucket) per partition.
    totals: dict[str, np.ndarray] = {}
    for pdf in batches:
        for label, texts in pdf.groupby("language")["text"]:
            ids = [trigram_buckets(t) for t in texts]
            if not ids:
                continue
            counts = np.bincount(np.concatenate(ids), minlength=NUM_BUCKETS)
            if label in totals:
                totals[label] += counts
            else:
                totals[label] = counts
    parts = []
    for label, counts in totals.items():
        nz = np.nonzero(counts)[0]
        parts.append(
            pd.DataFrame({"language": label, "bucket": nz.astype(np.int32), "n": counts[nz].astype(np.int64)})
        )
    if parts:
        yield pd.concat(parts, ignore_index=True)


def fit_counts(train: DataFrame) -> DataFrame:
    """Model table ``language, bucket, n``: trigram bucket counts per label."""
    partial = train.select("language", "text").mapInPandas(_count_buckets, MODEL_SCHEMA)
    return partial.groupBy("language", "bucket").agg(F.sum("n").cast("long").alias("n"))


@dataclass(frozen=True)
class Familiarity:
    """How well texts of each language usually fit its own trigrams, so that a text in none of the
    languages stands out.

    ``log_p`` counts trigrams that a language never had as rare ones.  ``mean`` and ``spread``
    describe the mean log probability of its own texts, by models that had not seen them.
    """

    labels: tuple[str, ...]
    log_p: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def of(self, ids: np.ndarray, label: str) -> float:
        """Between 0 and 1: whether a text with these trigrams can be of this language."""
        at = self.labels.index(label)
        spread = math.hypot(TEXT_SPREAD, self.spread[at] / math.sqrt(len(ids)))
        return 1 / (1 + math.exp(-4 * max((self.log_p[at, ids].mean() - self.mean[at]) / spread - STRANGE, -9)))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities ``log_p[label, bucket]`` and the buckets seen in training.

    With ``familiar`` a text in none of the languages gets a low score; without it, the score only
    says how far the best language is ahead of the others.
    """

    labels: tuple[str, ...]
    log_p: np.ndarray
    seen: np.ndarray
    scale: float = DEFAULT_SCALE
    familiar: Familiarity | None = None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, scale: float = DEFAULT_SCALE, smoothing: float = DEFAULT_SMOOTHING
    ) -> LanguageModel:
        # The table holds at most one row per (label, bucket): bounded by the bucket
        # count times the label count.
        table = counts.select("language", "bucket", "n").toPandas()
        labels = tuple(sorted(table["language"].unique()))
        if not labels:
            raise ValueError("the language model has no training rows")
        pos = {lab: i for i, lab in enumerate(labels)}
        mat = np.zeros((len(labels), NUM_BUCKETS), dtype=np.float64)
        rows_at = table["language"].map(pos).to_numpy(dtype=np.int64)
        np.add.at(mat, (rows_at, table["bucket"].to_numpy(dtype=np.int64)), table["n"].to_numpy(dtype=np.float64))
        seen = mat.sum(axis=0) > 0
        vocab = max(1, int(seen.sum()))
        totals = mat.sum(axis=1, keepdims=True)
        log_p = np.log((mat + smoothing) / (totals + smoothing * vocab)).astype(np.float32)
        return cls(labels, log_p, seen, float(scale))

    def score_texts(self, texts: pd.Series) -> pd.DataFrame:
        langs: list[str | None] = []
        scores: list[float | None] = []
        for t in texts:
            every = trigram_buckets(t)
            ids = every[self.seen[every]] if len(every) else every
            if len(ids) == 0:
                langs.append(None)
                scores.append(None)
                continue
            mean = self.log_p[:, ids].mean(axis=1).astype(np.float64) * self.scale
            z = np.exp(mean - mean.max())
            prob = z / z.sum()
            best = int(np.argmax(prob))
            langs.append(self.labels[best])
            known = 1.0 if self.familiar is None else self.familiar.of(every, self.labels[best])
            scores.append(round(float(prob[best]) * known, 4))
        return pd.DataFrame({"language": langs, "language_score": scores})


def fit_language_model(
    spark: SparkSession,
    samples: DataFrame,
    scale: float = DEFAULT_SCALE,
    labels: tuple[str, ...] = DEFAULT_LABELS,
    save_to: str | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Fit on the training split of ``samples``; return the model and its count table.

    With ``save_to`` the count table is written there as Parquet for later scoring.
    """
    train, _ = training_split(samples, labels)
    counts = fit_counts(train)
    if save_to is not None:
        counts.write.mode("errorifexists").parquet(save_to)
        counts = spark.read.schema(MODEL_SCHEMA).parquet(save_to)
    return LanguageModel.from_counts(counts, scale), counts


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log probability of each bucket, per row of counts; depends on that row alone."""
    kinds = (counts > 0).sum(axis=-1, keepdims=True) + 1
    return np.log((counts + RARE) / (counts.sum(axis=-1, keepdims=True) + RARE * kinds)).astype(np.float32)


def fit_familiarity(train: DataFrame) -> Familiarity:
    """Fit on labelled rows (sample_id, language, text).

    Trigrams are counted per fold, in one pass.  A second pass scores each text by its language's
    counts less those of its own fold, and only sums per language leave the tasks.
    """
    spark = train.sparkSession
    folded = train.select(F.concat_ws("/", "language", F.pmod(F.xxhash64("sample_id"), F.lit(FOLDS))).alias("language"), "text")
    table = fit_counts(folded).toPandas()  # at most labels x folds x buckets
    keys = table["language"].str.rsplit("/", n=1, expand=True) if len(table) else pd.DataFrame({0: [], 1: []})
    labels = tuple(sorted(keys[0].unique()))
    counts = np.zeros((len(labels), FOLDS, NUM_BUCKETS), np.float32)
    counts[keys[0].map({x: i for i, x in enumerate(labels)}).to_numpy(int), keys[1].to_numpy(int), table["bucket"].to_numpy(int)] = table["n"]
    whole = counts.sum(axis=1)
    shipped = spark.sparkContext.broadcast((labels, _log_shares(whole[:, None] - counts)))

    def score(batches):
        labels, others = shipped.value
        for batch in batches:
            rows = []
            for key, text in zip(batch["language"], batch["text"]):
                label, fold = key.rsplit("/", 1)
                ids = trigram_buckets(text)
                if len(ids) and label in labels:
                    rows.append((label, len(ids), float(others[labels.index(label), int(fold), ids].mean())))
            if rows:
                yield pd.DataFrame(rows, columns=["language", "n", "fit"])

    scored = folded.mapInPandas(score, "language string, n long, fit double")
    sums = scored.groupBy("language").agg(F.avg("fit").alias("mean"), F.avg(F.col("fit") * F.col("fit") * F.col("n")).alias("a"), F.avg(F.col("fit") * F.col("n")).alias("b"), F.avg("n").alias("n"))
    found = {r["language"]: (r["mean"], math.sqrt(max(r["a"] - 2 * r["mean"] * r["b"] + r["mean"] ** 2 * r["n"], 0.0))) for r in sums.collect()}
    usual = np.array([found.get(label, (0.0, 0.0)) for label in labels]).reshape(-1, 2)
    return Familiarity(labels, _log_shares(whole), usual[:, 0], usual[:, 1])


def load_language_model(spark: SparkSession, path: str, scale: float = DEFAULT_SCALE) -> LanguageModel:
    return LanguageModel.from_counts(spark.read.schema(MODEL_SCHEMA).parquet(path), scale)


def language_scorer(spark: SparkSession, model: LanguageModel):
    """A pandas UDF ``text -> struct<language, language_score>`` using a broadcast model."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SCORE_TYPE)
    def score(texts: pd.Series) -> pd.DataFrame:
        return shipped.value.score_texts(texts)

    # Spark would otherwise copy the call into a filter on its result and score every text twice.
    return score.asNondeterministic()


def identify_language(
    spark: SparkSession, df: DataFrame, model: LanguageModel, text_col: str = "content"
) -> DataFrame:
    """Add ``language`` and ``language_score`` (rounded to 4 decimals) to each row."""
    scorer = language_scorer(spark, model)
    scored = df.withColumn("_lang", scorer(F.col(text_col)))
    return scored.select(
        *[F.col(c) for c in df.columns],
        F.col("_lang.language").alias("language"),
        F.col("_lang.language_score").alias("language_score"),
    )
