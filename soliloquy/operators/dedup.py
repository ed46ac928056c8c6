"""Fuzzy deduplication: character shingles, MinHash, banded LSH, connected components.

The plan keeps text out of every shuffle but the last one: signatures are computed where
the rows already are, buckets and edges carry only ids, components are found on the edge
table, and the corpus meets the id table once, in an anti join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soliloquy.plans.stages import write_table
from soliloquy.session import checkpoint_dir, run_dir

SHINGLE_CHARS = 24
NUM_BANDS = 20
ROWS_PER_BAND = 13
SEED = 42
LINE_BITS = 40
_MASK64 = (1 << 64) - 1


# --- ids -------------------------------------------------------------------------------


def dedup_id(year: Column, line_id: Column) -> Column:
    """A stable 64-bit id from release year and turn number: ``year << 40 | line_id``.

    It depends only on the row, never on partitioning or block sizes, so the ids written
    when duplicates are found are the ones seen when they are removed.  One file per
    year keeps it unique; a value that cannot fit raises an error in the job.
    """
    y = year.cast("long")
    ok = y.isNotNull() & (y >= 0) & (y < 10000) & (line_id >= 0) & (line_id < F.lit(1 << LINE_BITS))
    value = F.shiftleft(y, LINE_BITS).bitwiseOR(line_id)
    return F.when(ok, value).otherwise(F.raise_error(F.lit("turn cannot be given a dedup id"))).cast("long")


def assign_dedup_id(df: DataFrame, year_col: str = "metadata.year", line_col: str = "line_id") -> DataFrame:
    return df.withColumn("dedup_id", dedup_id(F.col(year_col), F.col(line_col)))


# --- shingles --------------------------------------------------------------------------


def shingles(text: Column, k: int = SHINGLE_CHARS) -> Column:
    """Array of the k-character shingles of a text, one per code-point position.

    A text shorter than k characters is a single shingle; an empty or null text has
    none.  The lookahead captures k code points and the final '.' advances by one code
    point, so an emoji is one character.
    """
    grams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{k}}}))."), F.lit(1))
    short = F.when(F.length(text) > 0, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.when(text.isNull(), F.lit(None).cast("array<string>")).when(
        F.length(text) < k, short
    ).otherwise(grams)


def char_shingles(df: DataFrame, id_col: str, text_col: str, k: int = SHINGLE_CHARS) -> DataFrame:
    """One row per (id, position) with the shingle starting at that code-point offset."""
    return df.select(id_col, F.posexplode(shingles(F.col(text_col), k)).alias("position", "shingle")).select(
        id_col, F.col("position").cast("int").alias("position"), "shingle"
    )


# --- MinHash ---------------------------------------------------------------------------


def _coefficients(num_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, size=num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, size=num_hashes, dtype=np.uint64)
    base = np.uint64(rng.integers(1 << 32, 1 << 62, dtype=np.uint64) | np.uint64(1))
    return a, b, base


def _inverse(odd: np.uint64) -> np.uint64:
    """Multiplicative inverse of an odd number modulo 2^64 (Newton iteration)."""
    v = int(odd)
    inv = v
    for _ in range(6):
        inv = (inv * (2 - v * inv)) & _MASK64
    return np.uint64(inv)


def _powers(x: np.uint64, n: int) -> np.ndarray:
    """``x**0 .. x**(n-1)`` modulo 2^64."""
    p = np.full(n, x, dtype=np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def _shingle_hashes(text: str, k: int, base: np.uint64) -> np.ndarray:
    """64-bit hashes of the k-character shingles of a text, one per position.

    The hash of a shingle is the polynomial ``sum c_j * base^(k-1-j)`` over its code
    points (wrapping at 2^64), finished with the splitmix64 mixer so every bit depends
    on every character.  Because ``base`` is odd it is invertible modulo 2^64, so all
    polynomials come from one prefix sum of ``c_j * base^-j``: a few vector passes
    instead of k.  A text shorter than k characters is one shingle.  Repeated shingles
    are kept; they cannot change a minimum.
    """
    cps = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    n = len(cps)
    width = k if n >= k else n
    count = n - width + 1
    with np.errstate(over="ignore"):
        prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(cps * _powers(_inverse(base), n), out=prefix[1:])
        h = (prefix[width:] - prefix[:count]) * _powers(base, n)[width - 1 :]
        h ^= h >> np.uint64(30)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(27)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
    return h


def shingle_hashes(df: DataFrame, id_col: str, text_col: str, k: int = SHINGLE_CHARS, seed: int = SEED) -> DataFrame:
    """``id, n, shingle``: the 64-bit hash of each distinct shingle of a text, and how many it has."""
    base = _coefficients(1, seed)[2]

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # A text has about as many shingles as characters, so few texts are held at a time.
            for start in range(0, len(frame), 200):
                part = frame.iloc[start : start + 200]
                sets = [np.unique(_shingle_hashes(t, k, base)).view(np.int64) for t in part["text"]]
                n = np.array([len(s) for s in sets])
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), n), "n": np.repeat(n, n), "shingle": np.concatenate(sets)})

    texts = df.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(hashed, T.StructType([texts.schema["id"], T.StructField("n", T.LongType()), T.StructField("shingle", T.LongType())]))


def minhash_values(
    text: str | None, num_hashes: int, k: int, coeffs: tuple, block: int = 128
) -> np.ndarray | None:
    """Signature of one text: per hash function, the minimum over its shingles.

    Hash function i is the multiply-add-shift hash ``(a_i * x + b_i) mod 2^64 >> 33``
    (a_i odd), a 2-universal family, giving 31-bit values.  The shift is monotone, so
    it is applied once to the minimum.  Shingles are taken ``block`` at a time so the
    ``num_hashes x block`` work array stays in cache.
    """
    if text is None or len(text) == 0:
        return None
    a, b, base = coeffs
    x = _shingle_hashes(text, k, base)
    a_col, b_col = a[:, None], b[:, None]
    work = np.empty((num_hashes, block), dtype=np.uint64)
    best = np.full(num_hashes, np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(x), block):
            part = x[start : start + block]
            out = work[:, : len(part)]
            np.multiply(a_col, part[None, :], out=out)
            np.add(out, b_col, out=out)
            np.minimum(best, out.min(axis=1), out=best)
    return (best >> np.uint64(33)).astype(np.int64)


def minhash_udf(num_hashes: int = NUM_BANDS * ROWS_PER_BAND, k: int = SHINGLE_CHARS, seed: int = SEED):
    """A vectorised pandas UDF mapping text to its ``array<bigint>`` MinHash signature.

    The coefficients are drawn from ``seed``, so signatures are reproducible.
    """
    coeffs = _coefficients(num_hashes, seed)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            sig = minhash_values(t, num_hashes, k, coeffs)
            out.append(None if sig is None else sig)
        return pd.Series(out, dtype=object)

    return signature


def minhash_signatures(
    df: DataFrame,
    id_col: str,
    text_col: str,
    num_hashes: int = NUM_BANDS * ROWS_PER_BAND,
    k: int = SHINGLE_CHARS,
    seed: int = SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``id, [keep...], signature`` for each row with a non-empty text."""
    sig = minhash_udf(num_hashes, k, seed)
    return df.where(F.length(F.col(text_col)) > 0).select(id_col, *keep, sig(F.col(text_col)).alias("signature"))


# --- LSH -------------------------------------------------------------------------------


def band_keys(
    signatures: DataFrame,
    id_col: str,
    bands: int = NUM_BANDS,
    rows: int = ROWS_PER_BAND,
    scope: Sequence[str] = (),
) -> DataFrame:
    """``id, [scope...], band, bucket`` (bucket a 64-bit hash of the band's values).

    ``scope`` names columns of ``signatures`` that become part of every bucket key, so
    only rows with equal scope values can share a bucket (for example, one release).
    """
    keys = F.array(
        *[F.xxhash64(F.lit(b), F.slice(F.col("signature"), b * rows + 1, rows)) for b in range(bands)]
    )
    return signatures.select(id_col, *scope, F.posexplode(keys).alias("band", "bucket")).select(
        id_col, *scope, F.col("band").cast("int").alias("band"), "bucket"
    )


def lsh_buckets(signatures: DataFrame, id_col: str, bands: int = NUM_BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``id, band, bucket`` with the bucket as a 16-digit hexadecimal string."""
    return band_keys(signatures, id_col, bands, rows).select(
        id_col, "band", F.lpad(F.lower(F.hex(F.col("bucket"))), 16, "0").alias("bucket")
    )


def candidate_edges(keys: DataFrame, id_col: str) -> DataFrame:
    """Edges ``src > dst`` linking each bucket member to the bucket's smallest id.

    A bucket of k members contributes k - 1 edges, and the union over bands has the
    same connected components as "shares a bucket".  Every column of ``keys`` but the id
    is part of the bucket key (scope columns included).  The per-bucket minimum is a
    partial aggregation, so a huge bucket is combined map-side before its shuffle.
    """
    key_cols = [c for c in keys.columns if c != id_col]
    checkpoint_dir(keys.sparkSession)
    # Stored, so that the join shuffles both sides and the rows of a huge bucket can be split.
    mins = keys.groupBy(*key_cols).agg(F.min(id_col).alias("dst")).checkpoint()
    # Exploded key tables are far larger than the optimizer's estimate from the
    # compressed input, so data-scale joins here are shuffle joins, never broadcasts.
    edges = keys.join(mins.hint("merge"), key_cols).where(F.col(id_col) != F.col("dst"))
    return edges.select(F.col(id_col).alias("src"), "dst").distinct()


# --- connected components --------------------------------------------------------------


class NotConverged(RuntimeError):
    """Raised when the component search stops before the labels are final."""


def _mins(edges: DataFrame) -> DataFrame:
    # Stored, so that the join shuffles both sides and a hub's edges can be split.
    return edges.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node's larger neighbours are re-linked to its smallest neighbour (or itself).
    m = _mins(edges).withColumnRenamed("src", "node")
    joined = edges.join(m.hint("merge"), edges["dst"] == m["node"], "left")
    return joined.select(edges["src"].alias("src"), F.coalesce(F.col("m"), edges["dst"]).alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # A node and its smaller neighbours are all linked to the smallest of them.
    m = _mins(edges)
    relinked = edges.join(m.hint("merge"), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return relinked.where(F.col("src") != F.col("dst")).unionByName(own).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, group_id`` for every node on an edge, group_id the component's smallest id.

    Alternating large-star and small-star contraction (Kiveris et al., 2014) converges in
    a logarithmic number of rounds even on long chains.  Each round's edge table is written
    and read back, so a lost executor costs one round.  A checkpoint would hand on Spark's
    estimate of its size, which each join multiplies until planning a round takes minutes.  The loop
    stops when every node has one parent and every parent is a root, i.e. when the edges
    form stars around each component's minimum, and raises :class:`NotConverged` rather than return other labels.
    """
    run = run_dir(edges.sparkSession, "components")
    e = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    e = write_table(e, f"{run}/edges")
    for at in range(max_rounds):
        e = write_table(_small_star(_large_star(e)), f"{run}/round-{at}")
        parents = e.select(F.col("dst").alias("node")).distinct()
        children = e.select(F.col("src").alias("node"))
        chained = parents.join(children.hint("merge"), "node", "left_semi")
        shared = e.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        if chained.isEmpty() and shared.isEmpty():
            roots = parents.select("node", F.col("node").alias("group_id"))
            return e.select(F.col("src").alias("node"), F.col("dst").alias("group_id")).unionByName(roots)
    raise NotConverged(f"components did not converge in {max_rounds} rounds")


def first_unlinked(keys: DataFrame, id_col: str) -> DataFrame:
    """The ids kept when rows come in id order and each that shares a bucket with one kept
    before it is dropped.  ``keys`` is ``id, band, bucket``.

    In each round, rows that come first in all their buckets are kept and the rows they are
    linked to dropped.  The smallest undecided id is always such a row, so every round decides
    some; a chain of links takes half as many rounds as it has rows, other links far fewer.
    """
    bucket = ["band", "bucket"]
    undecided, kept = keys.select(id_col, *bucket), None
    while True:
        undecided = undecided.checkpoint()
        if kept is not None and undecided.isEmpty():
            return kept
        # Stored, so that the join shuffles both sides and a hot bucket's rows can be split.
        least = undecided.groupBy(*bucket).agg(F.min(id_col).alias("_first")).checkpoint()
        leads = undecided.join(least, bucket).groupBy(id_col).agg(F.min(F.col(id_col) == F.col("_first")).alias("_leads"))
        now = leads.where("_leads").select(id_col).checkpoint()
        taken = least.join(now, F.col("_first") == now[id_col], "left_semi").select(*bucket)
        linked = undecided.join(taken, bucket, "left_semi").select(id_col).distinct()
        undecided = undecided.join(linked, id_col, "left_anti")
        kept = now if kept is None else kept.union(now)


def duplicate_ids(components: DataFrame, out_col: str = "dedup_id") -> DataFrame:
    """Every member of each component except its smallest id (the one that stays)."""
    return components.where(F.col("node") != F.col("group_id")).select(F.col("node").alias(out_col))


def remove_ids(corpus: DataFrame, ids: DataFrame, corpus_col: str, ids_col: str) -> DataFrame:
    """Rows of ``corpus`` whose id is not listed in ``ids``; multiplicity is kept."""
    listed = ids.select(F.col(ids_col).alias(corpus_col)).where(F.col(corpus_col).isNotNull())
    return corpus.join(listed, corpus_col, "left_anti").select(*corpus.columns)


def signature_agreement(left: Column, right: Column) -> Column:
    """Share of positions where two equal-length signatures agree."""
    same = F.zip_with(left, right, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) / F.size(left)
