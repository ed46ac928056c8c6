"""Per-release reports and release-scoped deduplication, against brute force."""

import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from soliloquy.functions import cleaning as C
from soliloquy.plans import cleaning, dedup
from soliloquy.plans.tables import TURNS_SCHEMA


def _turns(spark, rows):
    """Turn-table rows from ``(year, line_id, content)``."""
    data = [
        (f"subs-es-{y}-line-{i}", text, ("SUBS ES", y, f"v{y}/mono/es.txt.gz"), i, "es.txt.gz")
        for y, i, text in rows
    ]
    return spark.createDataFrame(data, TURNS_SCHEMA)


def test_length_outliers_match_exact_percentile(spark):
    rng = random.Random(11)
    rows = []
    for year, n in (("2013", 300), ("2016", 57), ("2018", 1)):
        for i in range(n):
            rows.append((year, i, "palabra " * rng.randint(1, 400)))
    # Odd rows: markup the cleaner removes, and a turn that cleans to nothing.
    rows += [("2016", 1000, "<i>" + "x" * 5000 + "</i>"), ("2016", 1001, "[ ]"), ("2013", 1002, "12:30")]
    turns = _turns(spark, rows)
    got = cleaning.length_outliers(turns).collect()

    lengths = {}
    sized = turns.select(F.col("metadata.year").alias("y"), F.length(C.clean_text(F.col("content"))).alias("n"))
    for r in sized.collect():
        lengths.setdefault(r.y, []).append(r.n)
    want = set()
    for year, values in lengths.items():
        ordered = sorted(values)
        # The smallest value with at least 99% of the values at or below it.
        threshold = ordered[max(0, math.ceil(0.99 * len(ordered)) - 1)]
        for r in turns.where(F.col("metadata.year") == year).select(
            "document_ref", F.length(C.clean_text(F.col("content"))).alias("n")
        ).collect():
            if r.n > threshold:
                want.add((r.document_ref, year, threshold))
    assert {(r.document_ref, r.year, r.threshold_chars) for r in got} == want
    assert all(r.chars > r.threshold_chars for r in got)
    assert {r.release_turns for r in got if r.year == "2016"} <= {59}


def _texts(rng, n_words):
    words = ["casa", "perro", "luz", "mar", "sol", "cielo", "tierra", "agua", "fuego", "viento", "noche"]
    return " ".join(rng.choice(words) for _ in range(n_words))


def _corpus(spark):
    rng = random.Random(5)
    shared = _texts(rng, 150)
    near = shared.split()
    near[70] = "distinto"
    rows = [
        # The same text in three releases, and twice inside 2016.
        ("2013", 4, shared),
        ("2016", 9, shared),
        ("2016", 2, shared),
        ("2018", 1, shared),
        # A one-word change inside 2018.
        ("2018", 30, " ".join(near)),
        # Unrelated texts, one per release.
        ("2013", 7, _texts(rng, 150)),
        ("2016", 3, _texts(rng, 150)),
        ("2018", 8, _texts(rng, 150)),
    ]
    data = [(f"subs-es-{y}-line-{i}", t, ("SUBS ES", y, "f"), i, "f") for y, i, t in rows]
    return spark.createDataFrame(data, TURNS_SCHEMA)


def _refs(df):
    return sorted(r.document_ref for r in df.select("document_ref").collect())


def test_within_release_equals_each_release_alone(spark):
    corpus = _corpus(spark)
    work = tempfile.mkdtemp(prefix="within-", dir=spark.conf.get("spark.checkpoint.dir"))
    scoped = dedup.deduplicate(corpus, os.path.join(work, "all"), within_release=True).final
    alone = []
    for year in ("2013", "2016", "2018"):
        part = corpus.where(F.col("metadata.year") == year)
        alone += _refs(dedup.deduplicate(part, os.path.join(work, year)).final)
    assert _refs(scoped) == sorted(alone)
    assert "subs-es-2016-line-9" not in _refs(scoped)
    assert {"subs-es-2013-line-4", "subs-es-2016-line-2", "subs-es-2018-line-1"} <= set(_refs(scoped))


def test_cross_release_keeps_a_subset_of_within_release(spark):
    corpus = _corpus(spark)
    work = tempfile.mkdtemp(prefix="cross-", dir=spark.conf.get("spark.checkpoint.dir"))
    scoped = set(_refs(dedup.deduplicate(corpus, os.path.join(work, "in"), within_release=True).final))
    crossed = set(_refs(dedup.deduplicate(corpus, os.path.join(work, "across")).final))
    assert crossed < scoped
    assert "subs-es-2013-line-4" in crossed and "subs-es-2016-line-2" not in crossed
