"""A corpus grown release by release has the groups of one search over all rows."""

import random

import pytest
from pyspark.sql import functions as F

from soliloquy.operators import dedup as D
from soliloquy.plans import dedup, growth

TURNS = "document_ref string, content string, metadata struct<family:string,year:string,source_file:string>, line_id long, file_name string, word_count long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of three releases with chains of near copies that run across them."""
    draw, texts, rows = random.Random(3), [], []
    for year in ("2013", "2016", "2018"):
        for line in range(40):
            words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
            if texts and draw.random() < 0.5:
                words = draw.choice(texts).split()
                words[draw.randrange(len(words))] = "otra"
            texts.append(" ".join(words))
            rows.append((f"subs-{year}-line-{line}", texts[-1], ("SUBS", year, "f"), line, "f", 60))
    return spark.createDataFrame(rows, TURNS).repartition(4).cache()


def partition_of(grown):
    return sorted((r.group_ref, r.group_rows) for r in grown.collect())


def test_groups_equal_one_search_over_all(spark, corpus, tmp_path):
    with_id = D.assign_dedup_id(corpus)
    whole = dedup.with_groups(with_id, dedup.components_of(with_id)).groupBy("group_id").agg(F.min("document_ref"), F.count("*")).collect()
    want = sorted((r[1], r[2]) for r in whole)
    assert len(want) < 100 and max(n for _, n in want) > 3
    year = lambda y: corpus.where(F.col("metadata.year") == y)
    for at, order in enumerate([("2013", "2016", "2016", "2018"), ("2018", "2013", "2016")]):
        for y in order:
            growth.add_release(f"{tmp_path}/{at}", year(y))
        grown = growth.grown_corpus(spark, f"{tmp_path}/{at}")
        assert partition_of(grown) == want
        kept = {r.document_ref: r for r in grown.collect()}
        assert len(kept) == len(want) == len({r.content for r in kept.values()})
        # The kept row is the first of its group, so of its earliest release.
        assert all(ref == r.group_ref or r.metadata.year == r.group_ref[5:9] for ref, r in kept.items())
        assert grown.columns == [*corpus.columns, "group_ref", "group_rows"]


def test_only_the_added_release_is_signed(spark, corpus, tmp_path, monkeypatch):
    signed, real = [], D.minhash_signatures

    def counted(df, *args, **options):
        signed.append({r[0] for r in df.select("metadata.year").distinct().collect()})
        return real(df, *args, **options)

    monkeypatch.setattr(D, "minhash_signatures", counted)
    for y in ("2013", "2016"):
        growth.add_release(f"{tmp_path}/c", corpus.where(F.col("metadata.year") == y))
    assert signed == [{"2013"}, {"2016"}]


def test_a_failed_addition_leaves_the_corpus(spark, corpus, tmp_path):
    path = f"{tmp_path}/c"
    growth.add_release(path, corpus.where("metadata.year = '2013'"))
    before = partition_of(growth.grown_corpus(spark, path))
    broken = corpus.where("metadata.year = '2016'").withColumn("content", F.when(F.col("line_id") == 7, F.raise_error(F.lit("lost")).cast("string")).otherwise(F.col("content")))
    with pytest.raises(Exception, match="lost"):
        growth.add_release(path, broken)
    assert partition_of(growth.grown_corpus(spark, path)) == before
    with pytest.raises(ValueError, match="built with"):
        growth.add_release(path, corpus, dedup.LshParameters(seed=7))
