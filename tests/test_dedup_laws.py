"""Laws of the deduplication jobs over the dumps."""

from pyspark.sql import functions as F

from soliloquy.plans import dedup, language


def test_dedup_laws(spark, sf001):
    mono = language.clean_monologues(spark, sf001)
    final = dedup.dedup_monologues(spark, sf001)
    assert final.subtract(mono).count() == 0
    assert final.select("content").distinct().count() == final.count()
    refs = final.select("document_ref")
    assert refs.distinct().count() == refs.count()
    if mono.count() > 0:
        assert final.count() >= 1


def test_group_sizes_cover_every_row(spark, sf001):
    sizes = dedup.duplicate_group_sizes(spark, sf001)
    covered = sizes.select(F.sum(F.col("size") * F.col("groups"))).first()[0]
    assert covered == dedup.candidates_with_ids(spark, sf001).count()


def test_recall_bands_are_complete(spark, sf001):
    rows = dedup.lsh_recall_check(spark, sf001).orderBy("band_from").collect()
    assert [r.band_from for r in rows] == [0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(0 <= r.linked <= r.pairs for r in rows)
