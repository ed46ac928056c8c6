"""A deduplicated corpus that grows by one release at a time.

The corpus is a folder of additions, each a folder of its own that is never changed:

* ``rows``: the monologues of that release that were kept, with their ``dedup_id``
* ``members``: the ids of all its monologues, so that a release added twice changes nothing
* ``buckets``: the LSH buckets it was the first to have, each with the group that holds it
* ``groups``: every group of the corpus so far, with its smallest ref and its number of rows
* ``merged``: each group that has become part of another one, with that group

An addition signs its own monologues only.  Their buckets are looked up among the stored ones,
which links them to groups, and components are searched among the new rows and those groups.  So
older texts are neither read nor compared again.  A group is named by its smallest id, which is
also the row that is kept: the earliest turn of the earliest release.

An addition is written beside the others and renamed when it is whole.  A run that fails leaves a
folder that is not part of the corpus.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.operators import dedup as D
from soliloquy.plans.dedup import LshParameters
from soliloquy.plans.extraction import dump_turns
from soliloquy.plans.language import clean_and_identify, fitted_model
from soliloquy.plans.stages import folder_names, move_into_place, write_table
from soliloquy.session import run_dir

_NUMBER = "addition-"


def _additions(spark: SparkSession, corpus: str) -> list[str]:
    """The folders of the additions, oldest first."""
    return [f"{corpus}/{name}" for name in sorted(folder_names(spark, corpus)) if name.startswith(_NUMBER)]


def _stored(spark: SparkSession, additions: list[str], table: str) -> DataFrame:
    """A table of several additions as one; columns that a later release has not are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.read.parquet(f"{a}/{table}") for a in additions])


def _check_parameters(spark: SparkSession, additions: list[str], lsh: LshParameters) -> None:
    for folder in additions[:1]:
        used = spark.read.parquet(f"{folder}/parameters").first().asDict()
        if used != asdict(lsh):
            raise ValueError(f"the corpus was built with {used}; its buckets can't be compared with those of {asdict(lsh)}")


def add_release(corpus: str, monologues: DataFrame, lsh: LshParameters | None = None) -> None:
    """Add monologues (turn columns with cleaned ``content``) to the corpus in the folder ``corpus``.

    Rows whose release year and turn number the corpus has are left out.  The first addition
    creates the corpus; later ones must use its parameters.  Additions must not run at the same time.
    """
    spark, lsh = monologues.sparkSession, lsh or LshParameters()
    corpus = corpus.rstrip("/")
    before = _additions(spark, corpus)
    _check_parameters(spark, before, lsh)
    out = f"{corpus}/unfinished-{uuid.uuid4().hex[:12]}"

    rows = monologues.withColumn("dedup_id", D.dedup_id(F.col("metadata.year"), F.col("line_id"))).dropDuplicates(["dedup_id"])
    if before:
        rows = rows.join(_stored(spark, before, "members"), "dedup_id", "left_anti")
    rows = write_table(rows, f"{out}/new-rows")
    signatures = D.minhash_signatures(rows, "dedup_id", "content", lsh.bands * lsh.rows_per_band, lsh.shingle_chars, lsh.seed)
    keys = write_table(D.band_keys(signatures, "dedup_id", lsh.bands, lsh.rows_per_band), f"{out}/keys")
    links = D.candidate_edges(keys, "dedup_id")
    bucket = ["band", "bucket"]
    if before:
        merged = spark.read.parquet(f"{before[-1]}/merged")
        known = _stored(spark, before, "buckets").join(merged, "group_id", "left").select(*bucket, F.coalesce("into", "group_id").alias("group_id"))
        # The index has each bucket once, so a bucket that many new rows share is split by the join.
        met = write_table(keys.join(known.hint("merge"), bucket), f"{out}/met")
        links = links.union(met.select(F.greatest("dedup_id", "group_id"), F.least("dedup_id", "group_id")).distinct())
        new_keys = keys.join(met.select(*bucket).distinct().hint("merge"), bucket, "left_anti")
    else:
        new_keys = keys
    components = write_table(D.connected_components(links), f"{out}/components").select(F.col("node").alias("id"), F.col("group_id").alias("joined"))

    def regrouped(table: DataFrame, column: str) -> DataFrame:
        """``table`` with the group that ``column`` is in now."""
        return table.join(components, table[column] == components["id"], "left").withColumn("group", F.coalesce("joined", column)).drop("id", "joined")

    placed = write_table(regrouped(rows.select("dedup_id", "document_ref"), "dedup_id"), f"{out}/placed")
    groups = placed.select("group", F.col("document_ref").alias("group_ref"), F.lit(1).cast("long").alias("group_rows"))
    changed = None
    if before:
        old = spark.read.parquet(f"{before[-1]}/groups")
        moved = write_table(regrouped(old, "group_id"), f"{out}/old-groups")
        groups = groups.union(moved.select("group", "group_ref", "group_rows"))
        changed = moved.where("group != group_id").select("group_id", F.col("group").alias("into"))
        earlier = regrouped(merged, "into").select("group_id", F.col("group").alias("into"))
        changed = changed.union(earlier)
    write_table(groups.groupBy(F.col("group").alias("group_id")).agg(F.min("group_ref").alias("group_ref"), F.sum("group_rows").alias("group_rows")), f"{out}/groups")
    write_table(changed if changed is not None else spark.createDataFrame([], "group_id long, into long"), f"{out}/merged")
    write_table(regrouped(new_keys, "dedup_id").groupBy(*bucket).agg(F.min("group").alias("group_id")), f"{out}/buckets")
    write_table(rows.join(placed.where("group = dedup_id").select("dedup_id"), "dedup_id", "left_semi"), f"{out}/rows")
    write_table(placed.select("dedup_id"), f"{out}/members")
    write_table(spark.createDataFrame([tuple(asdict(lsh).values())], list(asdict(lsh))), f"{out}/parameters")
    move_into_place(spark, out, f"{corpus}/{_NUMBER}{len(before) + 1:06d}")


def grown_corpus(spark: SparkSession, corpus: str) -> DataFrame:
    """One row per group: the kept monologue with its columns, ``group_ref`` and ``group_rows``."""
    additions = _additions(spark, corpus.rstrip("/"))
    if not additions:
        raise ValueError(f"no corpus at {corpus}")
    rows = _stored(spark, additions, "rows")
    groups = spark.read.parquet(f"{additions[-1]}/groups").withColumnRenamed("group_id", "dedup_id")
    return rows.join(groups, "dedup_id").drop("dedup_id")


def add_release_to_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The monologues of all releases as a corpus that was grown release by release."""
    run = run_dir(spark, "growing-corpus")
    mono = write_table(clean_and_identify(spark, dump_turns(spark, root), fitted_model(spark, root)), f"{run}/monologues")
    for year in sorted(r[0] for r in mono.select("metadata.year").distinct().collect()):
        add_release(f"{run}/corpus", mono.where(F.col("metadata.year") == year))
    return write_table(grown_corpus(spark, f"{run}/corpus"), f"{run}/published")
