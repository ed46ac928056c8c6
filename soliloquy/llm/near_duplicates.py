"""Near-duplicate documents: many universal hash minima, banding, verified links, components.

Documents with the same shingle set are one node, so thousands of plain copies cost no more
than one.  Nodes that agree in all minima of a band share a bucket.  A bucket of a few nodes
gives all its pairs.  In a large one (a text copied and edited thousands of times) the pairs
would be its square, and links to one hub alone would miss some.  There, pairs come from

* shingles that few of these nodes hold (a shared edit), and
* links to a hub, the member with the smallest share of such rare shingles.

Two nodes that no rare shingle joined can only overlap in their other shingles.  The pairs
that this bound leaves open between different components are then tested too, so large
buckets lose no link.  Every link is tested on signatures and then on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.components import connected_components
from soliloquy.llm.shingles import MinHash, shingle_set
from soliloquy.llm.tables import Stages, arrow_slices, sized

WIDTH = 5
PERCENT = 80
ROWS_PER_BAND = 6
#: Chance that banding misses a pair of exactly the wanted similarity.
MISS = 1e-6
SEED = 20_011
#: Buckets up to this size give all pairs; shingles held by as many nodes count as rare.
FEW = 8


def minhash_for(percent: int, rows: int = ROWS_PER_BAND) -> MinHash:
    """As many bands as keep the chance of missing a pair at ``percent`` below ``MISS``."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** rows))
    return MinHash(bands, rows, SEED)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = minhash_for(percent)
        for batch in arrow_slices(batches):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([family.band_keys(family.signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = minhash_for(percent)
        for batch in arrow_slices(batches):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            held = [i for i, s in enumerate(sets) if len(s)]
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("doc_id").take(pa.array(held, pa.int64())),
                "size": pa.array([len(sets[i]) for i in held], pa.int64()),
                "shingles": pa.array([sets[i].view(np.int64) for i in held], pa.list_(pa.int64())),
                "minima": pa.array([family.signature(sets[i]).view(np.int32) for i in held], pa.list_(pa.int32())),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "node long, size long, shingles array<long>, minima array<int>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets reach the similarity."""
    near = percent / 100

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for u, v, own, other in zip(batch.u_minima, batch.v_minima, batch.u_set, batch.v_set):
                # Six standard deviations below the wanted share of equal minima.
                floor = near - 6 * math.sqrt(near * (1 - near) / len(u))
                if np.count_nonzero(u == v) < floor * len(u):
                    linked.append(False)
                    continue
                both = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(own) + len(other) - both))
            yield batch.loc[linked, ["u", "v"]]

    of = lambda side: sets.select(F.col("node").alias(side), F.col("minima").alias(f"{side}_minima"), F.col("shingles").alias(f"{side}_set"))
    return pairs.join(of("u"), "u").join(of("v"), "v").mapInPandas(verify, "u long, v long")


def _pairs(rows: DataFrame, key: str) -> DataFrame:
    """All pairs u < v of rows with the same key; the caller bounds the rows of a key."""
    left, right = rows.select(key, F.col("node").alias("u")), rows.select(key, F.col("node").alias("v"))
    return left.join(right, key).where("u < v").select("u", "v")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of at
    least ``percent``/100, directly or through others.

    Returns, for each row, doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (doc_id = component_id).  Null texts and texts without words have no
    shingles and form no group.  Rows with the same doc_id count as one document.  A row
    without doc_id is returned as kept with a null component_id.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    sketches = stages.save_from_texts(_sketches(docs, width, percent), "sketches")
    nodes = stages.save(
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
        "nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = stages.save(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "buckets")
    members = stages.save(banded.join(buckets, "bucket"), "members")

    wanted = stages.save(members.select("node").distinct(), "wanted")
    near_docs = docs.join(sized(wanted.withColumnRenamed("node", "doc_id")), "doc_id", "left_semi")
    sets = stages.save_from_texts(_full_sets(near_docs, width, percent), "sets")

    large = members.where(F.col("held") > FEW)
    shingles = sets.join(large.select("node").distinct(), "node", "left_semi").select("node", "size", F.explode("shingles").alias("shingle"))
    rare = stages.save(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("by")).where(F.col("by") <= FEW), "rare")
    rarely = stages.save(shingles.join(rare, "shingle"), "rarely")
    own = rarely.groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    common = stages.save(
        large.join(sets.select("node", "size"), "node").join(own, "node", "left")
        .select("bucket", "node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")),
        "common",
    )
    hubs = stages.save(common.groupBy("bucket").agg(F.max(F.struct(F.col("common") / F.col("size"), -F.col("node"))).alias("best"))
                       .select("bucket", (-F.col("best.col2")).alias("hub")), "hubs")
    # Shared shingles that are not rare are at most the smaller `common`; a link needs this many.
    reach = lambda a, b: F.least(f"{a}.common", f"{b}.common") * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))

    tested = stages.save(
        _pairs(members.where(F.col("held") <= FEW), "bucket")
        .union(_pairs(rarely.where("by > 1"), "shingle"))
        .union(common.join(hubs, "bucket").where("node != hub").select(F.least("node", "hub"), F.greatest("node", "hub")))
        .distinct(),
        "tested",
    )
    links = stages.save(_links(tested, sets, percent), "links")
    groups = stages.save(connected_components(links), "groups")

    named = lambda rows, key: rows.join(groups.withColumnRenamed("node", key), key, "left").withColumn("component", F.coalesce("component", key))
    within = common.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # one per band at most
    placed = stages.save(
        named(common.where(F.col("common") * 100 >= percent * F.col("size")), "node").join(within, "node")
        .join(named(hubs, "hub").select("bucket", F.col("component").alias("main")), "bucket"),
        "placed",
    )
    # A pair is looked at in one bucket only, however many the two nodes share.
    first_shared = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")
    outside = placed.where("component != main").alias("a").join(placed.alias("b"), F.col("a.bucket") == F.col("b.bucket"))
    open_pairs = (
        outside.where((F.col("a.component") != F.col("b.component")) & reach("a", "b") & first_shared)
        .select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct()
        .join(tested, ["u", "v"], "left_anti")
    )
    late = stages.save(_links(open_pairs, sets, percent), "late-links")
    if not late.isEmpty():
        groups = stages.save(connected_components(links.union(late)), "all-groups")

    named_nodes = nodes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(named_nodes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
