"""Sharding by a hierarchical weighted hash tree.

A row descends region, rack and shard.  At each level every child draws -ln(u) / weight, with u
a hash of the row's key and the child, and the smallest draw wins.  A child's draw depends on
nothing but itself, so when weights change, rows move only into or out of the subtrees whose
weights changed.  A shard that is added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soliloquy.llm.tables import Stages, number_within


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def topology(shards: int, per_rack: int = 4, racks: int = 3) -> list[Shard]:
    """Equal shards in racks, and racks in regions."""
    return [Shard(i, i // (per_rack * racks), i // per_rack) for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, as a region of its own."""
    last = lambda of: max(getattr(s, of) for s in tree) + 1
    return [*tree, Shard(last("number"), last("region"), last("rack"), weight)]


def reweighted(tree: list[Shard], number: int, weight: float) -> list[Shard]:
    return [replace(s, weight=weight) if s.number == number else s for s in tree]


def _winner(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest draw."""
    def draw(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child"))

    draws = [draw(child, weight) for child, weight in sorted(children.items()) if weight > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _by_parent(parent: Column, of: dict[int, Column]) -> Column:
    chosen = None
    for number, winner in sorted(of.items()):
        chosen = F.when(parent == number, winner) if chosen is None else chosen.when(parent == number, winner)
    return chosen


def _weights(tree: list[Shard], level: str, parent: str | None = None) -> dict:
    found: dict = {}
    for shard in tree:
        if shard.weight > 0:
            inside = found.setdefault(getattr(shard, parent) if parent else None, {})
            inside[getattr(shard, level)] = inside.get(getattr(shard, level), 0.0) + shard.weight
    return found


def with_shard(df: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """Add ``name``: the shard that ``key`` descends to.  Rows with a null key share one shard."""
    region = df.withColumn("_region", _winner(F.col(key), "region", _weights(tree, "region")[None]))
    racks = {r: _winner(F.col(key), "rack", inside) for r, inside in _weights(tree, "rack", "region").items()}
    rack = region.withColumn("_rack", _by_parent(F.col("_region"), racks))
    shards = {r: _winner(F.col(key), "shard", inside) for r, inside in _weights(tree, "number", "rack").items()}
    return rack.withColumn(name, _by_parent(F.col("_rack"), shards).cast("int")).drop("_region", "_rack")


def assign(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Place documents (doc_id, text): doc_id, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` a gapless number within the shard, and
    ``grown_shard`` the shard once ``grown(tree)`` is in use.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = with_shard(with_shard(narrow, "doc_id", tree), "doc_id", grown(tree), "grown_shard")
    stored = Stages(docs.sparkSession, "sharding").save(placed, "placed")
    return number_within(stored, "shard", ["doc_id", "text_crc32", "size"], "slot")
