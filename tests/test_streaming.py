"""Streams end with the batch result, survive a restart, and ignore repeated rows."""

import os
import random
import tempfile

import pytest

from soliloquy.plans import tables
from soliloquy.plans.extraction import dump_turns, merge_turns
from soliloquy.operators.dedup import first_unlinked
from soliloquy.plans.stages import replace_table, restore_table, write_table
from tests.reference import normalize


def _shards(spark, df, folder, n, order):
    df.repartitionByRange(n, order).sortWithinPartitions(order).write.parquet(folder)
    return folder


def test_append_is_idempotent(spark, data_root):
    root = f"{data_root}/sf0.001"
    path = f"{tempfile.mkdtemp(prefix='append-')}/turns"
    write_table(tables.saved_turns(spark, root), path)
    new = dump_turns(spark, root)
    once = normalize(replace_table(merge_turns(spark.read.parquet(path), new), path).collect())
    twice = normalize(replace_table(merge_turns(spark.read.parquet(path), new), path).collect())
    assert once == twice
    refs = [r[0] for r in once]
    assert len(refs) == len(set(refs))


def test_a_table_set_aside_by_an_interrupted_run_is_restored(spark):
    path = f"{tempfile.mkdtemp(prefix='restore-')}/turns"
    write_table(spark.range(3), path)
    restore_table(spark, path)
    assert spark.read.parquet(path).count() == 3
    os.rename(path, f"{path}.previous-0123456789ab")  # where a run stops between its renames
    restore_table(spark, path)
    assert spark.read.parquet(path).count() == 3


def _one_at_a_time(keys):
    kept, taken = [], set()
    for row, buckets in sorted(keys.items()):
        if not taken & buckets:
            kept.append(row)
            taken |= buckets
    return kept


@pytest.mark.parametrize("seed", [0, 1])
def test_first_unlinked_equals_arrivals_one_at_a_time(spark, seed):
    draw = random.Random(seed)
    keys = {i: {(b, draw.randrange(25)) for b in range(3)} for i in range(60)}
    keys |= {100 + i: {(0, 1000 + i), (1, 1001 + i) if i % 2 else (0, 1001 + i)} for i in range(6)}
    rows = [(i, band, bucket) for i, held in keys.items() for band, bucket in held]
    df = spark.createDataFrame(rows, "id long, band int, bucket long")
    assert sorted(r.id for r in first_unlinked(df, "id").collect()) == _one_at_a_time(keys)
    assert first_unlinked(df.where("id < 0"), "id").collect() == []
