"""Block-wise running counts and sums against a per-group Python loop, with a hot group."""

import random

import pytest

from soliloquy.operators.ranking import running_totals


@pytest.mark.parametrize("blocks", [1, 3, 16])
def test_running_totals_match_python(spark, blocks):
    rng = random.Random(blocks)
    rows = []
    # One group holds most rows, as one huge file or release would; others are tiny or single.
    for group, n in (("hot", 3000), ("small", 7), ("one", 1), ("mid", 300)):
        keys = rng.sample(range(100_000), n)
        rows += [(group, k, rng.randint(0, 5)) for k in keys]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k long, v long").repartition(5)
    got = {
        (r.g, r.k): (r.rank, r.group_rows, r.v_before)
        for r in running_totals(df, ["g"], "k", ["v"], blocks=blocks).collect()
    }
    want = {}
    for group in {g for g, _, _ in rows}:
        ordered = sorted((k, v) for g, k, v in rows if g == group)
        total = 0
        for i, (k, v) in enumerate(ordered):
            want[(group, k)] = (i + 1, len(ordered), total)
            total += v
    assert got == want
