"""Running counts and sums over ordered groups, without sending a group to one task.

A window ``partitionBy(group).orderBy(key)`` puts a whole group into one task, which fails
when one file or one release year holds a large share of the rows.  Here rows are
range-partitioned on ``(group, key)`` into ordered blocks; every block is summed; a running
sum over the small block table gives each block's starting offset, and a window inside each
block, bounded by the block size, finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soliloquy.session import checkpoint_dir


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks is not None:
        return max(1, int(blocks))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    sums: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based row position in its group by ``order``), ``group_rows``
    (rows in the group) and, for each column ``c`` in ``sums``, ``c_before``: the sum of
    ``c`` over the rows of the group that come earlier.

    ``order`` must be unique within a group.  The result keeps every input column.
    """
    group = list(group)
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_block_count(df, blocks), *group, order)
        .withColumn("_block", F.spark_partition_id())
        # Range boundaries come from a sample, so both branches below must read one
        # materialized result: the checkpointed RDD fixes the partitioner once, and its
        # files cut the lineage after the first use.
        .checkpoint(eager=False)
    )
    block_aggs = [F.count(F.lit(1)).alias("_bn")] + [F.sum(c).alias(f"_b_{c}") for c in sums]
    per_block = ranged.groupBy(*group, "_block").agg(*block_aggs)
    upto = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    block_base = per_block.select(
        *group,
        "_block",
        (F.sum("_bn").over(upto) - F.col("_bn")).alias("_rank_base"),
        F.sum("_bn").over(whole).alias("group_rows"),
        *[(F.sum(f"_b_{c}").over(upto) - F.col(f"_b_{c}")).alias(f"_base_{c}") for c in sums],
    )
    in_block = Window.partitionBy(*group, "_block").orderBy(order)
    in_block_upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*",
        F.row_number().over(in_block).alias("_rn"),
        *[(F.sum(c).over(in_block_upto) - F.col(c)).alias(f"_l_{c}") for c in sums],
    )
    # At most one block_base row per (group, block): bounded by the block count plus the
    # group count, so it is broadcast.
    joined = local.join(F.broadcast(block_base), [*group, "_block"])
    extra = [
        (F.col("_rank_base") + F.col("_rn")).cast("long").alias("rank"),
        F.col("group_rows").cast("long").alias("group_rows"),
        *[(F.col(f"_base_{c}") + F.col(f"_l_{c}")).cast("long").alias(f"{c}_before") for c in sums],
    ]
    return joined.select(*[F.col(c) for c in df.columns], *extra)
