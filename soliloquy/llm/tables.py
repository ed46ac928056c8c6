"""Reading the training-data tables, and joins and numbering that hold for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

#: Rows (of a few numbers each) up to which a table is sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Whole texts that are sent to Python at a time.
TEXTS_PER_BATCH = 1_000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Stages:
    """Stage tables of one run, in a new folder that all executors share."""

    def __init__(self, spark: SparkSession, name: str):
        self._folder = run_dir(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back: lost executors and reuse don't compute it again."""
        return write_table(df, f"{self._folder}/{name}")

    def save_from_texts(self, df: DataFrame, name: str) -> DataFrame:
        """``save`` for a table that Python makes of whole texts.  They are sent in small batches, as both
        the JVM and the Python worker hold a batch in memory."""
        conf = df.sparkSession.conf
        before = int(conf.get(_BATCH_KEY))
        conf.set(_BATCH_KEY, min(before, TEXTS_PER_BATCH) if before > 0 else TEXTS_PER_BATCH)
        try:
            return self.save(df, name)
        finally:
            conf.set(_BATCH_KEY, before)


def sliced(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Arrow batches in parts of a few rows, so that what a task makes of them stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def arrow_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of a few rows, so that few texts are held as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``rows`` rows, else with a hint for a
    shuffle join.  It is counted, so it should be a stored table."""
    few = small.limit(rows + 1).count() <= rows
    return F.broadcast(small) if few else small.hint("merge")


def number_within(df: DataFrame, group: str, ties: Sequence[str], name: str, rows_per_block: int = 50_000) -> DataFrame:
    """Add ``name``: a gapless number from 0 for the rows of each ``group`` value.

    Rows are dealt by a hash of ``ties`` into blocks; each group and block is numbered by
    itself and starts where the blocks before it end, so a group that holds most rows is
    spread over many tasks.  ``df`` is read twice and should be a stored table.
    """
    blocks = df.count() // rows_per_block + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*ties), F.lit(blocks)))
    counts = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("_group"), F.col("_block").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(group, "_block").orderBy(*ties)
    numbered = dealt.withColumn("_own", F.row_number().over(own) - 1)
    joined = numbered.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_start") + F.col("_own")).cast("long").alias(name))
