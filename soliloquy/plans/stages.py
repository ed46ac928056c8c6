"""Stage tables: Parquet written between the jobs of a run.

Writing a stage and reading it back cuts lineage (a lost executor recomputes from the
table, not from the raw dumps) and lets a later run start from a named table.  A table
is only reused when the caller names it; an existing folder is never taken as proof that
a stage ran, because writes use ``errorifexists``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or file is at ``path``."""
    fs, target = _fs(spark, path)
    return fs.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder; nothing if there is no such folder."""
    fs, target = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(target)] if fs.exists(target) else []


def move_into_place(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a finished folder to ``path``, which must not exist."""
    fs, target = _fs(spark, path)
    if fs.exists(target) or not fs.rename(_fs(spark, staged)[1], target):
        raise RuntimeError(f"could not move {staged} to {path}")


def restore_table(spark: SparkSession, path: str) -> None:
    """Put the latest set-aside version back if ``path`` has no table.

    That is how a run leaves it that ends between the two renames of ``replace_table``.
    """
    fs, target = _fs(spark, path.rstrip("/"))
    if fs.exists(target) or not fs.exists(target.getParent()):
        return
    aside = [f for f in fs.listStatus(target.getParent()) if f.getPath().getName().startswith(f"{target.getName()}.previous-")]
    if aside:
        latest = max(aside, key=lambda f: f.getModificationTime()).getPath()
        if not fs.rename(latest, target):
            raise RuntimeError(f"could not restore {path} from {latest}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in place of the table at ``path``, which ``df`` may read.

    The new version is written next to the old one and then renamed over it, so readers
    never see a half-written table.  The old version is moved aside, not deleted: it may
    be an input the caller still owns.  A run that ends between the two renames leaves no
    table at ``path``; ``restore_table`` brings the old version back.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}.next-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged)
    fs, target = _fs(spark, path)
    _, staged_path = _fs(spark, staged)
    if fs.exists(target):
        _, aside = _fs(spark, f"{path.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")
        if not fs.rename(target, aside):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(staged_path, target):
        raise RuntimeError(f"could not move the new version into {path}")
    return spark.read.schema(df.schema).parquet(path)
