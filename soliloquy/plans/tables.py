"""Readers for the curation workload's input tables, with explicit schemas.

Every job takes the folder that holds the tables (``{root}/{name}.parquet``), so the same
code runs on any copy of them.  Column pruning and filter pushdown reach the Parquet scan
because the readers only declare the schema and leave projection to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from soliloquy.sources.dumps import DUMP_LINES_SCHEMA

METADATA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TURNS_SCHEMA = T.StructType(
    [
        T.StructField("document_ref", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)

LANGID_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

DROP_LIST_SCHEMA = T.StructType(
    [
        T.StructField("document_ref", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_tag", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("download_url", T.StringType()),
        T.StructField("list_rank", T.IntegerType()),
        T.StructField("codec", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

SCHEMAS = {
    "dump_lines": DUMP_LINES_SCHEMA,
    "saved_turns": TURNS_SCHEMA,
    "langid_samples": LANGID_SCHEMA,
    "drop_list": DROP_LIST_SCHEMA,
    "dump_releases": RELEASES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "dump_lines")


def saved_turns(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "saved_turns")


def langid_samples(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "langid_samples")


def drop_list(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "drop_list")


def dump_releases(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "dump_releases")
