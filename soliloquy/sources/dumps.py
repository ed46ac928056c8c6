"""Sources of dump lines: landed line tables and raw text dump files.

Both produce the same *lines* table, ``source_file STRING, line_uid BIGINT, text STRING``,
one row per line of a dump file, where ordering one file's rows by ``line_uid`` gives
the file's line order.  Everything downstream (numbering, turn splitting) works on that
table, so a dump can come from landed shards or from files with no change to the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soliloquy.operators.ranking import running_totals

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_uid", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("subtitle_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

#: The longest start of a line that is well-formed UTF-8, with each byte read as one character.
WELL_FORMED = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|\xED[\x80-\x9F][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|\xF4[\x80-\x8F][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3})*+"
)

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def lines_from_landed(dump_lines: DataFrame) -> DataFrame:
    """Distinct landed lines: a shard that landed twice counts once.

    Repeated rows are identical in every column, so keeping one row per
    ``(source_file, line_uid)`` is the same as keeping one per ``line_uid``; the wider key
    leaves the table hash-partitioned the way the later joins want it.
    """
    return dump_lines.select("source_file", "line_uid", "text").dropDuplicates(
        ["source_file", "line_uid"]
    )


def fail_on_invalid_utf8(lines: DataFrame, column: str = "text") -> DataFrame:
    """Raise inside the job when a line is not valid UTF-8 instead of passing it on."""
    c = F.col(column)
    checked = F.when(
        c.isNull() | F.is_valid_utf8(c), c
    ).otherwise(F.raise_error(F.concat(F.lit("invalid UTF-8 in "), F.col("source_file"))))
    return lines.withColumn(column, checked.cast("string"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not valid UTF-8: line_uid, source_file, line_no, bad_byte.

    ``line_no`` is the line's place in its file, from 1, and ``bad_byte`` the place in the line,
    from 0, of the first byte that belongs to no well-formed character.  Takes lines as read,
    for example by ``read_dump_files`` with ``check=False``.
    """
    text = F.col("text")
    good = F.regexp_extract(F.decode(text.cast("binary"), "ISO-8859-1"), WELL_FORMED, 0)
    bad_byte = F.when(~F.is_valid_utf8(text), F.length(good)).cast("long")
    checked = lines.select("source_file", "line_uid", bad_byte.alias("bad_byte")).dropDuplicates(["source_file", "line_uid"])
    numbered = running_totals(checked, ["source_file"], "line_uid")
    return numbered.where("bad_byte is not null").select("line_uid", "source_file", F.col("rank").alias("line_no"), "bad_byte")


def _path_below(spark: SparkSession, root: str, uri: Column) -> Column:
    """The part of a file's URI below ``root``, decoded.

    Spark reports encoded URIs with scheme and host, while ``root`` may have neither, so both are
    reduced to their decoded paths.  A file elsewhere raises an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = system.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # In a URI's path a plus sign is itself, not a space.
    decoded = F.url_decode(F.replace(F.regexp_replace(uri, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.when(F.startswith(decoded, F.lit(above)), F.substring(decoded, F.lit(len(above) + 1), F.length(decoded))).otherwise(
        F.raise_error(F.concat(F.lit("file outside the dump folder: "), uri)).cast("string")
    )


def read_dump_files(
    spark: SparkSession, root: str, relative_paths: Sequence[str] | None = None, check: bool = True
) -> DataFrame:
    """Read raw dump files under ``root`` as a lines table.

    gzip and plain text are read alike (the codec follows the extension; a gzip file is
    one task, a plain file is split).  LF, CR LF and lone CR all end a line, which is
    the line-end normalization of a text read.  ``source_file`` is the path relative to
    ``root`` (for example ``v2016/mono/es.txt.gz``), and ``line_uid`` the 1-based line
    number in its file, computed without sending a file to one task: each split counts
    its lines, a running sum over the splits of a file gives each split's offset, and
    the small offset table is joined back.  A line that is not valid UTF-8 raises an error,
    unless ``check`` is off.
    """
    root = root.rstrip("/")
    if relative_paths is None:
        paths = [root]
        reader = spark.read.option("recursiveFileLookup", "true")
    else:
        paths = [f"{root}/{p}" for p in relative_paths]
        reader = spark.read
    raw = reader.schema(TEXT_SCHEMA).text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("text"),
    )
    splits = raw.groupBy("path", "split_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    by_file = Window.partitionBy("path").orderBy("split_start")
    # The path below the folder is worked out once per split, not for each line.
    offsets = splits.select(
        "path",
        "split_start",
        "first_pos",
        F.when(F.col("n") > 0, _path_below(spark, root, F.col("path"))).alias("source_file"),
        (F.sum("n").over(by_file) - F.col("n")).alias("before"),
    )
    # One row per input split; the optimizer broadcasts it when its measured size allows.
    numbered = raw.join(offsets, ["path", "split_start"]).select(
        "source_file",
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).alias("line_uid"),
        "text",
    )
    return fail_on_invalid_utf8(numbered) if check else numbered
