"""Extraction-stage jobs: from landed dump lines to the numbered turn table.

Every job takes ``(spark, root)``, where ``root`` holds the input tables, and returns a
DataFrame.  Jobs whose purpose is a written table write it under a fresh folder of the
session's work folder (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soliloquy.functions.cleaning import has_text, strip_ws
from soliloquy.functions.release import dump_name, year_from_name, year_from_path
from soliloquy.operators import dedup, turns
from soliloquy.operators.custom import extract_records as run_extractor
from soliloquy.operators.ranking import running_totals
from soliloquy.plans import tables
from soliloquy.plans.stages import replace_table, restore_table, table_exists, write_table
from soliloquy.session import run_dir
from soliloquy.sources.dumps import fail_on_invalid_utf8, lines_from_landed
from soliloquy.sources.encoding import restored_lines

PREFIX = "subs-es"
FAMILY = "SUBS ES"


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed lines ``source_file, line_uid, text``."""
    return lines_from_landed(tables.dump_lines(spark, root))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines as stored, repeated shards included; turn extraction counts each
    ``line_uid`` once by itself, without a separate pass over the text."""
    return fail_on_invalid_utf8(tables.dump_lines(spark, root).select("source_file", "line_uid", "text"))


def repair_dump(lines: DataFrame, root: str) -> DataFrame:
    """Write the restored lines as the table ``dump_lines`` of the folder ``root``.

    All jobs that take such a folder can read them, turn extraction first.  Returns one row per line:
    ``line_uid, text, repaired``.
    """
    written = write_table(restored_lines(lines), tables.table_path(root, "dump_lines"))
    return written.select("line_uid", "text", "repaired").dropDuplicates(["line_uid"])


def release_files(spark: SparkSession, root: str, folder: str, n: int) -> list[str]:
    """Those files of the first ``n`` releases of the ordered release list that ``folder`` has."""
    listed = tables.dump_releases(spark, root).orderBy("list_rank", "release_tag").limit(int(n)).select("source_file").collect()
    return sorted({r["source_file"] for r in listed if table_exists(spark, f"{folder.rstrip('/')}/{r['source_file']}")})


def first_releases(spark: SparkSession, root: str, lines: DataFrame, n: int) -> DataFrame:
    """The lines of the first ``n`` releases of the ordered release list."""
    chosen = tables.dump_releases(spark, root).orderBy("list_rank", "release_tag").limit(int(n)).select("source_file")
    return lines.join(F.broadcast(chosen), "source_file", "left_semi")


def dump_turns(spark: SparkSession, root: str, **options) -> DataFrame:
    """The turn table of all accepted dump files."""
    opts = {"prefix": PREFIX, "family": FAMILY, **options}
    return turns.extract_turns(raw_lines(spark, root), **opts)


def distinct_turns(saved: DataFrame) -> DataFrame:
    """A saved turn table with rows written twice collapsed (equal refs are copies)."""
    return saved.dropDuplicates(["document_ref"])


def scan_text(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines with their 1-based position in the file and normalized line ends."""
    nl = turns.numbered_lines(landed_lines(spark, root))
    return nl.select("line_uid", "source_file", F.col("line_no").cast("long").alias("line_no"), "text")


def scan_releases(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Lines of the first ``n`` releases of the ordered release list, with their tag."""
    first = tables.dump_releases(spark, root).orderBy("list_rank", "release_tag").limit(int(n))
    # At most n rows of a release list.
    chosen = F.broadcast(first.select("source_file", "release_tag"))
    return landed_lines(spark, root).join(chosen, "source_file").select(
        "line_uid", "release_tag", "source_file", "text"
    )


def release_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Release dump name and year for every file path seen in the lines or the list."""
    paths = (
        tables.dump_lines(spark, root)
        .select("source_file")
        .unionByName(tables.dump_releases(spark, root).select("source_file"))
        .distinct()
    )
    name = dump_name(F.col("source_file"))
    return paths.select("source_file", name.alias("dump_name"), year_from_name(name).alias("year"))


def split_turns(spark: SparkSession, root: str) -> DataFrame:
    """Raw hyphen-separated chunks of every file, rejected names included."""
    return turns.split_chunks(raw_lines(spark, root))


def extract_turns(spark: SparkSession, root: str) -> DataFrame:
    """The turn table, written as Parquet and read back."""
    return write_table(dump_turns(spark, root), f"{run_dir(spark, 'turns')}/turns")


def limit_records(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Turns from the first ``n`` raw chunks of each file (blank chunks count); None takes all."""
    return dump_turns(spark, root, record_limit=n)


def extract_turns_line_dash(spark: SparkSession, root: str) -> DataFrame:
    """Turns split only at line-initial dashes, so hyphenated words stay whole."""
    return dump_turns(spark, root, delimiter=turns.LINE_INITIAL_DASH)


def extract_records(spark: SparkSession, root: str) -> DataFrame:
    """A caller-style splitter and extractor: every raw chunk cut into its lines.

    The splitter cuts a chunk at LF; the extractor trims each line, drops blank ones
    and keeps its provenance, giving one record per non-blank line of each turn.
    """
    chunks = turns.split_chunks(turns.accepted_lines(raw_lines(spark, root)).drop("year"))

    def extractor(rows: DataFrame) -> DataFrame:
        content = strip_ws(F.col("record"))
        return rows.select(
            "source_file",
            F.col("chunk_no").alias("line_id"),
            "record_no",
            content.alias("content"),
            year_from_path("source_file").alias("year"),
        ).where(has_text(F.col("content")))

    return run_extractor(chunks, "chunk", lambda c: F.split(c, "\n", -1), extractor)


def turn_source_order(spark: SparkSession, root: str) -> DataFrame:
    """Each year's turns ranked by their numeric position in the source dump."""
    t = dump_turns(spark, root).select("document_ref", F.col("metadata.year").alias("year"), "line_id")
    ranked = running_totals(t, ["year"], "line_id")
    return ranked.select("document_ref", "year", "line_id", F.col("rank").alias("seq"))


def assign_dedup_id(spark: SparkSession, root: str) -> DataFrame:
    """A stable 64-bit dedup id for every turn."""
    t = dump_turns(spark, root)
    return dedup.assign_dedup_id(t).select("document_ref", "dedup_id")


def _file_years(spark: SparkSession, root: str) -> DataFrame:
    per_file = landed_lines(spark, root).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.withColumn("year_from_name", year_from_path("source_file"))


def validate_release_list(spark: SparkSession, root: str) -> DataFrame:
    """Check the release list against the landed files: names, years, presence, clashes."""
    files = _file_years(spark, root)
    releases = tables.dump_releases(spark, root)
    rows = releases.select("release_tag", "list_rank", "source_file", F.col("year").alias("listed_year")).join(
        files.select("source_file", "lines"), "source_file", "full_outer"
    )
    rows = rows.withColumn("year_from_name", year_from_path("source_file")).withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    )
    with_lines = files.where(F.col("year_from_name").isNotNull()).select(
        F.col("source_file").alias("other"), F.col("year_from_name").alias("y")
    )
    # One row per landed file with a year: bounded by the number of dump files.
    clash = (
        rows.select("source_file", "year_from_name")
        .join(F.broadcast(with_lines), (F.col("y") == F.col("year_from_name")) & (F.col("other") != F.col("source_file")))
        .select("source_file")
        .distinct()
        .withColumn("clash", F.lit(True))
    )
    rows = rows.join(clash, "source_file", "left")
    status = (
        F.when(F.col("release_tag").isNull(), "unlisted")
        .when(F.col("year_from_name").isNull(), "bad_name")
        .when(F.col("lines") == 0, "missing")
        .when(~F.col("listed_year").eqNullSafe(F.col("year_from_name")), "year_mismatch")
        .when(F.col("clash").isNotNull(), "duplicate_year")
        .otherwise("ok")
    )
    return rows.select(
        "release_tag", F.col("list_rank").cast("int"), "source_file", "year_from_name", "lines", status.alias("status")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of files that cannot be turned into turns, with the reason.

    'bad_name' when the path gives no release year, else 'duplicate_year' when another
    file gives the same year.
    """
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    files = files.withColumn("year", year_from_path("source_file"))
    per_year = Window.partitionBy("year")
    # One row per dump file.
    verdict = files.select(
        "source_file",
        F.when(F.col("year").isNull(), "bad_name")
        .when(F.count(F.lit(1)).over(per_year) > 1, "duplicate_year")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return lines.join(F.broadcast(verdict), "source_file")


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the lines of rejected files in their own table, with the reason."""
    bad = rejected_lines(landed_lines(spark, root)).select("line_uid", "source_file", "reason", "text")
    return write_table(bad, f"{run_dir(spark, 'quarantine')}/quarantined_lines")


def quarantine_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, lines and text bytes set aside per rejected file and reason.

    ``rows`` counts landed rows, repeated shards included; ``lines`` counts distinct
    ``line_uid``; ``bytes`` is the UTF-8 size of those lines' text, line ends excluded.
    Copies of a line are collapsed by a hash aggregation on ``(file, line_uid)`` first,
    so a large rejected file is spread over many tasks, and the per-file sums are
    partial aggregations.
    """
    bad = rejected_lines(raw_lines(spark, root))
    per_line = bad.groupBy("source_file", "reason", "line_uid").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("text")).alias("size")
    )
    return per_line.groupBy("source_file", "reason").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("size").cast("long").alias("bytes"),
    )


def validate_saved_turns(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Problems of a saved turn table: conflicting copies, bad refs, blank text, repeats."""
    saved = tables.saved_turns(spark, root)
    row = F.struct("content", "metadata", "line_id", "file_name")
    per_ref = saved.groupBy("document_ref").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )
    expected = F.concat(
        F.lit(prefix), F.lit("-"), F.col("lo.metadata.year"), F.lit("-line-"), F.col("lo.line_id").cast("string")
    )
    content = F.col("lo.content")
    blank = content.isNull() | ~has_text(content) | (strip_ws(content) != content)
    problem = (
        F.when(~F.col("lo").eqNullSafe(F.col("hi")), "conflict")
        .when(~F.col("document_ref").eqNullSafe(expected), "bad_ref")
        .when(blank, "blank")
        .when(F.col("copies") > 1, "repeated")
    )
    out = per_ref.select("document_ref", F.col("copies").cast("long"), problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


def remove_listed_refs(spark: SparkSession, root: str) -> DataFrame:
    """Saved turns minus those whose ref is listed, compared as exact strings."""
    listed = tables.drop_list(spark, root).select("document_ref")
    return tables.saved_turns(spark, root).join(listed, "document_ref", "left_anti")


def audit_drop_list(listed: DataFrame, turn_refs: DataFrame) -> DataFrame:
    """Each distinct listed ref with how it relates to the turn table's refs.

    ``copies`` counts the list rows, ``reasons`` their distinct reasons in order.
    ``status`` is 'matched' when the ref names a turn exactly, 'near_match' when it only
    names one after trimming spaces and lower-casing (``near_ref`` gives that turn), and
    'unmatched' otherwise.  Exact removal skips near matches, so they show here.
    Both lookups are equi-joins against distinct refs, so a long list or a large turn
    table is shuffled by key, never broadcast unchecked.
    """
    per_ref = listed.groupBy("document_ref").agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    )
    refs = turn_refs.select("document_ref").distinct()
    exact = refs.select("document_ref", F.lit(True).alias("_exact"))
    near = refs.select(F.col("document_ref").alias("_near_key"), F.col("document_ref").alias("_near"))
    joined = per_ref.join(exact, "document_ref", "left").join(
        near, F.lower(F.trim(F.col("document_ref"))) == F.col("_near_key"), "left"
    )
    is_exact = F.col("_exact").isNotNull()
    status = F.when(is_exact, "matched").when(F.col("_near").isNotNull(), "near_match").otherwise("unmatched")
    return joined.select(
        "document_ref",
        "copies",
        "reasons",
        status.alias("status"),
        F.when(~is_exact, F.col("_near")).alias("near_ref"),
    )


def drop_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """The removal list checked against the saved turns: exact, near and missing refs."""
    return audit_drop_list(tables.drop_list(spark, root), tables.saved_turns(spark, root))


def merge_turns(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ref of either table; the new row wins where both have it."""
    cols = existing.columns
    kept = distinct_turns(existing).join(new.select("document_ref"), "document_ref", "left_anti")
    return kept.select(*cols).unionByName(distinct_turns(new).select(*cols))


def append_turns(table_path: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` turns, a stored table, into the table at ``table_path`` and write it in place."""
    spark = new.sparkSession
    restore_table(spark, table_path)
    existing = spark.read.schema(tables.TURNS_SCHEMA).parquet(table_path)
    return replace_table(merge_turns(existing, new), table_path)


def append_release_turns(spark: SparkSession, root: str) -> DataFrame:
    """Merge the turns extracted from the dumps into a copy of the saved turn table."""
    run = run_dir(spark, "append")
    write_table(tables.saved_turns(spark, root), f"{run}/turns")
    return append_turns(f"{run}/turns", write_table(dump_turns(spark, root), f"{run}/new-turns"))
