"""Cleaning-stage jobs and their reports: rules, word counts, monologue candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soliloquy.functions import cleaning as C
from soliloquy.functions.release import year_from_path
from soliloquy.operators import custom, monologues, turns
from soliloquy.plans import tables
from soliloquy.plans.extraction import distinct_turns, dump_turns, raw_lines
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir

MIN_WORDS = monologues.DEFAULT_MIN_WORDS
# Lower bounds of the word-count bins of the length histogram.
WORD_BINS = (0, 1, 10, 25, 50, 100, 200, 500, 1000)


def distinct_line_text(spark: SparkSession, root: str) -> DataFrame:
    """``line_uid, text``, one row per distinct landed line."""
    return tables.dump_lines(spark, root).select("line_uid", "text").dropDuplicates(["line_uid"])


def _rule_job(name: str):
    rule = C.RULES[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return distinct_line_text(spark, root).select("line_uid", rule(F.col("text")).alias("text"))

    job.__name__ = name
    job.__doc__ = f"Every distinct dump line with the '{name}' rule alone applied to its text."
    return job


unwrap_stage_direction = _rule_job("unwrap_stage_direction")
strip_brackets = _rule_job("strip_brackets")
blank_timestamp = _rule_job("blank_timestamp")
strip_leading_timestamp = _rule_job("strip_leading_timestamp")
strip_trailing_timestamp = _rule_job("strip_trailing_timestamp")
strip_html_tags = _rule_job("strip_html_tags")
strip_html_entities = _rule_job("strip_html_entities")
normalize_whitespace = _rule_job("normalize_whitespace")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct dump line with the eight cleaning rules applied in order."""
    return distinct_line_text(spark, root).select("line_uid", C.clean_text(F.col("text")).alias("text"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words of each distinct dump line after cleaning."""
    return distinct_line_text(spark, root).select(
        "line_uid", C.word_count(C.clean_text(F.col("text"))).alias("words")
    )


def rule_hits(turn_table: DataFrame) -> DataFrame:
    """Per year and rule: turns the rule changes and characters it removes.

    Each rule sees the text left by the rules before it.  The per-step texts are kept
    as separate columns so each rule runs once per row.
    """
    df = turn_table.select(F.col("metadata.year").alias("year"), F.col("content").alias("s0"))
    for i, name in enumerate(C.RULE_NAMES):
        df = df.withColumn(f"s{i + 1}", C.RULES[name](F.col(f"s{i}")))
    aggs = []
    for i, name in enumerate(C.RULE_NAMES):
        before, after = F.col(f"s{i}"), F.col(f"s{i + 1}")
        changed = ~before.eqNullSafe(after)
        aggs.append(F.sum(F.when(changed, 1).otherwise(0)).cast("long").alias(f"t{i}"))
        aggs.append(F.sum(F.when(changed, F.length(before) - F.length(after)).otherwise(0)).cast("long").alias(f"c{i}"))
    per_year = df.groupBy("year").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"t{i}").alias("turns"), F.col(f"c{i}").alias("chars_removed"))
                for i, name in enumerate(C.RULE_NAMES)
            ]
        )
    )
    return per_year.select("year", stacked.alias("r")).select("year", "r.rule", "r.turns", "r.chars_removed")


def cleaning_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many turns each cleaning rule changes, per release year."""
    return rule_hits(dump_turns(spark, root))


def modify_text(spark: SparkSession, root: str) -> DataFrame:
    """A caller-supplied modifier: Unicode NFC composition of each line into a new column."""
    lines = distinct_line_text(spark, root)
    return custom.modify(lines, custom.unicode_nfc, "text", "text_nfc")


def monologue_candidates(spark: SparkSession, root: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Turns of at least ``min_words`` words after cleaning, with their year."""
    return monologues.monologue_candidates(dump_turns(spark, root), min_words)


def filter_monologues(
    spark: SparkSession, root: str, min_words: int = MIN_WORDS, max_words: int | None = None
) -> DataFrame:
    """Cleaned saved turns within the word range, with the count kept."""
    saved = distinct_turns(tables.saved_turns(spark, root))
    return monologues.filter_monologues(saved, min_words, max_words)


def word_histogram(turn_table: DataFrame) -> DataFrame:
    """Turn counts per (year, word-count bin) after cleaning."""
    words = C.word_count(C.clean_text(F.col("content")))
    bins = F.lit(0)
    for lo in WORD_BINS[1:]:
        bins = F.when(F.col("w") >= lo, F.lit(lo)).otherwise(bins)
    return (
        turn_table.select(F.col("metadata.year").alias("year"), words.alias("w"))
        .select("year", bins.cast("long").alias("bin_from"))
        .groupBy("year", "bin_from")
        .agg(F.count(F.lit(1)).alias("turns"))
    )


def word_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of cleaned turn lengths in words, per release year."""
    return word_histogram(dump_turns(spark, root))


def stats(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Document count, total words and mean words, overall or per group."""
    aggs = [
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("words"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    mean = F.when(F.col("documents") > 0, F.col("words") / F.col("documents")).cast("double")
    return grouped.withColumn("mean_words", mean)


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Document count, total words and mean words of the monologue candidates."""
    return stats(monologue_candidates(spark, root))


def corpus_stats_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Monologue counts and words per release year."""
    return stats(monologue_candidates(spark, root), ["year"])


def release_yield(spark: SparkSession, root: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines, chunks, turns and monologue candidates yielded by each accepted file."""
    good = turns.accepted_lines(raw_lines(spark, root)).drop("year")
    chunks = turns.split_chunks(good)
    content = C.strip_ws(F.col("chunk"))
    per_chunk = chunks.select("source_file", content.alias("content")).select(
        "source_file",
        C.has_text(F.col("content")).alias("is_turn"),
        C.word_count(C.clean_text(F.col("content"))).alias("w"),
    )
    is_mono = F.col("is_turn") & (F.col("w") >= min_words)
    per_file = per_chunk.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum(F.when(F.col("is_turn"), 1).otherwise(0)).cast("long").alias("turns"),
        F.sum(F.when(is_mono, 1).otherwise(0)).cast("long").alias("monologues"),
        F.coalesce(F.sum(F.when(is_mono, F.col("w"))), F.lit(0)).cast("long").alias("words"),
    )
    line_counts = good.groupBy("source_file").agg(F.count_distinct("line_uid").alias("lines"))
    return per_file.join(line_counts, "source_file").select(
        year_from_path("source_file").alias("year"),
        F.col("lines").cast("long"),
        F.col("chunks").cast("long"),
        "turns",
        "monologues",
        "words",
    )


def monologues_per_subtitle(spark: SparkSession, root: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Monologue candidates and words per (year, subtitle document).

    A turn belongs to the subtitle of the line holding its first non-whitespace
    character.  The final aggregation is partial (map-side), so a subtitle holding a
    large share of all lines never has to fit one task.
    """
    t = dump_turns(spark, root, keep_first_line=True)
    mono = monologues.filter_monologues(t, min_words).select(
        F.col("metadata.year").alias("year"), "word_count", F.col("first_line_uid").alias("line_uid")
    )
    owners = tables.dump_lines(spark, root).select("line_uid", "subtitle_id").dropDuplicates(["line_uid"])
    return (
        mono.join(owners, "line_uid")
        .groupBy("year", "subtitle_id")
        .agg(F.count(F.lit(1)).alias("monologues"), F.sum("word_count").cast("long").alias("words"))
    )


def length_outliers(turn_table: DataFrame, share: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Turns whose cleaned length in characters exceeds their release's ``share`` percentile.

    The percentile is ``percentile_approx`` per year: a mergeable quantile sketch, built
    as a partial aggregation, so a release holding most of the turns never sends its
    lengths to one task (its rank error is at most turns / ``accuracy``).  The small
    per-year threshold table is joined back by broadcast.  The lengths are used twice, so
    they are written once, without the texts.
    """
    cleaned = C.clean_text(F.col("content"))
    sized = turn_table.select(
        "document_ref",
        F.col("metadata.year").alias("year"),
        "line_id",
        F.explode(F.array(cleaned)).alias("_clean"),
    ).select(
        "document_ref",
        "year",
        "line_id",
        F.length("_clean").alias("chars"),
        C.word_count(F.col("_clean")).alias("words"),
    )
    sized = write_table(sized, f"{run_dir(turn_table.sparkSession, 'turn-lengths')}/lengths")
    thresholds = sized.groupBy("year").agg(
        F.percentile_approx("chars", F.lit(float(share)), F.lit(int(accuracy))).alias("threshold_chars"),
        F.count(F.lit(1)).alias("release_turns"),
    )
    # One row per release year.
    out = sized.join(F.broadcast(thresholds), "year").where(F.col("chars") > F.col("threshold_chars"))
    return out.select(
        "document_ref",
        "year",
        "line_id",
        F.col("chars").cast("long").alias("chars"),
        F.col("words").cast("long").alias("words"),
        F.col("threshold_chars").cast("long").alias("threshold_chars"),
        F.col("release_turns").cast("long").alias("release_turns"),
    )


def turn_length_outliers(spark: SparkSession, root: str, share: float = 0.99) -> DataFrame:
    """Turns of the dumps longer, after cleaning, than their release's 99th percentile.

    Runaway chunks (a file or passage without hyphens becomes one huge turn) show up here
    with their size, so they can be audited before they reach the corpus.
    """
    return length_outliers(dump_turns(spark, root), share)


def score_filter(spark: SparkSession, root: str, min_share: float = 0.5) -> DataFrame:
    """A caller-supplied scorer and predicate over saved turns: the share of letters.

    Keeps turns whose visible characters are at least ``min_share`` letters, which
    drops timecode debris and symbol runs; the score is kept as ``letter_share``.
    """
    saved = distinct_turns(tables.saved_turns(spark, root))
    return custom.score_filter(
        saved, custom.letter_share, "content", "letter_share", lambda s: s >= F.lit(min_share)
    )


def monologue_sources(spark: SparkSession, root: str, min_words: int = monologues.DEFAULT_MIN_WORDS) -> DataFrame:
    """The dump lines behind each monologue, and how many subtitle documents they come from.

    A monologue of more than one runs from one film or episode into the next, so it is not one
    speaker's.  Lines that only give whitespace to the turn don't count.
    """
    kept = monologues.filter_monologues(dump_turns(spark, root, keep_text_lines=True), min_words)
    span = [
        F.array_min("text_lines").alias("first_line_uid"),
        F.array_max("text_lines").alias("last_line_uid"),
        F.size("text_lines").cast("long").alias("lines"),
    ]
    held = kept.select("document_ref", *span, F.explode("text_lines").alias("line_uid"))
    subtitles = tables.dump_lines(spark, root).select("line_uid", "subtitle_id")
    return (
        held.join(subtitles, "line_uid")
        .groupBy("document_ref", "first_line_uid", "last_line_uid", "lines")
        .agg(F.count_distinct("subtitle_id").alias("subtitles"))
    )
