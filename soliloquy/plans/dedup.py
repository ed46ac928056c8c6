"""Deduplication jobs and their quality reports, and the end-to-end curation run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soliloquy.operators import dedup as D
from soliloquy.operators import monologues
from soliloquy.operators.language import load_language_model
from soliloquy.plans import tables
from soliloquy.plans.extraction import distinct_turns, dump_turns, first_releases, raw_lines, release_files
from soliloquy.plans.language import clean_and_identify, fitted_model
from soliloquy.plans.stages import write_table
from soliloquy.session import run_dir
from soliloquy.sources.dumps import read_dump_files
from soliloquy.operators import turns as T

SIMILARITY_BANDS = (0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class LshParameters:
    """How near-duplicates are found: shingle length, banding and the seed of the hashes."""

    shingle_chars: int = D.SHINGLE_CHARS
    bands: int = D.NUM_BANDS
    rows_per_band: int = D.ROWS_PER_BAND
    seed: int = D.SEED


# --- building blocks -------------------------------------------------------------------


def candidates_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Monologue candidates of the dumps with their stable ``dedup_id``."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return cands.withColumn("dedup_id", D.dedup_id(F.col("year"), F.col("line_id")))


def staged_candidates(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The candidates with ids, written once under ``run`` and read back.

    Reports that use the candidates in several branches (signatures, shingle sets,
    names) read this table instead of extracting and cleaning the dumps once per
    branch; it also cuts the lineage, so a lost executor does not re-extract.
    """
    return write_table(candidates_with_ids(spark, root), f"{run}/candidates")


def staged_signatures(cands: DataFrame, run: str) -> DataFrame:
    """``dedup_id, signature`` of the candidates, computed once and written under ``run``."""
    return write_table(D.minhash_signatures(cands, "dedup_id", "content"), f"{run}/signatures")


def components_of(
    rows: DataFrame,
    id_col: str = "dedup_id",
    text_col: str = "content",
    scope: Sequence[str] = (),
    lsh: LshParameters | None = None,
) -> DataFrame:
    """``node, group_id`` for linked rows (components of the LSH candidate edges).

    With ``scope`` columns, only rows with equal values there can be linked.
    """
    p = lsh or LshParameters()
    sigs = D.minhash_signatures(rows, id_col, text_col, p.bands * p.rows_per_band, p.shingle_chars, p.seed, keep=scope)
    # The keys are used twice; stored, their signatures are computed once.
    keys = write_table(D.band_keys(sigs, id_col, p.bands, p.rows_per_band, scope), f"{run_dir(rows.sparkSession, 'band-keys')}/keys")
    return D.connected_components(D.candidate_edges(keys, id_col))


def with_groups(rows: DataFrame, comps: DataFrame, id_col: str = "dedup_id") -> DataFrame:
    """Every row with its ``group_id``; rows linked to nothing are their own group."""
    joined = rows.join(comps.withColumnRenamed("node", id_col), id_col, "left")
    return joined.withColumn("group_id", F.coalesce(F.col("group_id"), F.col(id_col)))


@dataclass
class DedupResult:
    final: DataFrame
    duplicate_ids: DataFrame


def deduplicate(
    corpus: DataFrame, out_dir: str, within_release: bool = False, lsh: LshParameters | None = None
) -> DedupResult:
    """Remove near-duplicate rows of a monologue table, keeping one row per group.

    The table gets stable ids from ``(year, line_id)``; the ids of every group member
    but the smallest (earliest release, then earliest turn) are written to
    ``{out_dir}/duplicate_ids``, and the corpus minus those ids to ``{out_dir}/final``.
    Identification and removal use the same ids, so removal cannot drift.  With
    ``within_release`` the release year is part of every bucket key, so groups never
    span two releases.  Two different rows with one id (a release saved and extracted again
    with other numbers) raise an error: removing by id would take both.
    """
    with_id = corpus.withColumn("dedup_id", D.dedup_id(F.col("metadata.year"), F.col("line_id")))
    scope = ["_release"] if within_release else []
    if within_release:
        with_id = with_id.withColumn("_release", F.col("metadata.year"))
    repeated = with_id.groupBy("dedup_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").head()
    if repeated:
        raise ValueError(f"{repeated['n']} rows share the dedup id {repeated['dedup_id']}: a release year occurs in two tables")
    comps = components_of(with_id, scope=scope, lsh=lsh)
    ids = write_table(D.duplicate_ids(comps), f"{out_dir}/duplicate_ids")
    final = D.remove_ids(with_id.drop(*scope), ids, "dedup_id", "dedup_id").select(*corpus.columns)
    return DedupResult(write_table(final, f"{out_dir}/final"), ids)


# --- jobs over the monologue candidates --------------------------------------------------


def char_shingles(spark: SparkSession, root: str) -> DataFrame:
    """The 24-character shingles of each monologue candidate, by position."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return D.char_shingles(cands, "document_ref", "content")


def minhash_signature(spark: SparkSession, root: str) -> DataFrame:
    """The 260-value MinHash signature of each monologue candidate."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return D.minhash_signatures(cands, "document_ref", "content")


def lsh_buckets(spark: SparkSession, root: str) -> DataFrame:
    """20 banded bucket keys of each monologue candidate's signature."""
    cands = monologues.monologue_candidates(dump_turns(spark, root))
    return D.lsh_buckets(D.minhash_signatures(cands, "document_ref", "content"), "document_ref")


def named_pairs(pairs: DataFrame, cands: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Id pairs ``src, dst`` as document refs with ``src < dst``, keeping ``extra`` columns.

    Ids and refs correspond one to one, so distinct id pairs stay distinct.
    """
    refs = cands.select("dedup_id", "document_ref")
    a = refs.select(F.col("dedup_id").alias("src"), F.col("document_ref").alias("ref_a"))
    b = refs.select(F.col("dedup_id").alias("dst"), F.col("document_ref").alias("ref_b"))
    named = pairs.join(a.hint("merge"), "src").join(b.hint("merge"), "dst")
    return named.select(F.least("ref_a", "ref_b").alias("src"), F.greatest("ref_a", "ref_b").alias("dst"), *extra)


def id_edges(sigs: DataFrame) -> DataFrame:
    """Candidate edges ``src > dst`` between dedup ids, from ``dedup_id, signature``."""
    return D.candidate_edges(D.band_keys(sigs, "dedup_id"), "dedup_id")


def ref_edges(cands: DataFrame, sigs: DataFrame | None = None) -> DataFrame:
    """Candidate edges between document refs, ``src < dst``."""
    if sigs is None:
        sigs = D.minhash_signatures(cands, "dedup_id", "content")
    return named_pairs(id_edges(sigs), cands)


def candidate_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges linking monologue candidates that share an LSH bucket."""
    run = run_dir(spark, "candidate-edges")
    cands = staged_candidates(spark, root, run)
    return ref_edges(cands, staged_signatures(cands, run))


def exact_jaccard(pairs: DataFrame, shingle_sets: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Exact Jaccard similarity of each pair from distinct ``(id, shingle)`` rows.

    Output: the pairs with ``inter`` and ``union`` (shingle counts).  LSH edges form
    stars around a bucket's smallest id, so one node can sit in a large share of all
    pairs.  Each pair is therefore turned so that its node of lower degree brings its
    shingles, and the other node is only probed by a semi join keyed by
    ``(id, shingle)``, which spreads a hub over as many tasks as it has shingles.  The
    work is the sum of the low-degree sides' set sizes, not degree times hub size.
    """
    sizes = shingle_sets.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ends = pairs.select(F.col(a).alias("id")).unionByName(pairs.select(F.col(b).alias("id")))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    turned = (
        pairs.select(a, b)
        .join(degree.select(F.col("id").alias(a), F.col("deg").alias("_da")), a)
        .join(degree.select(F.col("id").alias(b), F.col("deg").alias("_db")), b)
    )
    swap = F.col("_da") > F.col("_db")
    turned = turned.select(
        a,
        b,
        F.when(swap, F.col(b)).otherwise(F.col(a)).alias("_lo"),
        F.when(swap, F.col(a)).otherwise(F.col(b)).alias("_hi"),
    )
    # Shingle tables are far larger than the optimizer estimates from compressed input:
    # shuffle joins, never broadcasts.
    left = turned.join(shingle_sets.withColumnRenamed("id", "_lo").hint("merge"), "_lo")
    common = left.join(shingle_sets.withColumnRenamed("id", "_hi").hint("merge"), ["_hi", "shingle"], "left_semi")
    inter = common.groupBy(a, b).agg(F.count(F.lit(1)).alias("inter"))
    out = (
        pairs.join(inter, [a, b], "left")
        .join(sizes.select(F.col("id").alias(a), F.col("n").alias("na")), a)
        .join(sizes.select(F.col("id").alias(b), F.col("n").alias("nb")), b)
    )
    inter_c = F.coalesce(F.col("inter"), F.lit(0))
    return out.withColumn("inter", inter_c).withColumn(
        "union", F.col("na") + F.col("nb") - F.col("inter")
    )


def distinct_shingles(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, shingle`` with each shingle once per text."""
    return df.select(
        F.col(id_col).alias("id"), F.explode(F.array_distinct(D.shingles(F.col(text_col)))).alias("shingle")
    )


def rows_on_pairs(rows: DataFrame, id_col: str, pairs: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """The rows whose id is on a pair; most texts are on none, and need no shingle set."""
    ends = pairs.select(F.col(a).alias(id_col)).unionByName(pairs.select(F.col(b).alias(id_col)))
    return rows.join(ends.distinct(), id_col, "left_semi")


def estimate_similarity(spark: SparkSession, root: str) -> DataFrame:
    """For each candidate edge: signature agreement and exact Jaccard similarity."""
    run = run_dir(spark, "estimate-similarity")
    cands = staged_candidates(spark, root, run)
    sigs = staged_signatures(cands, run)
    edges = write_table(id_edges(sigs), f"{run}/edges")
    s_a = sigs.select(F.col("dedup_id").alias("src"), F.col("signature").alias("sa"))
    s_b = sigs.select(F.col("dedup_id").alias("dst"), F.col("signature").alias("sb"))
    est = edges.join(s_a.hint("merge"), "src").join(s_b.hint("merge"), "dst").select(
        "src", "dst", D.signature_agreement(F.col("sa"), F.col("sb")).cast("double").alias("estimate")
    )
    jac = exact_jaccard(edges, distinct_shingles(rows_on_pairs(cands, "dedup_id", edges), "dedup_id", "content"))
    both = est.join(jac.select("src", "dst", (F.col("inter") / F.col("union")).alias("jaccard")), ["src", "dst"])
    return named_pairs(both, cands, ["estimate", "jaccard"])


def cross_release_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups spanning two release years, per pair of years."""
    cands = staged_candidates(spark, root, run_dir(spark, "cross-release"))
    grouped = with_groups(cands, components_of(cands))
    per = grouped.groupBy("group_id", "year").agg(F.count(F.lit(1)).alias("n"))
    a = per.select("group_id", F.col("year").alias("year_a"))
    b = per.select("group_id", F.col("year").alias("year_b"), F.col("n").alias("nb"))
    pairs = a.join(b, "group_id").where(F.col("year_a") < F.col("year_b"))
    return pairs.groupBy("year_a", "year_b").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("nb").cast("long").alias("rows")
    )


def duplicate_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicate groups of each size and release mix, singletons included."""
    cands = staged_candidates(spark, root, run_dir(spark, "group-sizes"))
    grouped = with_groups(cands, components_of(cands))
    per_group = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_distinct("year").alias("releases")
    )
    return per_group.groupBy(F.col("size").cast("long").alias("size"), F.col("releases").cast("int")).agg(
        F.count(F.lit(1)).alias("groups")
    )


def similar_pairs(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exact similarity join: every pair of distinct rows with Jaccard >= ``threshold``.

    Rows with identical text are collapsed first (their pairs are counted, not
    enumerated).  Each remaining text keeps a prefix of its shingles in a global
    rare-first order, long enough that two texts reaching the threshold must share a
    prefix shingle (prefix filtering); only texts of compatible size that share a
    prefix shingle are verified, exactly.  Output: ``a, b`` (representative ids),
    ``ma, mb`` (copies of each), ``inter, union``; plus, with ``a == b``, one row per
    text with copies, standing for the pairs among its copies.
    """
    run = run_dir(rows.sparkSession, "similar-pairs")
    reps = write_table(
        rows.groupBy("content").agg(F.min("dedup_id").alias("id"), F.count(F.lit(1)).alias("m")), f"{run}/texts"
    )
    # All shingles are shuffled once, as hashes; the few that several texts have are stored.
    df = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = write_table(
        D.shingle_hashes(reps, "id", "content").withColumn("df", df).where(F.col("df") > 1), f"{run}/shared-shingles"
    )
    w = Window.partitionBy("id")
    # The shingles that no other text has come first, and are not in the table.
    rank = F.col("n") - F.count(F.lit(1)).over(w) + F.row_number().over(w.orderBy("df", "shingle"))
    # A little less than the product, as rounding must not shorten the prefix.
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - 1e-6) + 1
    prefix = shared.withColumn("r", rank).where(F.col("r") <= prefix_len)
    pa = prefix.select(F.col("id").alias("a"), "shingle", F.col("n").alias("na"))
    pb = prefix.select(F.col("id").alias("b"), "shingle", F.col("n").alias("nb"))
    cand = (
        pa.join(pb.hint("merge"), "shingle")
        .where((F.col("a") < F.col("b")) & (F.least("na", "nb") / F.greatest("na", "nb") >= F.lit(threshold)))
        .select("a", "b")
        .distinct()
    )
    cand = write_table(cand, f"{run}/candidates")
    verified = exact_jaccard(cand, distinct_shingles(rows_on_pairs(reps, "id", cand, "a", "b"), "id", "content"), "a", "b")
    keep = verified.where(F.col("inter") / F.col("union") >= F.lit(threshold))
    m = reps.select("id", "m")
    cross = keep.join(m.select(F.col("id").alias("a"), F.col("m").alias("ma")), "a").join(
        m.select(F.col("id").alias("b"), F.col("m").alias("mb")), "b"
    )
    same = m.where(F.col("m") > 1).select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.col("m").alias("ma"), F.col("m").alias("mb"),
        F.lit(1).cast("long").alias("inter"), F.lit(1).cast("long").alias("union"),
    )
    return cross.select("a", "b", "ma", "mb", "inter", "union").unionByName(same)


def lsh_recall_check(spark: SparkSession, root: str, bands: Sequence[float] = SIMILARITY_BANDS) -> DataFrame:
    """Pairs of monologue candidates per Jaccard band, and how many the LSH links."""
    cands = staged_candidates(spark, root, run_dir(spark, "lsh-recall")).select("dedup_id", "content")
    comps = components_of(cands)
    pairs = similar_pairs(cands, min(bands))
    group = comps.select(F.col("node").alias("id"), "group_id")
    ga = group.select(F.col("id").alias("a"), F.col("group_id").alias("ga"))
    gb = group.select(F.col("id").alias("b"), F.col("group_id").alias("gb"))
    # Representatives absent from the component table are singletons.
    linked = pairs.join(ga, "a", "left").join(gb, "b", "left").withColumn(
        "linked", (F.col("a") == F.col("b")) | (F.col("ga").isNotNull() & (F.col("ga") == F.col("gb")))
    )
    count = F.when(F.col("a") == F.col("b"), F.col("ma") * (F.col("ma") - 1) / 2).otherwise(F.col("ma") * F.col("mb"))
    tenth = F.least(F.floor(F.col("inter") * 10 / F.col("union")), F.lit(9))
    per = linked.select((tenth / 10).cast("double").alias("band_from"), count.alias("c"), "linked")
    got = per.groupBy("band_from").agg(
        F.sum("c").cast("long").alias("pairs"),
        F.sum(F.when(F.col("linked"), F.col("c")).otherwise(0)).cast("long").alias("linked"),
    )
    spark_bands = spark.createDataFrame([(float(b),) for b in bands], "band_from double")
    return spark_bands.join(got, "band_from", "left").select(
        "band_from",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("linked"), F.lit(0)).cast("long").alias("linked"),
    )


# --- end-to-end runs ---------------------------------------------------------------------


def dedup_monologues(spark: SparkSession, root: str) -> DataFrame:
    """The final corpus: monologues of all releases with near-duplicates removed."""
    out = run_dir(spark, "dedup")
    mono = write_table(
        clean_and_identify(spark, dump_turns(spark, root), fitted_model(spark, root)), f"{out}/monologues"
    )
    return deduplicate(mono, out).final


def dedup_within_release(spark: SparkSession, root: str) -> DataFrame:
    """The monologues with near-duplicates removed inside each release year only.

    The same signatures and bands as the cross-release run, with the year added to every
    bucket key: a text repeated across releases keeps one copy per release.  Comparing
    it with ``dedup_monologues`` shows how much of the removal is cross-release.
    """
    out = run_dir(spark, "dedup-within-release")
    mono = write_table(
        clean_and_identify(spark, dump_turns(spark, root), fitted_model(spark, root)), f"{out}/monologues"
    )
    return deduplicate(mono, out, within_release=True).final


def final_corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Document count, total words and mean words of the final corpus."""
    from soliloquy.plans.cleaning import stats

    return stats(dedup_monologues(spark, root))


def resume_from_saved_turns(spark: SparkSession, root: str) -> DataFrame:
    """Restart from a saved turn table: collapse repeated rows, clean, filter, dedup."""
    out = run_dir(spark, "resume")
    saved = distinct_turns(tables.saved_turns(spark, root))
    mono = write_table(clean_and_identify(spark, saved, fitted_model(spark, root)), f"{out}/monologues")
    return deduplicate(mono, out).final


def dedup_saved_and_new(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the saved turns and the newly extracted releases as one corpus."""
    out = run_dir(spark, "saved-and-new")
    model = fitted_model(spark, root)
    saved = distinct_turns(tables.saved_turns(spark, root))
    both = clean_and_identify(spark, saved, model).unionByName(
        clean_and_identify(spark, dump_turns(spark, root), model)
    )
    mono = write_table(both, f"{out}/monologues")
    return deduplicate(mono, out).final


def curate(
    spark: SparkSession,
    root: str,
    out_dir: str,
    record_limit: int | None = None,
    start_from: str | None = None,
    saved_table: str | None = None,
    min_words: int = monologues.DEFAULT_MIN_WORDS,
    threshold: float = monologues.DEFAULT_MIN_LANGUAGE_SCORE,
    languages: Sequence[str] | None = None,
    prefix: str = "subs-es",
    family: str = "SUBS ES",
    dump_files: str | None = None,
    releases: int | None = None,
    language_model: str | None = None,
    lsh: LshParameters | None = None,
) -> DataFrame:
    """Raw dump lines to the final deduplicated monologue corpus in one run.

    Writes ``turns``, ``monologues``, ``duplicate_ids`` and ``final`` under ``out_dir``.
    ``start_from`` ('turns' or 'monologues') with ``saved_table`` (a Parquet path)
    skips the earlier stages; a saved table is only used when named this way.  Any
    ``dump_files`` names a folder of raw gzip or text dumps to read instead of the table of
    landed lines; its lines are first written to ``lines``, so each file is read once.
    ``releases`` takes only the first so many of the release list, and ``language_model`` a
    count table saved by an earlier run instead of fitting again.  Any
    stage error propagates, and ``final`` is written last, so a failed run leaves no
    final table.
    """
    if start_from not in (None, "turns", "monologues"):
        raise ValueError("start_from must be None, 'turns' or 'monologues'")
    if start_from is not None and not saved_table:
        raise ValueError("a saved stage table must be named to start from it")
    if start_from is None:
        if dump_files is not None:
            chosen = None if releases is None else release_files(spark, root, dump_files, releases)
            lines = write_table(read_dump_files(spark, dump_files, chosen), f"{out_dir}/lines")
        elif releases is not None:
            lines = first_releases(spark, root, raw_lines(spark, root), releases)
        else:
            lines = raw_lines(spark, root)
        turn_table = write_table(
            T.extract_turns(lines, prefix, family, record_limit=record_limit), f"{out_dir}/turns"
        )
    elif start_from == "turns":
        turn_table = distinct_turns(spark.read.schema(tables.TURNS_SCHEMA).parquet(saved_table))
    if start_from == "monologues":
        mono = distinct_turns(spark.read.parquet(saved_table))
    else:
        if language_model is not None:
            model = load_language_model(spark, language_model)
        else:
            model = fitted_model(spark, root, save_to=f"{out_dir}/language_model")
        mono = write_table(
            clean_and_identify(spark, turn_table, model, min_words, threshold, languages), f"{out_dir}/monologues"
        )
    return deduplicate(mono, out_dir, lsh=lsh).final


def curate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The whole curation run over the dumps, with every stage table written."""
    return curate(spark, root, run_dir(spark, "curate"))
