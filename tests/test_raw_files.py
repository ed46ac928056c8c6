"""Runs that start from raw dump files, and limits that must not lose rows."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from soliloquy.functions.sentences import split_sentences
from soliloquy.operators import language, turns
from soliloquy.plans import dedup, extraction, tables
from soliloquy.plans.dedup import LshParameters
from soliloquy.sources.dumps import read_dump_files


@pytest.fixture(scope="module")
def dumps():
    root = os.path.join(tempfile.mkdtemp(prefix="dumps-"), "a folder+100% more")
    os.makedirs(f"{root}/v2016/mono")
    with gzip.open(f"{root}/v2016/mono/es.txt.gz", "wt", encoding="utf-8") as f:
        f.write("- uno\n- dos\n" * 6000)
    return root


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_files_below_any_root(spark, dumps, scheme):
    if scheme:
        dumps = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scheme}{dumps}").toString()
    lines = read_dump_files(spark, dumps)
    assert [r.source_file for r in lines.select("source_file").distinct().collect()] == ["v2016/mono/es.txt.gz"]
    assert turns.extract_turns(lines, "subs", "SUBS").count() == 12_000


def test_no_limit_takes_all_records(spark, dumps, sf001):
    lines = read_dump_files(spark, dumps)
    assert turns.extract_turns(lines, "subs", "SUBS", record_limit=None).agg(F.max("line_id")).first()[0] == 12_000
    assert extraction.limit_records(spark, sf001).count() == extraction.dump_turns(spark, sf001).count()


def test_any_number_of_closing_marks(spark):
    df = spark.createDataFrame([('Fin.””””” Otra»»»»»»»» cosa. El Dr.””””” Ruiz.',)], "t string")
    assert df.select(split_sentences(F.col("t"))).first()[0] == ["Fin.”””””", "Otra»»»»»»»» cosa.", "El Dr.””””” Ruiz."]


def test_run_from_files_equals_run_from_the_table(spark, data_root):
    root, base = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="from-files-")
    held = extraction.landed_lines(spark, root).orderBy("source_file", "line_uid").collect()
    for name in {r.source_file for r in held}:
        os.makedirs(os.path.dirname(f"{base}/dumps/{name}"), exist_ok=True)
        opened = gzip.open if name.endswith(".gz") else open
        with opened(f"{base}/dumps/{name}", "wt", encoding="utf-8", newline="") as f:
            f.write("\n".join(r.text for r in held if r.source_file == name))
    options = {"releases": 2, "lsh": LshParameters(bands=10, rows_per_band=5)}
    table = dedup.curate(spark, root, f"{base}/a", **options)
    files = dedup.curate(spark, root, f"{base}/b", dump_files=f"{base}/dumps", language_model=f"{base}/a/language_model", **options)
    rows = lambda df: sorted((r.document_ref, r.content) for r in df.collect())
    assert rows(table) == rows(files) and rows(table)
    assert {r.metadata.year for r in files.collect()} <= {"2018", "2016"}


def test_language_is_scored_once(spark, sf001):
    model, _ = language.fit_language_model(spark, tables.langid_samples(spark, sf001))
    from soliloquy.plans.language import clean_and_identify

    plan = clean_and_identify(spark, tables.saved_turns(spark, sf001), model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_repeated_id_is_an_error(spark, sf001):
    saved = tables.saved_turns(spark, sf001).dropDuplicates(["document_ref"]).limit(3)
    with pytest.raises(ValueError, match="share the dedup id"):
        dedup.deduplicate(saved.union(saved.withColumn("content", F.lit("otro"))), tempfile.mkdtemp())
