"""Turn extraction: hand-derived fixture, partition independence, file reader, limits."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from soliloquy.operators import turns as T
from soliloquy.sources.dumps import read_dump_files

# Made-up subtitle dialogue for the test.
FILE = "- ¿Vienes?\r\n- Sí.\r\nAl bar franco-belga.\n07, 120--> 00:\n09, 450 Vale.\n- \n-"
EXPECTED = [(1, "¿Vienes?"), (2, "Sí.\nAl bar franco"), (3, "belga.\n07, 120"), (5, "> 00:\n09, 450 Vale.")]


def _lines(spark, name, content, start=0):
    # A file as landed lines: split at LF only, so CRs stay in the text like a dump table.
    rows = [(name, start + i, t) for i, t in enumerate(content.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_uid long, text string")


def test_fixture_turns(spark):
    turns = T.extract_turns(_lines(spark, "v2016-es.txt", FILE)).orderBy("line_id").collect()
    assert [(r.line_id, r.content) for r in turns] == EXPECTED
    first = turns[0]
    assert first.document_ref == "subs-es-2016-line-1"
    assert first.metadata.year == "2016" and first.metadata.family == "SUBS ES"
    assert first.file_name == "v2016-es.txt"


def test_record_limit_counts_blanks(spark):
    got = T.extract_turns(_lines(spark, "v2016-es.txt", FILE), record_limit=3).collect()
    assert sorted(r.line_id for r in got) == [1, 2]


def test_chunks_join_back_and_ignore_blocks(spark):
    lines = _lines(spark, "v2016-es.txt", FILE * 20)
    outs = []
    for blocks in (1, 3, 16):
        chunks = T.split_chunks(lines, blocks=blocks).orderBy("chunk_no").collect()
        assert [c.chunk_no for c in chunks] == list(range(len(chunks)))
        outs.append([c.chunk for c in chunks])
    assert outs[0] == outs[1] == outs[2]
    content = (FILE * 20).replace("\r\n", "\n").replace("\r", "\n")
    assert "-".join(outs[0]) == content


def test_line_dash_keeps_hyphenated_words(spark):
    got = T.extract_turns(_lines(spark, "v2016-es.txt", FILE), delimiter=T.LINE_INITIAL_DASH)
    contents = [r.content for r in got.orderBy("line_id").collect()]
    assert "Al bar franco-belga." in contents[1]
    assert all("\n-" not in c for c in contents)


def test_bad_names_rejected_and_year_clash_fails(spark):
    lines = _lines(spark, "vNEW/mono/es.txt.gz", "- a b c").unionByName(_lines(spark, "v2016-es.txt", "- x", 100))
    assert {r.metadata.year for r in T.extract_turns(lines).collect()} == {"2016"}
    clash = _lines(spark, "v2016-es.txt", "- x").unionByName(_lines(spark, "v2016/mono/es.txt.gz", "- y", 100))
    try:
        T.extract_turns(clash).collect()
    except Exception as e:
        assert "two dump files give release year 2016" in str(e)
    else:
        raise AssertionError("two files for one year must fail")


def test_gzip_plain_and_many_splits_read_alike(spark):
    root = tempfile.mkdtemp(prefix="dumps-")
    os.makedirs(os.path.join(root, "v2013", "mono"))
    body = (FILE + "\n") * 300
    with gzip.open(os.path.join(root, "v2013", "mono", "es.txt.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write(body)
    with open(os.path.join(root, "v2018-es.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_dump_files(spark, root)
        turns = T.extract_turns(lines)
        by_year = {}
        for r in turns.collect():
            by_year.setdefault(r.metadata.year, []).append((r.line_id, r.content))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(by_year["2013"]) == sorted(by_year["2018"])
    assert len(by_year["2013"]) == 4 * 300
    assert {r.source_file for r in lines.select("source_file").distinct().collect()} == {
        "v2013/mono/es.txt.gz",
        "v2018-es.txt",
    }


def test_invalid_utf8_fails(spark):
    root = tempfile.mkdtemp(prefix="dumps-bad-")
    with open(os.path.join(root, "v2016-es.txt"), "wb") as f:
        f.write(b"- hola\n- \xff\xfe adios\n")
    try:
        read_dump_files(spark, root).collect()
    except Exception as e:
        assert "UTF-8" in str(e)
    else:
        raise AssertionError("invalid UTF-8 must fail the read")


def test_first_text_line(spark):
    lines = _lines(spark, "v2016-es.txt", "- \n\n  Hola\nmundo")
    got = T.extract_turns(lines, keep_first_line=True).collect()
    assert [(r.content, r.first_line_uid) for r in got] == [("Hola\nmundo", 2)]


def test_repeated_rows_count_once(spark):
    once = _lines(spark, "v2016-es.txt", FILE * 3)
    twice = once.unionByName(once.where(F.col("line_uid") % 2 == 0))
    a = sorted(tuple(r) for r in T.split_chunks(once).collect())
    b = sorted(tuple(r) for r in T.split_chunks(twice).collect())
    assert a == b


def test_odd_tables_extract(spark, data_root):
    from soliloquy.plans.extraction import dump_turns

    odd = os.path.join(data_root, "odd")
    df = dump_turns(spark, odd)
    refs = df.select("document_ref")
    assert refs.count() == refs.distinct().count()
    assert df.where(F.col("content") == "").count() == 0


def test_chunks_reach_over_far_apart_lines(spark):
    size = 256
    uids = [-3, 5, size - 1, size, 3 * size + 1, 10**12, 10**12 + 1]
    texts = ["a-b\r", "c", "d-e\r", "f", "g", "-h", "i\r"]
    rows = [("v2016/mono/es.txt.gz", uid, text) for uid, text in zip(uids, texts)]
    lines = spark.createDataFrame(rows[::-1] + rows[2:5], "source_file string, line_uid long, text string")
    chunks = T.split_chunks(lines).orderBy("chunk_no").collect()
    assert [(r["chunk_no"], r["chunk"]) for r in chunks] == [(0, "a"), (1, "b\nc\nd"), (2, "e\nf\ng\n"), (3, "h\ni\n")]


def test_release_years_are_read_once_per_file(spark):
    lines = spark.createDataFrame([("v2016/mono/es.txt.gz", 1, "a")], "source_file string, line_uid long, text string")
    plan = T.accepted_files(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan[plan.rindex("Aggregate [source_file"):].split("\n", 1)[1]
