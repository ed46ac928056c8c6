"""Wrongly encoded dump lines come back as they were; the bytes are made up for the test."""

from pyspark.sql import functions as F

from soliloquy.plans import extraction
from soliloquy.sources.encoding import restored_lines

SPANISH = ["- El niño llegó mañana.", "¿Qué pasó?", "nada", "", "Un café, señor", "dice niÃ±o aquí"]


def stored(spark, documents):
    """Lines whose ``text`` holds the given bytes."""
    rows = [(100 * at + no, file, subtitle, line) for at, (file, subtitle, lines) in enumerate(documents) for no, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_uid long, source_file string, subtitle_id long, text binary")
    return table.withColumn("text", F.col("text").cast("string"))


def twice(text):
    return text.encode().decode("latin-1").encode()


def restored(table):
    return [(r.text, r.repaired) for r in restored_lines(table).orderBy("line_uid").collect()]


def test_each_document_is_read_in_its_encoding(spark):
    plain = [x.encode() for x in SPANISH]
    # Latin-1 can't hold the euro sign, so that line stayed in UTF-8.
    latin = [x.encode("latin-1") for x in SPANISH] + ["cinco €".encode()]
    double = [twice(x) for x in [*SPANISH, "cinco €"]]
    got = restored(stored(spark, [("f", 1, plain), ("f", 2, latin), ("f", 3, double), ("g", 3, plain)]))
    changed = [x not in ("nada", "") for x in SPANISH]
    want = [(x, False) for x in SPANISH]
    want += [*zip(SPANISH, changed), ("cinco €", False)] + [*zip(SPANISH, changed), ("cinco €", True)]
    assert got == want + [(x, False) for x in SPANISH]


def test_odd_lines(spark):
    # A tie, a null, a document without a telling line, and one bad line in a sound document.
    got = restored(stored(spark, [("f", 1, ["ñ".encode(), twice("ñ")]), ("f", 2, [None, b"abc"]), ("f", None, [b"a\xf1o"]), ("f", 4, [b"a\xf1o", "mañana".encode(), "sí".encode()])]))
    assert got == [("ñ", False), ("Ã±", False), (None, False), ("abc", False), ("año", True), ("año", True), ("mañana", False), ("sí", False)]


def test_turns_are_extracted_from_the_repaired_dump(spark, tmp_path):
    file = "v2013/mono/es.txt.gz"
    lines = stored(spark, [(file, 1, [b"- a\xf1o nuevo", b"vida nueva"]), (file, 2, [twice("- sí señor")])]).withColumn("landed_at", F.lit("2020-01-01").cast("timestamp"))
    rows = extraction.repair_dump(lines.union(lines), str(tmp_path))
    assert rows.columns == ["line_uid", "text", "repaired"] and rows.count() == 3
    assert [r.content for r in extraction.dump_turns(spark, str(tmp_path)).orderBy("line_id").collect()] == ["año nuevo\nvida nueva", "sí señor"]
