"""The JVM whitespace, digit and word classes agree with Python's on every code point."""

from pyspark.sql import functions as F

from soliloquy.functions import cleaning as C

CODE_POINTS = [c for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF]


def _frame(spark, make):
    rows = [(c, make(chr(c))) for c in CODE_POINTS]
    return spark.createDataFrame(rows, "cp int, t string").repartition(8)


def _text(ch):
    return f" a{ch}{ch}b "


def test_whitespace_class_matches_python(spark):
    df = _frame(spark, _text).select(
        "cp",
        C.normalize_whitespace(F.col("t")).alias("n"),
        C.word_count(F.col("t")).alias("w"),
        C.strip_ws(F.col("t")).alias("s"),
    )
    bad = []
    for r in df.collect():
        text = _text(chr(r.cp))
        if (r.n, r.w, r.s) != (" ".join(text.split()), len(text.split()), text.strip()):
            bad.append(hex(r.cp))
    assert bad == []


def test_digit_class_matches_python(spark):
    df = _frame(spark, lambda ch: f"{ch}{ch}:{ch}{ch}").select("cp", C.blank_timestamp(F.col("t")).alias("o"))
    bad = [hex(r.cp) for r in df.collect() if (r.o == "") != chr(r.cp).isdecimal()]
    assert bad == []


def test_word_class_matches_python(spark):
    df = _frame(spark, lambda ch: f"x&{ch}{ch};y").select("cp", C.strip_html_entities(F.col("t")).alias("o"))
    bad = [hex(r.cp) for r in df.collect() if (r.o == "xy") != (chr(r.cp).isalnum() or chr(r.cp) == "_")]
    assert bad == []
