"""Cleaning rules against hand-derived cases, one rule and the whole cleaner."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soliloquy.functions import cleaning as C

# Each case: (input, output of the whole cleaner).
WHOLE_CLEANER = [
    ("[Suena un timbre]", "Suena un timbre"),
    ("[ruido\\]", "ruido\\"),
    ("[ruido\\]\n", "ruido\\"),
    ("[a\rb\\]", "a b\\"),
    ("[a\nb\\]", "a b\\]"),
    ("[Guion:\nAna Ruiz] y [otros", "Guion: Ana Ruiz y otros"),
    ("ver \\[nota\\] hoy", "ver \\[nota\\] hoy"),
    (" 1:02:03,456 ", ""),
    ("[12:30]", ""),
    ("١٢:٣٠", ""),
    ("hola\n12:30\nadiós", "hola 12:30 adiós"),
    ("09, 450 Vale.", "Vale."),
    ("10,000 personas", "personas"),
    ("> 00:\n09, 450 Vale.", "> 00: 09, 450 Vale."),
    ("Hasta luego. 41 00:", "Hasta luego."),
    ("Pasó en 1999:", "Pasó en"),
    ("Mamá. 00:", "Mamá. 00:"),
    ("<i>uno<br>dos</i>", "unodos"),
    ("a < b y\nc > d", "a d"),
    ("a <> b", "a <> b"),
    ("a&ntilde;o &#241; &eñe; fin", "ao fin"),
    ("a&#xF1;o", "a&#xF1;o"),
    ("\t uno  dos\u001f\ntres\u0085", "uno dos tres"),
    ("a​b", "a​b"),
    ("<i>12:30</i>", "12:30"),
    ("", ""),
    (None, None),
]

SINGLE_RULE = [
    ("unwrap_stage_direction", "[a]\nb", "[a]\nb"),
    ("unwrap_stage_direction", "[a]\n", "a\n"),
    ("strip_brackets", "\\[", "\\["),
    ("strip_brackets", "[Guion:", "Guion:"),
    ("blank_timestamp", "１２:３０", ""),
    ("strip_trailing_timestamp", "x 12 34 56:", "x 12"),
    ("strip_trailing_timestamp", "12 345:", "12"),
    ("strip_html_tags", "a < b y c > d", "a  d"),
    ("strip_html_tags", "<<a>b", "b"),
    ("strip_html_tags", "x<" * 50, "x<" * 50),
    ("strip_html_entities", "&quot;hola&#34;", "hola"),
    ("normalize_whitespace", "\t uno  dos\n", "uno dos"),
]


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()
    return [r.o for r in got]


def test_whole_cleaner(spark):
    got = _run(spark, [c[0] for c in WHOLE_CLEANER], C.clean_text)
    assert got == [c[1] for c in WHOLE_CLEANER]


@pytest.mark.parametrize("rule,text,expected", SINGLE_RULE)
def test_single_rule(spark, rule, text, expected):
    assert _run(spark, [text], C.RULES[rule]) == [expected]


def test_not_idempotent(spark):
    once = _run(spark, ["<i>12:30</i>"], C.clean_text)
    assert once == ["12:30"]
    assert _run(spark, once, C.clean_text) == [""]


def test_long_runs_do_not_stall(spark):
    # Long digit, space and '<' runs; each must finish quickly.
    texts = ["1" * 30000 + " x:", " " * 30000 + "a", "<" * 30000, "1 " * 15000 + "0:"]
    got = _run(spark, texts, C.clean_text)
    assert got[2] == "<" * 30000
    assert got[1] == "a"


def test_word_count(spark):
    texts = ["", "   ", "a b", "¿Vienes?", "a​b", None, "uno dos  tres"]
    assert _run(spark, texts, C.word_count) == [0, 0, 2, 1, 1, None, 3]


def test_subset_keeps_order(spark):
    got = _run(spark, ["[ 12:30 ]"], lambda c: C.clean_text(c, ["normalize_whitespace", "unwrap_stage_direction"]))
    assert got == ["12:30"]


def test_words_of_cleaned_texts_are_counted_by_their_spaces(spark):
    texts = ["", " \t", "uno", " uno  dos\r\n[tres] ", "a <b> c &amp; d", "12, 345 a", "x 41 00:", "​ 　y", None]
    cleaned = spark.createDataFrame([(t,) for t in texts], "text string").select(C.clean_text("text").alias("text"))
    counts = cleaned.select(C.cleaned_word_count("text"), C.word_count("text")).collect()
    assert [a for a, _ in counts] == [b for _, b in counts] == [0, 0, 1, 3, 3, 1, 1, 2, None]
