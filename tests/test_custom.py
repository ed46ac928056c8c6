"""Caller-supplied modifiers, scorers and extractors."""

import pytest
from pyspark.sql import functions as F

from soliloquy.operators import custom


def test_modify_overwrites_or_adds(spark):
    df = spark.createDataFrame([("Ab", None)], "a string, b string")
    assert custom.modify(df, F.upper, ["a", "b"]).collect() == [("AB", None)]
    assert custom.modify(df, F.lower, "a", "c").first().asDict() == {"a": "Ab", "b": None, "c": "ab"}
    with pytest.raises(ValueError):
        custom.modify(df, F.upper, ["a", "b"], "c")


def test_score_filter_keeps_the_score(spark):
    df = spark.createDataFrame([("hola",), ("00:01",), ("a 1",), ("",), (None,)], "t string")
    got = custom.score_filter(df, custom.letter_share, "t", "s", lambda s: s >= 0.5)
    assert sorted(map(tuple, got.collect())) == [("a 1", 0.5), ("hola", 1.0)]
    assert custom.score_filter(df, custom.letter_share, "t", "s").count() == 5


def test_extract_records_numbers_before_it_drops(spark):
    df = spark.createDataFrame([(1, "x,,y"), (2, "")], "id int, t string")
    got = custom.extract_records(df, "t", lambda t: F.split(t, ","), lambda rows: rows.where("record != ''"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, "x"), (1, 2, "y")]
