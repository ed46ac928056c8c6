"""Every query that has reference SQL returns the same rows as DuckDB over the tables."""

import pytest

from soliloquy.plans import cleaning, dedup, extraction, language, reference_sql, sentences
from tests.reference import duckdb_rows, normalize

MODULES = (cleaning, extraction, language, dedup, sentences)


def _job(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    got = normalize(df.collect())
    want = normalize(duckdb_rows(reference_sql.QUERIES[name], sf001))
    assert len(got) == len(want)
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:2]
        raise AssertionError(f"{name}: first differences {bad!r}"[:3000])
