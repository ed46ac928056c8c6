"""Helpers to compare a Spark query with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("dump_lines", "saved_turns", "langid_samples", "drop_list", "dump_releases")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list:
    return sorted((_norm(r) for r in rows), key=repr)


def duckdb_rows(sql: str, root: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
