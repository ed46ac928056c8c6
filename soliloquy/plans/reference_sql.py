"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each query's SQL sits beside this module as ``<query>.sql`` and reads the input tables
as views of the same names.  The tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


QUERIES: dict[str, str] = {name: load(name) for name in available()}
