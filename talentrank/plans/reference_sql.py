"""DuckDB reference SQL for queries whose result plain SQL can state.

Each file in sql/ is named after the query it checks; the tests compare the
Spark query with the SQL run by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("talentrank.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text("utf-8")
    return out
