"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tests run each statement over the same Parquet tables, registered as
views under their table names, and compare it with the Spark job. The SQL
files sit beside the operators they describe, in ``operators/sql``.
"""

from __future__ import annotations

from importlib import resources


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("clinicflow.operators") / "sql"
    out = {}
    if folder.is_dir():
        for f in sorted(folder.iterdir(), key=lambda p: p.name):
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
