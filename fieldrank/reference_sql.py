"""DuckDB statements that state what each query returns, used as independent checks.

Each statement lives in ``fieldrank/sql/<query>.sql`` and reads the raw feeds
as views named after the tables. The statements are written independently of
the Spark plans (correlated subqueries instead of windows and spreads), so a
match is evidence that both are right.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("fieldrank.sql").joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("fieldrank.sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
