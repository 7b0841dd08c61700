"""Reference SQL for the queries, written independently of the DataFrame plans.

Each ``{query}.sql`` states in plain SQL (DuckDB dialect, tables as views
under their names, observation date 2024-09-30) what the query of the same
name returns.  The test-suite runs both and compares them row by row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
