"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query.

Each ``<query>.sql`` file reads the feeds as views named after their tables. The test suite runs
these in DuckDB and compares them with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {
        p.name[:-4]: p.read_text(encoding="utf-8")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
