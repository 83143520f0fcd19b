"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<name>.sql`` file beside the plan modules computes the same rows as the query of that
name from the raw tables, registered as views under their table names. The test-suite runs both
and compares; the SQL is a specification, never used to compute results in Spark.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("cadenza.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("cadenza.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
