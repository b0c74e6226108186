"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``NAME.sql`` beside the job modules computes the same result as job ``NAME`` over
tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``NAME.sql`` in this package."""
    return resources.files("listenlake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("listenlake.plans").iterdir() if p.name.endswith(".sql"))
