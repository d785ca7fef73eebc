"""Reference SQL kept beside the jobs, for checking them with another engine.

Each ``sql/NAME.sql`` states in plain SQL over the raw tables (one view per
table name) what the job ``NAME`` returns. It runs on any engine with
standard SQL plus ``median`` and ``isnan``; the tests run it on DuckDB.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("riskframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("riskframe.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in available()}
