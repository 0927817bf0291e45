"""DuckDB SQL that recomputes a job's result from the same tables, kept beside the jobs.

Each ``<job>.sql`` file in this folder runs over the input tables registered as views under
their own names. The test suite compares every job that has such a file with the SQL result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
