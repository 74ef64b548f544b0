"""Jobs over a folder of tables.

Each job takes a session and the folder holding the input tables
(`<tables_dir>/<table>.parquet`) and returns its result as a DataFrame. Some
jobs have a reference statement in SQL beside them (`<job>.sql`), which states
the same result over the same tables for an independent engine to check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL statement stored beside the job `name`, if any."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that carry a reference SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
