"""The analyses: one job per report, each a function of (spark, base_dir).

Reference SQL for a job, where its result can be stated in SQL, sits beside
the job's module as ``<job>.sql`` (DuckDB dialect, over views named like the
raw tables); :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
