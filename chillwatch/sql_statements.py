"""Plain-SQL statements of what several jobs return, kept beside the jobs.

Each ``plans/<name>.sql`` file restates one job in portable SQL over the input
tables registered as views under their own names. The test suite runs them in
DuckDB and compares the rows with the Spark job, so every such job has an
independent second implementation.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating job ``name``."""
    return resources.files("chillwatch.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files("chillwatch.plans").iterdir()
                  if p.name.endswith(".sql"))
