"""Plain SQL statements of what some jobs compute, used to test them.

Each ``<job>.sql`` file beside the plans states one job's result over the raw
tables (registered as views under their table names) in portable SQL,
written for DuckDB.  ``study_prefix.sql`` holds the common definitions that
the statements build on.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "study_prefix"


def statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    files = resources.files("metroscope.plans")
    return sorted(
        f.name[:-4] for f in files.iterdir() if f.name.endswith(".sql") and f.name[:-4] != PREFIX
    )


def statement(name: str) -> str:
    """The full SQL statement of one job: the shared definitions, then its query."""
    files = resources.files("metroscope.plans")
    body = (files / f"{name}.sql").read_text()
    prefix = (files / f"{PREFIX}.sql").read_text()
    return prefix.rstrip() + "\n" + body
