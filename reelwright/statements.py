"""Reference SQL queries for validating each job's output against another engine.

Each query is stored in a `sql` directory next to its job and is named after the job. The queries use
the DuckDB dialect and expect the raw tables to be registered as views with the same names.
"""

from importlib.resources import files

_PACKAGES = ("reelwright.plans", "reelwright.streaming")


def sql_statements() -> dict[str, str]:
    """Return the reference SQL queries, keyed by job name."""
    paths = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return dict(
        sorted(
            (path.name.removesuffix(".sql"), path.read_text(encoding="utf-8"))
            for path in paths
        )
    )
