"""Reference SQL queries for the expected job outputs, which the tests run in DuckDB.

Each job's query is stored in `<function name>.sql` next to its module. A `${name}` placeholder
refers to the subquery in this package's `<name>.sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if its result is an estimate or a fitted model."""
    package, _, _ = job.__module__.rpartition(".")
    sql_file = files(package) / f"{job.__name__}.sql"
    return (
        expand_subqueries(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def expand_subqueries(statement: str) -> str:
    """Recursively replace each `${name}` placeholder with its subquery."""

    def load_subquery(match: re.Match) -> str:
        sql_file = files(__package__) / f"{match[1]}.sql"
        return f"(\n{expand_subqueries(sql_file.read_text('utf-8'))})"

    return _SUBQUERY_PATTERN.sub(load_subquery, statement)
