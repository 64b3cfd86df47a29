"""Reference DuckDB SQL queries that define the expected job outputs.

The ``sql`` directories next to the jobs contain one query per result, written for clarity rather than
scalability. They share no code with the jobs, and the tests compare the two. A query reads input tables by
name and can include another query with ``{{name}}``. Timestamps are returned as timezone-naive UTC.

A query that omits nondeterministic columns notes this in its first line. The queries do not cover numeric
overflow, except for prices and returns.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_statements())


def get_sql_definition(name: str) -> str:
    """Return the named query with all includes expanded recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{get_sql_definition(match[1])}",
        _load_sql_statements()[name],
    )


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("barloom.plans", "barloom.streaming")
        for file in (files(package) / "sql").iterdir()
    }
