"""What each query returns, stated a second time in plain DuckDB SQL. The tests hold the queries to it.

A statement may open with ``-- uses: a, b=c``. That puts ``parts/a.sql`` in scope as the table ``a`` and
``parts/c.sql`` as ``b``; a name that is already in scope keeps its meaning.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql(path: str, scope: dict[str, str]) -> str:
    text = files(__name__).joinpath(f"{path}.sql").read_text(encoding="utf-8")
    for uses in re.findall(r"^-- uses: (.*)$", text, re.MULTILINE):
        for use in uses.split(", "):
            name, _, part = use.partition("=")
            if name not in scope:
                scope[name] = _read_sql(f"parts/{part or name}", scope)
    return text


def get_query_sql(name: str) -> str:
    """The self-contained SQL of the query ``name``, over views named after the input tables."""
    scope: dict[str, str] = {}
    body = _read_sql(name, scope)
    tables = ",\n".join(
        f"{table} AS MATERIALIZED (\n{text})" for table, text in scope.items()
    )
    return f"WITH {tables}\nSELECT * FROM (\n{body})" if scope else body


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
