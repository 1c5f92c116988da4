"""Reference implementations of the queries in DuckDB SQL, run against views named after the tables.

The statements favour clarity over scalability and are written independently of the Spark plans. The tests compare
the results of both. Each statement declares its dependencies in a `-- uses: ...` line.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDER = resources.files("shelfscan.queries") / "sql"


def _read_sql_file(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE)
    dependencies = [
        step
        for dependency in (uses_match[1].split(", ") if uses_match else [])
        for step in _resolve_dependencies(dependency)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def list_statement_names() -> list[str]:
    """Return the names of all statements, including both queries and their shared steps."""
    return sorted(entry.name.removesuffix(".sql") for entry in _FOLDER.iterdir())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_read_sql_file(step)})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
