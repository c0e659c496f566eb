"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

Each statement is a file in the `sql` folder of its query's package. A first line `-- uses: a, b` declares
other statements that it depends on as CTEs. A `${a}` placeholder inlines a whole statement, which then
sees any table that the enclosing `WITH` has redefined.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Queries based on a model, a sample or an estimate do not."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the fully resolved SQL, which only requires an export's tables to be registered as views."""
    return resolve_dependencies(_read_sql_file(name))


def resolve_dependencies(sql: str) -> str:
    """Prepend the statement's dependencies as CTEs and expand its placeholders."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_expand_placeholders(_read_sql_file(name))})"
        for name in _find_dependencies(sql)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_placeholders(sql)})"
        if ctes
        else _expand_placeholders(sql)
    )


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _find_dependencies(sql: str) -> list[str]:
    """Return the names of the statement's transitive dependencies in topological order."""
    uses_match = re.match(r"-- uses: (.*)", sql)
    names = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dependency
            for name in names
            for dependency in [*_find_dependencies(_read_sql_file(name)), name]
        )
    )


def _expand_placeholders(sql: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql)
