"""Loads the SQL definitions stored alongside the queries, used to cross-check results on a second engine.

Each ``<name>.sql`` is a single DuckDB statement over the input tables. A ``-- uses: a, b`` line declares
dependencies on other definitions, which the statement references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)

NAMES = frozenset(_SQL_FILES)


def get_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
        sql = _SQL_FILES[name].read_text()
        dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
