"""Reference SQL definitions of the queries, used as documentation and to validate results independently.

Definitions live in each package's `sql` directory, use the DuckDB dialect, and favour readability over
performance. A definition can reference another as a table by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL query for `name` that runs against the snapshot tables."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend a SELECT statement's direct and transitive dependencies as CTEs."""
    dependencies = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(_load_statements()[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + query if ctes else query


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        set(_TABLE_REFERENCE_PATTERN.findall(statement)) & set(_load_statements())
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
