"""Reference SQL definitions (DuckDB dialect) used to validate query results.

Each definition is stored in the `sql` directory next to its query. A `-- uses: a, b` line declares
dependencies on other definitions, which can then be referenced as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the SQL for `name` as one SELECT over the raw tables, with dependencies as CTEs."""
    sql_by_name, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        deps[current] = uses_match.group(1).split(", ") if uses_match else []
        pending += [dep for dep in deps[current] if dep not in sql_by_name]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
