"""Independent DuckDB SQL implementations of the queries, used to cross-check Spark's results.

Each statement is stored in the ``sql`` directory next to its query's code and reads the data directory's tables
by name. A ``-- uses: a, b`` directive includes other statements as common table expressions (CTEs). ``a as b``
aliases a CTE to a table name, shadowing that table for subsequent statements.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Load the named SQL statement with all of its dependencies."""
    return with_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Resolve the query's ``uses`` directives recursively and prepend the dependencies as CTEs."""
    paths, ctes = find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            name, _, alias = entry.partition(" as ")
            if (alias or name) not in ctes:
                dependency_sql = paths[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[alias or name] = dependency_sql

    collect_dependencies(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
