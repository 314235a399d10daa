"""Load the DuckDB reference queries that tests use to validate results independently of Spark.

Each query is a `.sql` file next to the code it validates. Two comment directives declare dependencies:

    -- uses: a, b    exposes a.sql and b.sql as CTEs
    -- bronze: c     substitutes c.sql for the movies_bronze table in the query and its dependencies
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _parse_directive(name: str, directive: str) -> list[str]:
    lines = re.findall(
        rf"^-- {directive}: (.+)$", _read_sql_files()[name], re.MULTILINE
    )
    return [dependency for line in lines for dependency in line.split(", ")]


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, in topological order."""
    ctes = {}
    for source in _parse_directive(name, "bronze"):
        ctes |= _resolve_dependencies(source) | {
            "movies_bronze": f"SELECT * FROM {source}\n"
        }
    for dependency in _parse_directive(name, "uses"):
        ctes |= _resolve_dependencies(dependency)
    return ctes | {name: _read_sql_files()[name]}


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _read_sql_files()


def load_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs, so it needs only the input table views."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
