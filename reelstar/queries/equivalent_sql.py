"""Independent DuckDB SQL implementations of the queries, over views named after the dataset's tables.

`sql/<query>.sql` holds one statement. It may reference the relations in `sql/shared/` by file name,
and those it depends on are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_queries_with_sql() -> list[str]:
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_equivalent_sql(query_name: str) -> str:
    """Return the self-contained SQL statement for a query from `list_queries_with_sql`."""
    return prepend_shared_ctes((_SQL_FOLDER / f"{query_name}.sql").read_text("utf-8"))


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes = {
        path.stem: path.read_text("utf-8") for path in _SQL_FOLDER.glob("shared/*.sql")
    }
    definitions = ",\n".join(
        f"{name} AS (\n{ctes[name]})"
        for name in dict.fromkeys(_resolve_cte_dependencies(sql, ctes))
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if definitions else sql


def _resolve_cte_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that `sql` references, directly or transitively, in dependency order."""
    referenced = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in ctes
    ]
    return [
        dependency
        for name in referenced
        for dependency in (*_resolve_cte_dependencies(ctes[name], ctes), name)
    ]
