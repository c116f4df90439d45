"""Reference implementations of the queries in plain DuckDB SQL, over the same tables.

The statements favour clarity over performance and share no code with the Spark jobs, so tests can cross-check
the two. `<query>.sql` defines a query, and `shared/<name>.sql` defines an intermediate table.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(directory) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }


_QUERIES = _read_sql_files(_SQL_DIR)
_TABLES = _read_sql_files(_SQL_DIR / "shared") | _QUERIES


def list_sql_queries() -> list[str]:
    return sorted(_QUERIES)


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in _TABLES
    ]
    return list(
        dict.fromkeys(
            table
            for name in direct_deps
            for table in [*_resolve_dependencies(_TABLES[name]), name]
        )
    )


def prepend_shared_ctes(sql: str) -> str:
    """Prepend CTEs for the shared tables and other queries that `sql` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{_TABLES[name]}\n)" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def build_statement(query_name: str) -> str:
    """Build the complete SQL statement for a query. Running it requires a view named after each source table."""
    return prepend_shared_ctes(_QUERIES[query_name])
