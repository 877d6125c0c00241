"""Reference SQL for the named queries, in DuckDB's dialect.

The statements are meant for small tables (some compare all row pairs) and read the inputs as views of the same names.
A statement may reference the CTEs defined in ``sql/shared``. CTEs built on ``raw_rows`` read the landed
prices, unless the statement overrides the source with a line such as ``-- raw_rows: landed_reports``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Load a query's SQL, including the shared CTEs it depends on."""
    return prepend_shared_ctes((SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` needs, in dependency order."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in (SQL_FOLDER / "shared").glob("*.sql")
    }
    source_override = re.search(r"^-- raw_rows: (\w+)$", statement, re.MULTILINE)
    shared_ctes["raw_rows"] = (
        f"SELECT * FROM {source_override[1] if source_override else 'landed_prices'}\n"
    )
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                resolve_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    resolve_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )
