"""Independent DuckDB SQL reference implementations used to test the queries.

Each ``<query>.sql`` file is stored next to its query and reads the input tables by name. It may also
reference the shared definitions in ``views/``, which :func:`build_statement` prepends as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _SQL_DIR.glob("*/*.sql")
        if path.parent.name != "views"
    }


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(_files())


def _find_referenced_views(sql: str) -> dict[str, str]:
    views = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        if (path := _SQL_DIR / "views" / f"{name}.sql").exists():
            definition = path.read_text(encoding="utf-8")
            views |= _find_referenced_views(definition) | {name: definition}
    return views


def build_statement(query_name: str) -> str:
    """Build a query's SQL as a single statement that depends only on the input tables."""
    sql = _files()[query_name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{view} AS (\n{definition})"
        for view, definition in _find_referenced_views(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
