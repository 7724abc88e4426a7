"""Load the SQL statements for the predefined queries.

A file may start with ``-- uses: a, b`` to prepend the named files as common table
expressions (CTEs). ``${name}`` expands to a complete nested statement, whose table references
resolve to any CTEs of the same name in the enclosing file.
"""

from __future__ import annotations

import re
from pathlib import Path


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map file stems to paths for the predefined SQL files and those in ``extra_dirs``."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained DuckDB query over views named after the input tables."""
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            re.sub(
                r"\$\{(\w+)\}",
                lambda match: build_statement(match[1], *extra_dirs),
                sql,
            ),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
