"""Reference SQL implementations of the queries, used to cross-check their results with DuckDB.

Each package keeps its statements in a ``sql`` directory. They deliberately omit the scalability optimizations
used in the Spark code. A first line of ``-- uses: a, b`` includes other statements as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared helpers."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_statement(name: str) -> str:
    """Build a DuckDB query with its dependencies as CTEs. It expects views named after the data directory's tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
            sql = path.read_text(encoding="utf-8")
            if uses_match := re.match(r"-- uses: (.*)", sql):
                for dependency in uses_match[1].split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
