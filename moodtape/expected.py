"""DuckDB reference queries that compute the jobs' expected results from the landed tables.

Each ``sql`` directory contains one ``SELECT`` per file. A header such as ``-- uses: stored_days``
declares dependencies on other files, which are included as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("moodtape.plans", "moodtape.streaming")


def expected_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in statements:
            sql = _read_sql(cte_name)
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            statements[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL states the result of {name}")
