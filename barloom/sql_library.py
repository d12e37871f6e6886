"""DuckDB reference queries for cross-checking job results on small datasets.

Each ``sql/<name>.sql`` file next to the jobs contains one query over the input tables. A
``-- uses: a, b`` line declares the other queries it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order, followed by the query itself."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
