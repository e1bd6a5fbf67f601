"""DuckDB SQL versions of the queries, written against views named after the input tables."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_sources()


def build_statement(name: str) -> str:
    """Build the statement in ``<name>.sql``, including the statements it depends on as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_sources()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        ref
        for ref in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_sources()[name])
        if has_statement(ref)
    ]
    return list(
        dict.fromkeys(
            [*[dep for ref in direct_deps for dep in _resolve_dependencies(ref)], name]
        )
    )
