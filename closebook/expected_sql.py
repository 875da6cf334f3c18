"""Reference implementations of the reports in DuckDB SQL, to verify the Spark plans independently.

Each ``sql/<name>.sql`` file is in the package of the report it implements. It reads source tables
by name, and can reference other SQL files as tables by declaring them on its first line:
``-- uses: <name>, <name>``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_names() -> set[str]:
    """Return the names of all SQL files."""
    return set(_find_sql_files())


def build_expected_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dependency} AS (\n{_read_sql(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _resolve_dependencies(name: str) -> dict[str, None]:
    """Return ``name`` and its transitive dependencies, deduplicated and in topological order."""
    first_line = _read_sql(name).splitlines()[0]
    ordered: dict[str, None] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            ordered |= _resolve_dependencies(dependency.strip())
    return ordered | {name: None}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
