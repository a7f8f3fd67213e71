"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each package keeps these statements in its ``sql`` folder. They favor obvious correctness over
performance. A ``-- uses: a, b`` line declares a statement's dependencies.
"""

from collections.abc import Iterable
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_standalone_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return prepend_dependency_ctes(
        list_statement_files()[name].read_text(encoding="utf-8")
    )


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(_parse_dependencies(statement), list_statement_files(), ctes)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def _parse_dependencies(statement: str) -> list[str]:
    lines = (
        line for line in statement.splitlines() if line.startswith(_DEPENDENCY_PREFIX)
    )
    return [
        name.strip()
        for line in lines
        for name in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]


def _resolve_dependencies(
    names: Iterable[str], files: dict[str, Path], resolved: dict[str, str]
) -> None:
    for name in names:
        if name not in resolved:
            sql = files[name].read_text(encoding="utf-8")
            _resolve_dependencies(_parse_dependencies(sql), files, resolved)
            resolved[name] = sql
