"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these definitions in its `sql` directory. They favour clarity over scalability,
and the tests compare every Spark job against its reference query. They never run in production.

A file whose first line is `-- uses: a, b` may read the definitions `a` and `b` as tables.
"""

from collections.abc import Iterable, Mapping
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def load_sql_files(*folders: Path) -> dict[str, str]:
    """Recursively load SQL files from `folders` (this package by default), keyed by file stem."""
    sql_paths = [
        file
        for folder in folders or [Path(__file__).parent]
        for file in sorted(folder.rglob("*.sql"))
    ]
    return {file.stem: file.read_text(encoding="utf-8") for file in sql_paths}


def build_sql_statement(name: str, sql_by_name: Mapping[str, str] | None = None) -> str:
    """Build a single statement that computes `name` from the source tables, with its dependencies as CTEs."""
    sql_by_name = sql_by_name or load_sql_files()
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name, sql_by_name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> Iterable[str]:
    first_line = sql_by_name[name].partition("\n")[0]
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            yield from _resolve_dependencies(dependency.strip(), sql_by_name)
    yield name
