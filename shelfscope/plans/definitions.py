"""Plain SQL definitions of the named queries, used to verify their results with DuckDB."""

import re
from importlib.resources import files

_SQL_DIR = files("shelfscope.plans") / "sql"


def list_definitions() -> list[str]:
    """List the names of all SQL definitions, including queries and their shared CTEs."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def sql_definition(name: str) -> str:
    """Return the definition `name` as a single SQL statement over the dataset's tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the definitions named in `-- uses:` lines, and their own dependencies, as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_deps = [name for line in lines for name in line.split(", ")]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]
