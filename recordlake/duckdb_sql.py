"""Load the DuckDB SQL that serves as an independent reference implementation of the queries.

Each `<package>/sql/<name>.sql` contains one SELECT over the input tables. A `-- uses: a, b` line
declares dependencies on other SQL files, which it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement with all of its dependencies."""
    return prepend_dependencies(_text(name))


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of the query's dependencies in topological order."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)", query, re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )
