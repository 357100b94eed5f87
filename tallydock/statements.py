"""Independent reference implementations of the jobs in DuckDB SQL.

Each package stores its reference queries in ``sql/<job>.sql``. They favor clarity over speed, read the input
tables by name, and build on the shared CTEs in ``model/sql``. Tests compare job output against these queries.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "model" / "sql"


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> dict[str, str]:
    """Return the shared CTEs that a statement transitively depends on, in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            dependencies |= _resolve_dependencies(shared_ctes[name], shared_ctes) | {
                name: shared_ctes[name]
            }
    return dependencies


def build_standalone_sql(sql: str) -> str:
    """Build a standalone statement by prepending the shared CTEs it depends on."""
    shared_ctes = {
        path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    cte_clauses = [
        f"{name} AS (\n{body})"
        for name, body in _resolve_dependencies(sql, shared_ctes).items()
    ]
    return (
        "WITH "
        + ",\n".join([*cte_clauses, f"result AS (\n{sql}\n)"])
        + "\nSELECT * FROM result"
    )


def load_statements() -> dict[str, str]:
    """Load each job's standalone SQL statement, keyed by job name."""
    paths = sorted(
        path
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: build_standalone_sql(path.read_text()) for path in paths}
