"""Reference implementations of the jobs in DuckDB SQL, assuming default settings and a UTC session.

The statements live in the `sql` folders next to the jobs. They favour clear correctness over
performance, and the tests compare every job's output with its statement. A `-- uses:` line declares
a statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def names() -> list[str]:
    return list(_SQL_FILES)


def read_statement(name: str) -> str:
    """Return the statement's SQL without its dependencies, which it references as tables."""
    return _SQL_FILES[name].read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the statement's direct and transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", read_statement(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*resolve_dependencies(direct), direct)
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a single query over the input tables, with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{read_statement(cte)})"
        for cte in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
