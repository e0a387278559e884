"""Reference SQL definitions of job results.

Most jobs have a ``<job>.sql`` file next to them that computes the same result in DuckDB SQL,
written for clarity rather than scale. The tests compare each job against it, and it documents
exactly how each metric is defined.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE / "terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference queries by job name. They read views named after the input tables."""
    files = sorted(
        path for path in _PACKAGE.rglob("*.sql") if path != _SHARED_CTES_PATH
    )
    return {path.stem: with_shared_ctes(path.read_text("utf-8")) for path in files}
