"""Reference implementations of the queries in plain SQL for DuckDB.

The statements share no code with the Spark jobs and are not designed to scale; the tests compare
the two. ``<query>.sql`` implements one query using the shared CTEs that ``terms.sql`` defines over
views named after the raw tables.
"""

from importlib import resources

TERMS = "terms"


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    files = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in files if name.endswith(".sql")} - {TERMS}
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query with its default parameters."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(select_sql: str) -> str:
    """Wrap ``select_sql`` so that the shared CTEs are in scope."""
    return f"{_read_sql_file(TERMS)}\nSELECT * FROM (\n{select_sql}\n)"


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
