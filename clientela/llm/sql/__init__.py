"""The exact corpus queries stated a second time in plain SQL for DuckDB; tests compare the two."""

from importlib import resources


def get_statement(name: str) -> str:
    """The statement for the query of this name, over views named after the tables."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
