"""Workforce jobs: declared-rule loading, ordered updates, the directory view and salary analytics."""

from importlib.resources import files


def oracle_sql(name: str) -> str:
    """Independent DuckDB SQL stating what job ``name`` returns (used by tests)."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
