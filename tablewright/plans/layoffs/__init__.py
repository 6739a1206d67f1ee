"""Layoff-report jobs: staged cleaning, audits, numbering, variants and trend tables."""

from importlib.resources import files


def oracle_sql(name: str) -> str:
    """Independent DuckDB SQL stating what job ``name`` returns (used by tests)."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
