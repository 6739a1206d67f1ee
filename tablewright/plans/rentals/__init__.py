"""Film-rental reports over payment, rental, inventory, film, genre, customer and address."""

from importlib.resources import files


def oracle_sql(name: str) -> str:
    """Independent DuckDB SQL stating what report ``name`` returns (used by tests)."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
