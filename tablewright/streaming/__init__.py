"""Structured Streaming jobs: exactly-once ingests and continuously maintained reports.

Sources are folders where files arrive (optionally narrowed by a file-name glob), read
with declared schemas.  Progress lives in a checkpoint folder, so a stopped job resumes
where it left off; sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that are idempotent per batch id, so a replayed batch never double-writes.
"""

from importlib.resources import files


def oracle_sql(name: str) -> str:
    """Independent DuckDB SQL for the final state a stream job must reach (used by tests)."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
