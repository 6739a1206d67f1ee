"""Table sources and sinks: declared schemas, readers, and catalog operations."""

from tablewright.sources.tables import SCHEMAS, read_table, Tables
