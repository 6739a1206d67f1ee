"""Schema changes and insert defaults as DataFrame transforms.

Each check happens on the schema before any data moves, so a failing change raises
without touching the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaChangeError(ValueError):
    """A schema change that cannot apply (column exists, is missing, ...)."""


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add a NULL-filled column; raise if it exists."""
    if name in df.columns:
        raise SchemaChangeError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column; raise when it does not exist."""
    if name not in df.columns:
        raise SchemaChangeError(f"column {name!r} does not exist")
    return df.drop(name)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column; raise when the old name is missing or the new one taken."""
    if old not in df.columns:
        raise SchemaChangeError(f"column {old!r} does not exist")
    if new in df.columns:
        raise SchemaChangeError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def change_column_type(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Convert a column and its values (ANSI casts raise on values that do not fit)."""
    if name not in df.columns:
        raise SchemaChangeError(f"column {name!r} does not exist")
    return df.withColumn(name, F.col(name).cast(dtype))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaChangeError(f"columns missing: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_defaults(df: DataFrame, schema: T.StructType,
                   defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows as inserted into a table of ``schema``: omitted columns take their default.

    Only columns absent from ``df`` are filled (with the default, else NULL); explicit
    NULLs in supplied columns stay NULL, as with SQL ``INSERT`` column lists.
    """
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
