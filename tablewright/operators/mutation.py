"""UPDATE and DELETE as transforms that return a table's next state.

Every assignment of one update sees the old row (all expressions are evaluated in one
projection) and is cast back to the column's type, as a SQL UPDATE stores it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _typed(df: DataFrame, name: str, value: Column) -> Column:
    return value.cast(df.schema[name].dataType)


def update_all(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on every row, cast back to each column's type."""
    return df.withColumns({c: _typed(df, c, v) for c, v in assignments.items()})


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is TRUE; NULL or FALSE leaves the row unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, _typed(df, c, v)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is TRUE; NULL keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_from_peers(df: DataFrame, key: Column, target: Column, column: str,
                      donor: Column, preference: Column | None = None) -> DataFrame:
    """Set ``column`` on target rows from one donor row with an equal, non-NULL ``key``.

    Donors are reduced to one value per key with a partial aggregation (the smallest by
    ``preference``, then value) before a left join, so the row count never changes and a
    key held by many rows is not fanned out.
    """
    pref = preference if preference is not None else F.lit(0)
    donors = (df.where(key.isNotNull() & donor)
              .groupBy(key.alias("__key"))
              .agg(F.min(F.struct(pref.alias("p"), F.col(column).alias("v"))).alias("__d")))
    from tablewright.operators.joins import attach_small
    tagged = df.withColumn("__key", key)
    joined = attach_small(tagged, donors, ["__key"], "left", null_safe=False)
    new = F.when(target & F.col("__d").isNotNull(), F.col("__d.v")).otherwise(F.col(column))
    return joined.withColumn(column, new).drop("__key", "__d").select(*df.columns)


def insert_select(target: DataFrame, rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows aligned to ``target``'s columns (by position, or by the given column list)."""
    names = list(columns) if columns else target.columns
    if len(names) != len(rows.columns):
        raise ValueError("column count differs")
    aligned = rows.toDF(*names)
    return aligned.select(*[
        (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
