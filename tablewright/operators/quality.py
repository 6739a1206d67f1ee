"""Declared table rules re-expressed as checks that return the violating rows.

Parquet tables do not enforce NOT NULL, PRIMARY KEY or CHECK.  Each check here returns
one row per (violating row, rule) with the row's id, so a load can quarantine violations
and publish only passing rows.  A CHECK predicate fails only when it is FALSE; NULL passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """(row_id, rule='not_null:<col>') for every NULL in the listed columns."""
    rules = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns])
    return (df.select(F.col(id_col).alias("row_id"), F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull()))


def check_primary_key(df: DataFrame, keys: Sequence[str], id_col: str,
                      rule: str = "primary_key") -> DataFrame:
    """Rows whose key is NULL or shared with another row (each such row reported).

    Key multiplicities are counted with a partial aggregation and joined back, so a key
    repeated millions of times is not gathered into one task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    dup = df.join(counts.where(F.col("__n") > 1), list(keys), "left_semi")
    nulls = df.where(null_key)
    return dup.unionByName(nulls).select(F.col(id_col).alias("row_id"), F.lit(rule).alias("rule"))


def check_predicate(df: DataFrame, name: str, cond: Column, id_col: str) -> DataFrame:
    """Rows where ``cond`` is FALSE (NULL passes, as for SQL CHECK)."""
    return df.where(~F.coalesce(cond, F.lit(True))).select(
        F.col(id_col).alias("row_id"), F.lit(name).alias("rule"))


def assign_serial(df: DataFrame, name: str, order_by: Sequence[Column], start: int = 1) -> DataFrame:
    """Increasing surrogate keys ``start..start+n-1`` in ``order_by`` (see ``dense_ids``)."""
    from tablewright.operators.ranking import dense_ids
    out = dense_ids(df, list(order_by), name)
    return out.withColumn(name, F.col(name) + F.lit(start - 1)) if start != 1 else out


def with_rule_violations(df: DataFrame, id_col: str, not_null: Sequence[str] = (),
                         keys: Sequence[str] = (), predicates: Sequence[tuple[str, Column]] = (),
                         key_rule: str = "primary_key", out: str = "violations") -> DataFrame:
    """Attach an array of broken rule names to every row (empty when the row passes).

    One pass over the rows plus one partial aggregation for key uniqueness; the same
    column drives the violation report, the quarantine and the published rows.
    """
    rules = []
    if keys:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__key_n"))
        df = df.join(counts, list(keys), "left")
        bad_key = F.col("__key_n") > 1
        for k in keys:
            bad_key = bad_key | F.col(k).isNull()
        rules.append(F.when(bad_key, F.lit(key_rule)))
    rules += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    rules += [F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in predicates]
    arr = F.filter(F.array(*rules), lambda x: x.isNotNull()) if rules else F.array().cast("array<string>")
    out_df = df.withColumn(out, arr)
    return out_df.drop("__key_n") if keys else out_df


def violation_rows(checked: DataFrame, table_name: str, id_col: str,
                   violations: str = "violations") -> DataFrame:
    """One row per (violating row, rule): table_name, row_id (bigint), rule."""
    return checked.select(F.lit(table_name).alias("table_name"),
                          F.col(id_col).cast("bigint").alias("row_id"),
                          F.explode(violations).alias("rule"))
