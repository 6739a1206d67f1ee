"""Reporting shapes behind dashboards and pivot tables.

All of these are one or two aggregations over the fact rows; the only windows run over
already-aggregated relations (a handful of periods, genres or stores).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _filtered(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.where(F.coalesce(where, F.lit(False)))


def kpi_summary(df: DataFrame, measures: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """One row of headline aggregates, even when nothing matches."""
    return _filtered(df, where).agg(*[expr.alias(name) for name, expr in measures.items()])


def measure_by_dimension(df: DataFrame, dims: Sequence[str], measures: Mapping[str, Column],
                         rank_by: str | None = None, rank_col: str = "rank",
                         where: Column | None = None) -> DataFrame:
    """Aggregates per dimension value, optionally ranked (``1 + number of larger values``).

    The rank window runs over the aggregated rows (one per dimension value).
    """
    out = _filtered(df, where).groupBy(*dims).agg(*[e.alias(n) for n, e in measures.items()])
    if rank_by:
        out = out.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(rank_by).desc())).cast("int"))
    return out


def pivot_table(df: DataFrame, rows: Sequence[str], column: Column, values: Sequence[str],
                measure: str, names: Sequence[str] | None = None, fill=None) -> DataFrame:
    """``rows`` x one output column per listed value of ``column``, summing ``measure``.

    The value list is given, so Spark needs no extra pass to discover it; cells without
    rows are ``fill`` when given.
    """
    out = df.withColumn("__pivot", column).groupBy(*rows).pivot("__pivot", list(values)).agg(F.sum(measure))
    names = list(names or values)
    renamed = out.select(*rows, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    if fill is not None:
        renamed = renamed.select(*rows, *[F.coalesce(F.col(n), F.lit(fill)).alias(n) for n in names])
    return renamed


def nested_subtotals(df: DataFrame, levels: Sequence[str], measures: Mapping[str, Column],
                     level_col: str = "level") -> DataFrame:
    """Detail rows plus subtotals for each prefix of ``levels`` and a grand total.

    ``level`` counts the rolled-up columns: 0 for detail rows, len(levels) for the total.
    """
    level = sum((F.grouping(c) for c in levels[1:]), F.grouping(levels[0]))
    return df.rollup(*levels).agg(level.cast("int").alias(level_col),
                                  *[e.alias(n) for n, e in measures.items()])


def count_crosstab(df: DataFrame, row: str, column: Column, values: Mapping[str, object]) -> DataFrame:
    """Row counts per ``row`` and per listed ``column`` value, 0 for empty cells."""
    return df.groupBy(row).agg(*[F.count_if(column == F.lit(v)).cast("bigint").alias(name)
                                 for name, v in values.items()])


def share_of_total(df: DataFrame, dim: str, measure: str, total: Column, name: str = "share") -> DataFrame:
    """Aggregate per ``dim`` and divide by a scalar ``total`` (a one-row subquery)."""
    agg = df.groupBy(dim).agg(F.sum(measure).alias(measure))
    return agg.withColumn(name, F.try_divide(F.col(measure), total).cast("double"))


def top_bottom_n(agg: DataFrame, dim: str, measure: str, n: int) -> DataFrame:
    """The ``n`` largest and ``n`` smallest rows (ties by ``dim``), labelled by end.

    Each end is a global top-k (TakeOrderedAndProject: per-task top-k, then a merge), so
    no full sort happens.
    """
    top = (agg.orderBy(F.col(measure).desc_nulls_last(), F.col(dim).asc()).limit(n)
           .withColumn("end", F.lit("top")))
    bottom = (agg.orderBy(F.col(measure).asc_nulls_last(), F.col(dim).asc()).limit(n)
              .withColumn("end", F.lit("bottom")))
    w_top = Window.partitionBy("end").orderBy(F.col(measure).desc_nulls_last(), F.col(dim).asc())
    w_bot = Window.partitionBy("end").orderBy(F.col(measure).asc_nulls_last(), F.col(dim).asc())
    return (top.withColumn("position", F.row_number().over(w_top))
            .unionByName(bottom.withColumn("position", F.row_number().over(w_bot))))


def period_trend(df: DataFrame, ts: str, grain: str, measures: Mapping[str, Column],
                 out: str = "period_start") -> DataFrame:
    """Aggregates per calendar period (day, week, month, quarter or year) of ``ts``."""
    period = F.to_date(F.date_trunc(grain, F.col(ts)))
    return df.groupBy(period.alias(out)).agg(*[e.alias(n) for n, e in measures.items()])


def peak_periods(df: DataFrame, period: Column, measure: Column, name: str,
                 period_name: str, rank_col: str) -> DataFrame:
    """Totals per recurring period (such as calendar month) ranked largest first."""
    agg = df.groupBy(period.alias(period_name)).agg(measure.alias(name))
    return agg.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(name).desc())))


def cost_per_entity(df: DataFrame, dims: Sequence[str], entity: str, cost: str,
                    names: Sequence[str] = ("total", "entities", "per_entity"),
                    precision: int = 18) -> DataFrame:
    """Total cost (0 when none), distinct entities and exact cost per entity, per group.

    The per-entity figure is total / entities rounded once to cents, halves away from zero.
    """
    from tablewright.functions.numeric import exact_mean
    total, entities, per = names
    agg = df.groupBy(*dims).agg(
        F.coalesce(F.sum(cost), F.lit(0)).cast(f"decimal({precision},2)").alias(total),
        F.count_distinct(entity).alias(entities))
    return agg.withColumn(per, exact_mean(F.col(total), F.col(entities), precision=precision))
