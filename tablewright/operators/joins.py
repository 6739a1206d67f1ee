"""Join helpers.

Spark chooses the algorithm: a side whose scan statistics or runtime (adaptive) size is under
the broadcast threshold is broadcast, larger sides are shuffled and skewed partitions are
split by adaptive execution.  Explicit broadcast hints are used only for relations whose
size is bounded by construction (one-row scalars, per-partition offsets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest aggregated side that ``attach_small`` broadcasts after measuring it: every
# executor holds a copy and the driver assembles it, so the bound is in bytes.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed on top of the column values (row header, null bits, hashing).
ROW_OVERHEAD_BYTES = 16


def _fixed_width(dtype: T.DataType) -> int | None:
    """Bytes a value of a fixed-width type takes; None for strings, binaries and nesting."""
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    return None


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df`` from one aggregation pass.

    Fixed-width columns count their type's width; strings and binaries count their
    actual octets; nested values count the octets of their JSON text.
    """
    fixed = 0
    variable = []
    for field in df.schema.fields:
        width = _fixed_width(field.dataType)
        if width is not None:
            fixed += width
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.octet_length(F.col(f"`{field.name}`")))
        else:
            variable.append(F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`")))))
    total = F.lit(0).cast("long")
    for v in variable:
        total = total + F.coalesce(v, F.lit(0)).cast("long")
    rows, var_bytes = df.agg(F.count(F.lit(1)), F.sum(total)).first()
    return rows, rows * (fixed + ROW_OVERHEAD_BYTES) + (var_bytes or 0)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    renamed = {k: f"__r_{k}" for k in keys}
    r = right
    for k, tmp in renamed.items():
        r = r.withColumnRenamed(k, tmp)
    cond = [left[k].eqNullSafe(r[tmp]) for k, tmp in renamed.items()]
    return left.join(r, cond, how).drop(*renamed.values())


def attach_small(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 null_safe: bool = True, max_bytes: int | None = None) -> DataFrame:
    """Join a per-key aggregate back to the rows, broadcasting it when it is measured small.

    Joining rows to per-group statistics on a low-cardinality key (a genre, a title, a
    department) as a shuffle join would send each group's rows to one task.  The
    aggregate is pinned with a checkpoint (computed once), measured, and broadcast when
    it takes at most ``max_bytes``; a larger aggregate means many groups, where a
    shuffled join (with adaptive skew splitting) is the right plan.
    """
    from tablewright.session import stable
    pinned = stable(right)
    limit = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    _, size = measured_size(pinned)
    side = F.broadcast(pinned) if size <= limit else pinned
    if null_safe:
        return join_null_safe(left, side, keys, how)
    return left.join(side, list(keys), how)


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner equi-join; Spark picks broadcast or shuffle from measured sizes."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left equi-join; unmatched left rows keep NULLs on the right."""
    return left.join(right, on, "left")


def join_anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (NULL keys never match)."""
    return left.join(right, on, "left_anti")


def join_self_parent(df: DataFrame, key: str, parent_key: str, parent_cols: Sequence[str],
                     prefix: str = "parent_") -> DataFrame:
    """Attach the parent row's columns (prefixed) by ``parent_key = key``; roots keep NULLs."""
    parent = df.select(F.col(key).alias(f"{prefix}{key}"),
                       *[F.col(c).alias(f"{prefix}{c}") for c in parent_cols])
    return df.join(parent, df[parent_key] == parent[f"{prefix}{key}"], "left").drop(f"{prefix}{key}")


def with_group_aggregate(df: DataFrame, keys: Sequence[str], aggs: dict,
                         null_safe: bool = True) -> DataFrame:
    """Attach per-group aggregates to every row without a window.

    A window partitioned by a few large groups sends each group to one task; aggregating
    first (map-side partial aggregation) and joining the small result back does not.
    ``aggs`` maps output names to aggregate Columns.
    """
    stats = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return attach_small(df, stats, keys, "inner", null_safe=null_safe)


def correlated_filter(df: DataFrame, keys: Sequence[str], value: str, agg, op) -> DataFrame:
    """Keep rows where ``op(value, agg over rows with the same keys)`` is true.

    Rows whose key is NULL have no peers (SQL ``=`` never matches NULL) and never qualify.
    """
    peers = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    for k in keys[1:]:
        peers = peers.where(F.col(k).isNotNull())
    stats = peers.groupBy(*keys).agg(agg.alias("__peer"))
    return (attach_small(df, stats, keys, "inner", null_safe=False)
            .where(op(F.col(value), F.col("__peer"))).drop("__peer"))
