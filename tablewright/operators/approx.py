"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[Column], column: str, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def heavy_hitters(df: DataFrame, column: str, share: float, count_name: str = "n") -> DataFrame:
    """Values occurring in more than ``share`` of all rows, with their exact counts.

    A frequent-items sketch (at most 1/share counters per task, merged) proposes
    candidates with no false negatives; the candidate list, bounded by 1/share entries,
    is broadcast and the candidates are recounted exactly in one pass.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    candidates = (df.stat.freqItems([column], support=share)
                  .select(F.explode(f"{column}_freqItems").alias(column)))
    counted = (df.join(F.broadcast(candidates), column, "left_semi")
               .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    return counted.where(F.col(count_name) > F.lit(share) * total)


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quantiles per group from mergeable sketches; each answer is an observed value."""
    q = F.percentile_approx(column, list(probs), accuracy)
    out = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(q.alias("__q"))
    return out.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
