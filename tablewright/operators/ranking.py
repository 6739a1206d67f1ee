"""Ranks, top rows, numbering, running totals and dense ids without hot single tasks.

A plain ``Window.partitionBy(group)`` moves every row of a group into one task.  When one
title, department or set of copies holds a third of all rows that task holds a third of
the table.  The operators here aggregate first (partial aggregation absorbs hot keys) and
run windows only over small aggregated relations, then join the answer back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import attach_small
from tablewright.session import stable


def _order(value: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(value)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def rank_within(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank",
                descending: bool = True, nulls_first: bool = True,
                num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over ``PARTITION BY keys ORDER BY value`` (ties share, gaps follow).

    Computed as 1 + the number of rows of the group that sort strictly before the row,
    without a window holding a whole group: rows are counted per distinct (keys, value)
    (partial aggregation absorbs repeated values), the counts are range-partitioned on
    (keys, value) so a group with many distinct values spreads over several partitions
    while equal values stay together, each partition adds up its counts per group, and
    per-(partition, group) offsets carry the counts of earlier partitions.  The default
    order puts NULL first, as PostgreSQL's descending order does.
    """
    return _distributed_rank(df, list(keys), value, out, descending, nulls_first, num_partitions)


def global_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True,
                num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over the whole table ordered by ``value`` (NULL last), distributed.

    An unpartitioned window would sort every row in one task; this is ``rank_within``
    with no group, so counts per distinct value are range-partitioned instead.
    """
    return _distributed_rank(df, [], value, out, descending, False, num_partitions)


def _distributed_rank(df: DataFrame, keys: list[str], value: str, out: str, descending: bool,
                      nulls_first: bool, num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    key_names = [f"__k{i}" for i in range(len(keys))]
    value_order = _order("__v", descending, nulls_first)
    # The counts are pinned so that the range partitioner's sampling pass and the
    # partitioning itself read them instead of recomputing the input.
    counts = stable(df.groupBy(*[F.col(k).alias(kn) for k, kn in zip(keys, key_names)],
                               F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
    # The range bounds come from a sample; a checkpoint pins one partitioning for both uses.
    ranged = stable(counts.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in key_names],
                                              value_order)
                    .withColumn("__pid", F.spark_partition_id()))
    before = (Window.partitionBy("__pid", *key_names).orderBy(value_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per (partition, group): a group spans a run of consecutive partitions.
    sizes = ranged.groupBy("__pid", *key_names).agg(F.sum("__n").alias("__size"))
    carry = Window.partitionBy(*key_names).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", *key_names,
                           F.coalesce(F.sum("__size").over(carry), F.lit(0)).alias("__off"))
    ranks = attach_small(local, offsets, ["__pid", *key_names]).select(
        *[F.col(kn).alias(k) for k, kn in zip(keys, key_names)], F.col("__v").alias(value),
        (F.col("__off") + F.col("__local") + 1).cast("int").alias(out))
    return attach_small(df, ranks, [*keys, value])


def top_per_group(df: DataFrame, keys: Sequence[str], value: str,
                  nulls_first: bool = True) -> DataFrame:
    """Rows of rank 1 per group by ``value`` descending, ties kept.

    With ``nulls_first`` a group that has any NULL value returns its NULL rows (NULL sorts
    as the largest value); otherwise the rows equal to the group maximum.  One partial
    aggregation and a join; no window.
    """
    stats = df.groupBy(*keys).agg(F.max(value).alias("__max"),
                                  F.count_if(F.col(value).isNull()).alias("__nulls"))
    joined = attach_small(df, stats, keys)
    v = F.col(value)
    if nulls_first:
        keep = F.when(F.col("__nulls") > 0, v.isNull()).otherwise(v == F.col("__max"))
    else:
        keep = F.when(F.col("__max").isNull(), v.isNull()).otherwise(v == F.col("__max"))
    return joined.where(keep).drop("__max", "__nulls")


def running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str = "running_sum",
                partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Each row's sum of ``value`` over the rows of its group up to and including it.

    Rows equal in ``order`` follow each other arbitrarily.  Rows are range-partitioned on
    (group, order) and added up inside each partition; the totals of a group's earlier
    partitions are carried in, so no task holds a whole group or a whole table.  ``df`` is
    read twice; pin it if it is costly.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(k).asc_nulls_first() for k in partition_by]
    ranged = stable(df.withColumn("__tie", F.monotonically_increasing_id())
                    .repartitionByRange(n, *keys, *order, F.col("__tie"))
                    .withColumn("__pid", F.spark_partition_id()))
    up_to = (Window.partitionBy("__pid", *partition_by).orderBy(*order, "__tie")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per (partition, group).
    carry = Window.partitionBy(*partition_by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("__pid", *partition_by).agg(F.sum(value).alias("__sum"))
               .select("__pid", *partition_by, F.sum("__sum").over(carry).alias("__carried")))
    local = F.sum(value).over(up_to)
    # A sum stays null until the group's first value.
    total = F.coalesce(F.col("__carried") + F.col("__local"), "__carried", "__local")
    return (attach_small(ranged.withColumn("__local", local), carried, ["__pid", *partition_by])
            .withColumn(out, total).drop("__tie", "__pid", "__local", "__carried"))


def running_total(df: DataFrame, order_col: str, value_col: str, out: str = "running_total",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum in the SQL default frame (rows with an equal order value share a total).

    Values are first summed per (partition, order value); ``running_sum`` adds those up and the
    totals are joined back, so every input row keeps its place.  ``order_col`` must be non-NULL.
    """
    keys = [*partition_by, order_col]
    per_value = stable(df.groupBy(*keys).agg(F.sum(value_col).alias("__v")))
    totals = running_sum(per_value, [F.col(order_col)], "__v", out, partition_by).select(*keys, out)
    return attach_small(df, totals, keys, null_safe=bool(partition_by))


def number_within_groups(df: DataFrame, keys: Sequence[Column], out: str = "row_num",
                         salt_buckets: int = 64) -> DataFrame:
    """Number the rows of each group 1..n in an arbitrary order, hot groups included.

    Each row gets a deterministic salt; rows are numbered inside (group, salt) and the
    counts of earlier salts of the group are added.  A group of any size is spread over up
    to ``salt_buckets`` tasks.  ``keys`` may be expressions (for example collated text).
    """
    key_names = [f"__k{i}" for i in range(len(keys))]
    # Row ids are pinned by a checkpoint so that both uses below see the same ids even if
    # a partition is recomputed.
    tagged = stable(df.select("*", *[k.alias(n) for k, n in zip(keys, key_names)],
                              F.monotonically_increasing_id().alias("__rid")))
    tagged = tagged.withColumn("__salt", F.pmod(F.xxhash64("__rid"), F.lit(salt_buckets)))
    local = tagged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*key_names, "__salt").orderBy("__rid")))
    sizes = tagged.groupBy(*key_names, "__salt").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        *key_names, "__salt",
        F.coalesce(F.sum("__n").over(Window.partitionBy(*key_names).orderBy("__salt")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    numbered = attach_small(local, offsets, [*key_names, "__salt"])
    return numbered.withColumn(out, (F.col("__off") + F.col("__local")).cast("int")).drop(
        *key_names, "__rid", "__salt", "__local", "__off")


def dense_ids(df: DataFrame, order: Sequence[Column], out: str = "id",
              num_partitions: int | None = None) -> DataFrame:
    """Ids 1..n following ``order`` without moving all rows into one partition.

    Rows are range-partitioned on the order and sorted inside each partition; a reliable
    checkpoint pins that layout; per-partition row counts (one row per partition) give
    each partition its offset, which is broadcast back.  Rows equal in every order column
    take consecutive ids in an arbitrary order; a row id ends the partitioning key, so a
    long run of equal rows is split over partitions instead of filling one.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = [*order, F.col("__tie")]
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keyed).sortWithinPartitions(*keyed).drop("__tie"))
    tagged = stable(ranged.withColumn("__pid", F.spark_partition_id())
                    .withColumn("__mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__m0"))
    offsets = sizes.select(
        "__pid", "__m0",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    with_ids = tagged.join(F.broadcast(offsets), "__pid")
    return with_ids.withColumn(
        out, (F.col("__off") + F.col("__mid") - F.col("__m0") + 1).cast("bigint")
    ).drop("__pid", "__mid", "__m0", "__off")


def prefix_max_before(df: DataFrame, order: Sequence[str], value: str, out: str,
                      block_rows: int = 1 << 20, block_of: Column | None = None) -> DataFrame:
    """For each row, the maximum of ``value`` over all rows strictly before it in ``order``.

    ``order`` is (stream, position) such as (file path, row index).  Rows are cut into
    blocks of at most ``block_rows`` consecutive positions; a window inside each block gives
    the local running maximum, a window over the (few) block maxima gives each block's
    carried-in maximum, and the two are combined.  No task holds more than one block.
    """
    stream_col, pos_col = order
    block = block_of if block_of is not None else F.floor(F.col(pos_col) / F.lit(block_rows))
    tagged = df.withColumn("__blk", block)
    local_w = (Window.partitionBy(stream_col, "__blk").orderBy(pos_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("__local", F.max(value).over(local_w))
    blocks = tagged.groupBy(stream_col, "__blk").agg(F.max(value).alias("__bmax"))
    carry_w = Window.orderBy(stream_col, "__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(stream_col, "__blk", F.max("__bmax").over(carry_w).alias("__carry"))
    joined = local.join(carried, [stream_col, "__blk"])
    return joined.withColumn(out, F.greatest("__carry", "__local")).drop("__blk", "__local", "__carry")

