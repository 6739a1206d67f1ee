"""Batch writers for ``foreachBatch`` that are safe to replay.

Parquet has no MERGE, so keyed tables are stored partitioned by a hash bucket of the
key.  An upsert rewrites only the buckets a batch touches: the batch's rows replace any
rows with the same key, the result is pinned in a staging folder, and the touched
buckets are swapped in with dynamic partition overwrite.  A swap that was cut short is
finished from the staging folder before anything else, so no bucket is lost.

Buckets split as the table grows, so that what a key's change rewrites stays the same.  A
bucket's number is the end, in binary, of the hashes it holds; a key belongs to the longest
one that its hash ends in.  A split gives part of a bucket's rows to longer numbers, and the
others stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.joins import join_null_safe

# Rows at which a bucket of a keyed table splits.
BUCKET_ROWS = 1 << 17


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system Spark can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id=<id>``; a replay replaces it exactly."""
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the buckets that ``staging`` holds, then mark it as done by emptying it."""
    staged = spark.read.parquet(staging)
    if staged.isEmpty():
        return
    # Rebalanced by bucket so each task writes files for one bucket, not all of them.
    (staged.hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(staging)


def bucket_of(keys: Sequence[str], buckets: Iterable[int]) -> Column:
    """The longest number of ``buckets`` that the keys' hash ends in, or 0."""
    hashed, by_length = F.xxhash64(*keys), {}
    for bucket in buckets:
        by_length.setdefault(bucket.bit_length(), []).append(bucket)
    ends = [(hashed.bitwiseAND(F.lit((1 << bits) - 1)), by_length[bits]) for bits in sorted(by_length, reverse=True)]
    return F.coalesce(*[F.when(end.isin(named), end) for end, named in ends], F.lit(0)).cast("int")


def stored_buckets(spark: SparkSession, path: str) -> set[int]:
    """The buckets of the table at ``path``, from its file names."""
    if not path_exists(spark, path):
        return set()
    return {int(m[1]) for f in spark.read.parquet(path).inputFiles() if (m := re.search(r"/bucket=(\d+)/", f))}


def parts_of(bucket: int, rows: int, buckets: set[int], bucket_rows: int) -> set[int]:
    """New bucket numbers that leave each part of ``bucket`` about ``bucket_rows`` rows at most."""
    used = bucket.bit_length()
    while bucket + (1 << used) in buckets:
        used += 1
    parts = 1 << (-(-rows // bucket_rows) - 1).bit_length()
    return {bucket + (k << used) for k in range(1, parts)}


def _split(merged: DataFrame, keys: Sequence[str], sizes: dict[int, int], buckets: set[int],
           bucket_rows: int) -> DataFrame:
    """``merged`` with the rows of too large buckets spread over new ones."""
    new = {b: parts_of(b, n, buckets, bucket_rows) for b, n in sizes.items() if n > bucket_rows}
    if not new:
        return merged
    # A bucket that kept no row would not be overwritten, so it must not give all of them away.
    spread = bucket_of(keys, buckets.union(*new.values()))
    kept = {r["bucket"] for r in merged.where(F.col("bucket").isin(list(new)) & (spread == F.col("bucket")))
            .select("bucket").distinct().collect()}
    return merged.withColumn("bucket", bucket_of(keys, buckets.union(*(new[b] for b in kept))))


def upsert_by_key(batch: DataFrame, path: str, keys: Sequence[str], bucket_rows: int = BUCKET_ROWS) -> None:
    """Insert or replace the batch's rows by ``keys`` in the bucketed table at ``path``.

    Each key of the batch rewrites one bucket of about ``bucket_rows`` rows at most, however
    large the table is.  A batch whose columns differ from the table's raises an error and
    changes nothing.
    """
    spark = batch.sparkSession
    staging = f"{path.rstrip('/')}__staging"
    if path_exists(spark, f"{staging}/_SUCCESS"):
        _swap_in(spark, staging, path)
    buckets = stored_buckets(spark, path)
    changed = batch.withColumn("bucket", bucket_of(keys, buckets)).persist()
    try:
        sizes = {r["bucket"]: r["count"] for r in changed.groupBy("bucket").count().collect()}
        if not sizes:
            return
        merged = changed
        if buckets:
            old = spark.read.parquet(path).where(F.col("bucket").isin(list(sizes)))
            for r in old.groupBy("bucket").count().collect():
                sizes[r["bucket"]] += r["count"]
            merged = join_null_safe(old, changed.select(*keys).distinct(), list(keys), "left_anti") \
                .unionByName(changed)
        _split(merged, keys, sizes, buckets, bucket_rows).write.mode("overwrite").parquet(staging)
        _swap_in(spark, staging, path)
    finally:
        changed.unpersist()
