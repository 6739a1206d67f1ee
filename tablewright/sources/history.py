"""A dated history of records, kept up to date from snapshots.

Every load compares a snapshot with the versions that are current, closes those that changed or
are gone, and opens the new ones.  A load writes its closed versions and the new current state to
folders of its own; it counts only once it is listed in the small table ``loads``.  So a load that
was stopped leaves the history as it was, and closed versions are never written again, however
long the history grows.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.streaming.sinks import read_or_empty

LOADS = T.StructType([T.StructField("load", T.StringType()), T.StructField("as_of", T.DateType())])
VALIDITY = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]


def next_versions(current: DataFrame, snapshot: DataFrame, key: str, as_of: date) -> DataFrame:
    """The versions that ``snapshot`` closes (``valid_to`` set) and those current after it.

    ``current`` has the snapshot's columns and ``valid_from``.  A version stays if all columns are
    equal, null to null.  One that opened on ``as_of`` itself is replaced, not closed.  Rows with a
    null key can't be followed and are left out; of several rows with one key the smallest counts.
    """
    columns = snapshot.columns
    as_of = F.lit(as_of).cast("date")
    old = current.select(F.col(key).alias("__key"), F.struct(*columns).alias("old"), "valid_from")
    new = (snapshot.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"))
           .agg(F.min(F.struct(*columns)).alias("new")))
    same = F.col("old").eqNullSafe(F.col("new"))
    closed = F.when(F.col("old").isNotNull() & ~same & (F.col("valid_from") < as_of), F.struct(
        F.col("old").alias("row"), F.col("valid_from"), as_of.alias("valid_to")))
    opened = F.when(F.col("new").isNotNull(), F.struct(
        F.col("new").alias("row"), F.when(same, F.col("valid_from")).otherwise(as_of).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to")))
    return (old.join(new, "__key", "full")
            .select(F.explode(F.filter(F.array(closed, opened), lambda v: v.isNotNull())).alias("v"))
            .select("v.row.*", "v.valid_from", "v.valid_to"))


def _loads(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, f"{path}/loads", LOADS)


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions that listed loads closed, and those current after the last one."""
    stored = T.StructType([*schema.fields, *VALIDITY, T.StructField("load", T.StringType()),
                           T.StructField("state", T.StringType())])
    loads = _loads(spark, path)
    last = loads.agg(F.max(F.struct("as_of", "load")).alias("m")).first()["m"]
    rows = read_or_empty(spark, f"{path}/versions", stored)
    if last is None:
        return rows.where(F.lit(False))
    # One row for each load ever made.
    listed = rows.where(f"state = 'closed' or load = '{last['load']}'").join(F.broadcast(loads), "load", "left_semi")
    return listed.drop("load")


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records' columns with ``valid_from``, ``valid_to`` (null while current) and ``is_current``."""
    return _versions(spark, path, schema).drop("state").withColumn("is_current", F.col("valid_to").isNull())


def load_snapshot(snapshot: DataFrame, path: str, key: str, as_of: date) -> DataFrame:
    """Bring the history at ``path`` up to date with ``snapshot``, taken on ``as_of``; returns it.

    The first load starts the history.  Loading the same snapshot again changes nothing.  A
    snapshot older than the last one loaded raises an error, since it can't be put in between.
    """
    spark = snapshot.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in snapshot.schema.fields])
    newest = _loads(spark, path).agg(F.max("as_of")).first()[0]
    if newest is not None and as_of < newest:
        raise ValueError(f"snapshot of {as_of} is older than the last one loaded, {newest}")
    current = _versions(spark, path, schema).where("state = 'current'").drop("state", "valid_to")
    # Ids rise, so that of two loads on one day the later one counts.
    load = f"{_loads(spark, path).count():08d}-{uuid.uuid4().hex[:12]}"
    (next_versions(current, snapshot, key, as_of)
     .withColumn("load", F.lit(load))
     .withColumn("state", F.when(F.col("valid_to").isNull(), "current").otherwise("closed"))
     .write.mode("append").partitionBy("load", "state").parquet(f"{path}/versions"))
    spark.createDataFrame([(load, as_of)], LOADS).coalesce(1).write.mode("append").parquet(f"{path}/loads")
    return read_history(spark, path, schema)
