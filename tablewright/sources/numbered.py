"""Tables that number their rows: rows delivered without ids get the next free ones.

A delivery's rows are written to a folder of their own and count only once it is listed in the
small table ``deliveries``.  So a delivery that was stopped uses up no ids, and one that arrives
again adds nothing, since rows are known by an id of their source.  Stored rows are never
written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.ranking import dense_ids
from tablewright.streaming.sinks import read_or_empty

DELIVERIES = T.StructType([T.StructField("delivery", T.StringType())])


def read_numbered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete deliveries."""
    stored = T.StructType([*schema.fields, *DELIVERIES.fields])
    # One row for each delivery ever made.
    listed = F.broadcast(read_or_empty(spark, f"{path}/deliveries", DELIVERIES))
    return read_or_empty(spark, f"{path}/rows", stored).join(listed, "delivery", "left_semi").drop("delivery")


def append_numbered(rows: DataFrame, path: str, id_col: str, source_col: str) -> DataFrame:
    """Add the rows of ``rows`` whose ``source_col`` is new; returns the table.

    Rows that bring an ``id_col`` of their own keep it.  The others, in order of ``source_col``,
    get the ids after the largest stored one, without gaps.  Rows without a source id can't be
    told from those of an earlier delivery and are left out; of several with one the smallest counts.
    """
    spark = rows.sparkSession
    numbered = id_col in rows.columns
    others = [c for c in rows.columns if c != id_col]
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    schema = T.StructType([T.StructField(id_col, T.LongType()), *[T.StructField(c, kinds[c]) for c in others]])
    stored = read_numbered(spark, path, schema)
    once = (rows.where(F.col(source_col).isNotNull()).groupBy(F.col(source_col).alias("__source"))
            .agg(F.min(F.struct(*rows.columns)).alias("row")))
    new = once.join(stored.select(F.col(source_col).alias("__source")), "__source", "left_anti").select("row.*")
    if not numbered:
        last = stored.agg(F.max(id_col)).first()[0] or 0
        new = dense_ids(new, [F.col(source_col)], id_col).withColumn(id_col, F.col(id_col) + F.lit(last))
    delivery = uuid.uuid4().hex
    new.select(F.col(id_col).cast("long").alias(id_col), *others).write.parquet(f"{path}/rows/delivery={delivery}")
    spark.createDataFrame([(delivery,)], DELIVERIES).coalesce(1).write.mode("append").parquet(f"{path}/deliveries")
    return read_numbered(spark, path, schema)
