"""Streaming ingests and reports over arriving layoff and payment files.

Each ``run_*`` function starts the stream, processes everything available
(``trigger(availableNow=True)``; use a processing-time trigger to keep it running) and
returns the maintained table read back.  Rerunning with the same checkpoint resumes from
saved progress; new files are picked up, processed files are not read again.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.sinks import read_or_empty, upsert_by_key, write_batch_partition

PAYMENT = SCHEMAS["payment"]
LAYOFFS = SCHEMAS["layoffs"]


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (oldest first), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def run_layoff_stream_dedup(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct layoff report (all nine columns, byte for byte) exactly once.

    Streaming deduplication keeps the keys seen so far in the state store; the file sink
    commits each batch atomically with its progress, so restarts neither lose nor repeat
    rows.
    """
    cols = LAYOFFS.fieldNames()
    src = file_stream(spark, source_dir, LAYOFFS, file_glob, max_files_per_trigger)
    _run(src.dropDuplicates(cols).writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return read_or_empty(spark, out_path, LAYOFFS)


def run_payment_feed_ingest(spark: SparkSession, source_dir: str, table: str, quarantine: str,
                            checkpoint: str, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest payments: each payment_id once, any lateness accepted, NULL amounts quarantined.

    Deduplication on payment_id is stateful, so only ids never seen before reach the
    writer; each batch lands in its own ``batch_id`` partition, which a replay overwrites.
    """
    src = file_stream(spark, source_dir, PAYMENT, file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partition(batch.where(F.col("amount").isNotNull()), table, batch_id)
            write_batch_partition(batch.where(F.col("amount").isNull()), quarantine, batch_id)
        finally:
            batch.unpersist()

    _run(src.dropDuplicates(["payment_id"]).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return read_or_empty(spark, table, PAYMENT)


CUSTOMER_TOTALS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("payments", T.LongType()),
    T.StructField("total_amount", T.DecimalType(25, 2)),
    T.StructField("first_payment", T.TimestampNTZType()), T.StructField("last_payment", T.TimestampNTZType())])


def run_customer_totals_upsert(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer payment summary; customers changed by a batch are upserted by customer_id."""
    src = file_stream(spark, source_dir, PAYMENT, file_glob, max_files_per_trigger)
    totals = (src.dropDuplicates(["payment_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total_amount"),
        F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment")))
    _run(totals.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: upsert_by_key(b, table, ["customer_id"]))
         .option("checkpointLocation", checkpoint))
    return read_or_empty(spark, table, CUSTOMER_TOTALS)


HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("payments", T.LongType()), T.StructField("total_sales", T.DecimalType(25, 2))])


def run_hourly_revenue_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                              file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly revenue; every late payment updates its hour, which is re-published."""
    src = file_stream(spark, source_dir, PAYMENT, file_glob, max_files_per_trigger)
    hourly = (src.dropDuplicates(["payment_id"]).groupBy(F.window("payment_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total_sales"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "payments", "total_sales"))
    _run(hourly.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: upsert_by_key(b, table, ["window_start"]))
         .option("checkpointLocation", checkpoint))
    return read_or_empty(spark, table, HOURLY)


SLIDING = T.StructType([
    T.StructField("store_id", T.IntegerType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("total_sales", T.DecimalType(25, 2))])


def run_store_revenue_sliding(spark: SparkSession, source_dir: str, rental: DataFrame, inventory: DataFrame,
                              table: str, checkpoint: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              window: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Sliding-window revenue per store of the rented copy (stream-static left joins)."""
    src = file_stream(spark, source_dir, PAYMENT, file_glob, max_files_per_trigger)
    stores = rental.select("rental_id", "inventory_id").join(
        inventory.select("inventory_id", "store_id"), "inventory_id", "left").select("rental_id", "store_id")
    paid = src.dropDuplicates(["payment_id"]).join(stores, "rental_id", "left")
    sliding = (paid.groupBy("store_id", F.window("payment_date", window, slide)).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total_sales"))
        .select("store_id", F.col("window.start").alias("window_start"), "total_sales"))
    _run(sliding.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: upsert_by_key(b, table, ["store_id", "window_start"]))
         .option("checkpointLocation", checkpoint))
    return read_or_empty(spark, table, SLIDING)


