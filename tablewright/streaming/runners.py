"""Runnable streaming jobs over the raw tables' folder: (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import fresh_run_dir
from tablewright.sources.tables import Tables
from tablewright.streaming import jobs as s


def stream_source(spark: SparkSession, base: str, table: str) -> dict[str, str | None]:
    """Where to stream ``table`` from: its folder of part files, or the one file it is.

    Spark streams folders only, so a single file is picked out of the folder it lies in.
    """
    name = f"{table}.parquet"
    files = spark.read.parquet(f"{base}/{name}").inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}")
    return {"source_dir": base, "file_glob": name} if single else {"source_dir": f"{base}/{name}", "file_glob": None}


def layoff_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Read layoff files as they arrive and append each distinct report to a table exactly
    once."""
    run = fresh_run_dir(spark, "layoff_stream_dedup")
    return s.run_layoff_stream_dedup(spark, out_path=f"{run}/layoffs", checkpoint=f"{run}/_checkpoint",
                                     **stream_source(spark, base, "layoffs"))


def payment_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest payment files as they arrive: typed, each payment once, late deliveries accepted,
    bad rows quarantined."""
    run = fresh_run_dir(spark, "payment_feed_ingest")
    return s.run_payment_feed_ingest(spark, table=f"{run}/payment", quarantine=f"{run}/payment_quarantine",
                                     checkpoint=f"{run}/_checkpoint",
                                     **stream_source(spark, base, "payment"))


def customer_totals_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keep a per-customer payment summary current by merging each batch of the payment stream."""
    run = fresh_run_dir(spark, "customer_totals_upsert")
    return s.run_customer_totals_upsert(spark, table=f"{run}/customer_totals", checkpoint=f"{run}/_checkpoint",
                                        **stream_source(spark, base, "payment"))


def hourly_revenue_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly payment revenue kept current from the payment stream, late payments correcting
    their hour."""
    run = fresh_run_dir(spark, "hourly_revenue_stream")
    return s.run_hourly_revenue_stream(spark, table=f"{run}/hourly_revenue", checkpoint=f"{run}/_checkpoint",
                                       **stream_source(spark, base, "payment"))


def store_revenue_sliding_7d(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day sliding revenue per store from the payment stream, joined to rentals and
    stock."""
    run = fresh_run_dir(spark, "store_revenue_sliding_7d")
    t = Tables(spark, base)
    return s.run_store_revenue_sliding(spark, rental=t.rental, inventory=t.inventory, table=f"{run}/store_revenue_7d",
                                       checkpoint=f"{run}/_checkpoint",
                                       **stream_source(spark, base, "payment"))
