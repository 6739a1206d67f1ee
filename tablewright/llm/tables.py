"""Small helpers the corpus operators share: reading tables and keeping interim results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import fresh_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` (one file or a folder of part files) below ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Used where later steps read a costly result several times.  The files are columnar and
    compressed, outlive a lost executor, and stay in ``<shared folder>/runs/<name>-<id>``
    as long as the returned DataFrame may be read.
    """
    path = fresh_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
