"""Table-level operations on Parquet folders and the session catalog.

Parquet tables are immutable files, so "UPDATE the table" means writing its next
version.  Writes here are whole-job atomic through Spark's output committer; replacing a
table that the same job reads is done by materialising the new state first.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import stable


class SchemaMismatch(ValueError):
    """Files whose stored schema does not match the declared one."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema after checking the stored schema agrees.

    The footer check costs no data scan and raises before any output is written, so a
    job fed files of the wrong shape publishes nothing.
    """
    stored = spark.read.parquet(path).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = [f"{f.name}: stored {stored_types.get(f.name)}, declared {f.dataType}"
                for f in schema.fields if stored_types.get(f.name) != f.dataType]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` (replacing any earlier one)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def create_table_like(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Empty table with the columns and types of ``source``."""
    return create_table(spark, path, source.schema)


def truncate_table(spark: SparkSession, path: str) -> DataFrame:
    """Replace the table at ``path`` with no rows, keeping its schema."""
    schema = spark.read.parquet(path).schema
    return create_table(spark, path, schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` (optionally partitioned by columns)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_in_place(df: DataFrame, path: str) -> None:
    """Overwrite the table ``df`` was read from: pin the new state first, then write."""
    overwrite_table(stable(df), path)


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, then point the catalog's table ``name`` at it.

    The rows may come from the table itself.  A stop while writing leaves the old table
    whole; files of earlier states stay until their folder is cleared.
    """
    df.write.parquet(path)
    spark = df.sparkSession
    drop_table(spark, name)
    return spark.catalog.createTable(name, path, "parquet")


def insert_values(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """Literal rows as a DataFrame of the declared schema (for small lookup tables)."""
    return spark.createDataFrame(rows, schema)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a query's SQL text under ``name``; every read of the view runs it anew."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table from the catalog if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], out_dir: str,
                  concurrency: int = 8) -> DataFrame:
    """Write each report to ``<out_dir>/<name>``, replacing an earlier one; returns (report, path, n_rows).

    Up to ``concurrency`` independent reports are computed at once and share the executors.
    """
    paths = {name: f"{out_dir}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        list(pool.map(lambda name: overwrite_table(reports[name](), paths[name]), reports))
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows") for name, path in paths.items()])
