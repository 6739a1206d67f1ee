"""Audits across the raw tables: column profiles and references that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.tables import SCHEMAS, Tables

# Sketches of 2^14 registers keep the distinct estimate within 5% at six standard deviations.
SKETCH_LOG2_REGISTERS = 14

# Referring column -> the column its values must be found in.
REFERENCES = {
    "employees.department_id": "departments.department_id",
    "employees.manager_id": "employees.emp_id",
    "film_category.film_id": "film.film_id",
    "actor.film_ids": "film.film_id",
    "inventory.film_id": "film.film_id",
    "store_customer.address_id": "address.address_id",
    "rental.inventory_id": "inventory.inventory_id",
    "rental.customer_id": "store_customer.customer_id",
    "payment.customer_id": "store_customer.customer_id",
    "payment.rental_id": "rental.rental_id",
}


def _distinct_estimate(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.ArrayType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, T.StringType):
        value = value.cast("string")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LOG2_REGISTERS)), F.lit(0)).cast("long")


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, blank texts and estimated distinct values.

    A text is blank when it is empty or holds only spaces; other types have no blanks.  All
    columns are measured in one pass, and an empty table gives zeros.
    """
    def cell(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(F.trim(value) == "") if is_text else F.lit(0).cast("long")).alias("blanks"),
            _distinct_estimate(field).alias("distinct_values"))

    return df.agg(F.array(*map(cell, df.schema.fields)).alias("cells")).select(F.inline("cells"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of the raw tables, to read before
    cleaning them."""
    tables = Tables(spark, base)
    return reduce(DataFrame.unionByName, [profile(getattr(tables, name), name) for name in SCHEMAS])


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing and dangling references between the tables, one row per reference.

    Values are counted before they meet the ids they refer to, so a value held by many rows
    is one row of the join, and all references share that join.
    """
    tables = Tables(spark, base)

    def values(column: str) -> DataFrame:
        table, name = column.split(".")
        rows = getattr(tables, table)
        value = F.explode(name) if isinstance(rows.schema[name].dataType, T.ArrayType) else F.col(name)
        return rows.select(value.alias("value")).select(F.col("value").cast("long"))

    used = [values(c).select(F.lit(c).alias("reference"), "value", F.lit(1).alias("n")) for c in REFERENCES]
    # A reference without any rows is reported too.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, REFERENCES))).alias("reference"),
                                  F.lit(None).cast("long").alias("value"), F.lit(0).alias("n"))
    counts = reduce(DataFrame.unionByName, used, names).groupBy("reference", "value").agg(F.sum("n").alias("n"))
    known = reduce(DataFrame.unionByName, [
        values(target).select(F.lit(c).alias("reference"), "value") for c, target in REFERENCES.items()])
    found = counts.join(known.distinct().withColumn("known", F.lit(True)), ["reference", "value"], "left")
    dangling = F.col("value").isNotNull() & F.col("known").isNull()

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return found.groupBy("reference").agg(
        F.sum("n").alias("n_values"), rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(dangling).alias("dangling"), F.count_if(dangling).alias("dangling_ids"))
