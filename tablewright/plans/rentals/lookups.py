"""Lookup and link tables that the raw rental tables only hold embedded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _entries(rows: DataFrame, key: str, first_by: str, *columns: str) -> DataFrame:
    """``columns`` of each non-null ``key``, from its row with the smallest ``first_by``."""
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
            .agg(F.min(F.struct(first_by, *columns)).alias("row")).select("id", *[f"row.{c}" for c in columns]))


def lookup_tables(address: DataFrame, film_category: DataFrame, actor: DataFrame) -> dict[str, DataFrame]:
    """Table name: its entries.  Where rows disagree about an id, the first address or film counts."""
    return {
        "country": _entries(address, "country_id", "address_id", "country")
        .select(F.col("id").alias("country_id"), "country"),
        "city": _entries(address, "city_id", "address_id", "country_id", "city")
        .select(F.col("id").alias("city_id"), "country_id", "city"),
        "category": _entries(film_category, "category_id", "film_id", "name")
        .select(F.col("id").alias("category_id"), "name"),
        "film_category": film_category.select("film_id", "category_id").distinct(),
        "film_actor": actor.select(F.explode("film_ids").alias("film_id"), "actor_id")
        .where(F.col("film_id").isNotNull()).distinct(),
    }


# Columns of each table that stand for id, parent_id and name in the common form.
COMMON_FORM = {
    "country": ("country_id", None, "country"),
    "city": ("city_id", "country_id", "city"),
    "category": ("category_id", None, "name"),
    "film_category": ("film_id", "category_id", None),
    "film_actor": ("film_id", "actor_id", None),
}


def store_lookup_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``<out_dir>/<name>``; returns all entries as (table_name, id, parent_id, name)."""
    parts = []
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")
        number, parent, label = (F.col(c) if c else F.lit(None) for c in COMMON_FORM[name])
        parts.append(stored.select(F.lit(name).alias("table_name"), number.cast("long").alias("id"),
                                   parent.cast("long").alias("parent_id"), label.cast("string").alias("name")))
    return reduce(DataFrame.unionByName, parts)
