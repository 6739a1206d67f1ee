"""The staging table of raw layoff reports, and the successive layoff rounds of each company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_mdy
from tablewright.functions.text import fold_key
from tablewright.operators.cleaning import number_copies, remove_duplicates
from tablewright.operators.schema import drop_column
from tablewright.sources import catalog


def refresh_staging(spark: SparkSession, raw: DataFrame, folder: str,
                    copy: str = "layoffs_copy", numbered: str = "layoffs_numbered") -> DataFrame:
    """Rebuild the two staging tables below ``folder`` and return the final one, read back.

    ``copy`` holds all raw rows; ``numbered`` ends with one row of each set of copies.  Each
    change is written beside the stored table, which is then pointed at the new rows, so a
    stop leaves the old or the new state.
    """
    for name in (copy, numbered):
        catalog.drop_table(spark, name)
    catalog.store_table(raw.limit(0), copy, f"{folder}/{copy}/empty")
    catalog.store_table(raw, copy, f"{folder}/{copy}/filled")
    catalog.store_table(number_copies(spark.table(copy)), numbered, f"{folder}/{numbered}/all")
    catalog.store_table(spark.table(numbered).where("row_num = 1"), numbered, f"{folder}/{numbered}/first")
    return catalog.store_table(drop_column(spark.table(numbered), "row_num"), numbered, f"{folder}/{numbered}/final")


def layoff_rounds_by_company(raw: DataFrame) -> DataFrame:
    """Each company's layoff days in order, with the days between them and the people laid off so far.

    Copies of a report count once, and reports of one day are one round.  Companies are told
    apart by name without outer spaces, case and accents; reports without a company or a
    valid date drop.
    """
    reports = (remove_duplicates(raw).select("company", parse_mdy("date").alias("round_date"), "total_laid_off")
               .where(F.col("company").isNotNull() & F.col("round_date").isNotNull())
               .groupBy("company", "round_date").agg(F.sum("total_laid_off").alias("laid_off")))
    rounds = (reports.withColumn("company_key", fold_key(F.col("company"))).where(F.col("company_key") != "")
              .groupBy("company_key", "round_date")
              .agg(F.coalesce(F.sum("laid_off"), F.lit(0)).cast("long").alias("laid_off")))
    in_order = Window.partitionBy("company_key").orderBy("round_date")
    return rounds.select(
        "company_key", "round_date", F.row_number().over(in_order).alias("round_number"),
        F.datediff("round_date", F.lag("round_date").over(in_order)).alias("days_since_previous"),
        "laid_off", F.sum("laid_off").over(in_order).alias("laid_off_so_far"))
