"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the other tables) and gives the documents it
keeps, or, for the last one, the packed pieces.  Results are written as Parquet between the
stages, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, packing, quality, secrets, simhash
from tablewright.llm.tables import keep, read


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; labelled good ones are the trusted text."""
    return quality.keep_good(docs, read(spark, folder, "labels").where("quality = 1"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    leaks = decontaminate.find_leaks(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars counted anew where that changed it."""
    masked = docs.withColumn("masked", secrets.mask_secrets(F.col("text")))
    return masked.select(*[
        F.col("masked").alias(c) if c == "text" else
        F.when(F.col("masked") != F.col("text"), F.length("masked")).otherwise(F.col(c)).cast("long").alias(c)
        if c == "n_chars" else F.col(c) for c in docs.columns])


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, each with its training sequence and place."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_masking),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
