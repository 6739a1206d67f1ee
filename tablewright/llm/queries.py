"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (alignment, decontaminate, html_text, licences, mixing, packing, pii, quality, secrets,
                             simhash, suffix_dedup, toxicity)
from tablewright.llm.tables import read


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (hex) and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counted flaws, its likelihood-ratio score and whether it is kept."""
    labels = read(spark, folder, "labels")
    return quality.assess(read(spark, folder, "documents"), labels.where("quality = 1"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts per known pattern, their digest, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(secrets.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secrets.as_text(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.as_text(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with the training sequence and the place each one has in it."""
    return packing.pack_documents(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it was found."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model fitted on labelled documents of four folds."""
    docs = read(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, read(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text and its length."""
    return html_text.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes removed as repeats of earlier text, and the digest of what is left."""
    out = suffix_dedup.remove_repeats(read(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences whose notice or text it holds."""
    found = licences.find_licences(read(spark, folder, "documents"))
    return found.withColumn("licences", F.array_join("licences", ","))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data: counts per known pattern, their digest, and all spans."""
    docs = read(spark, folder, "documents")
    found = pii.find_pii(docs, pii.fit(docs))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(pii.KINDS)]
    names = F.array(*[F.lit(k) for k in pii.KINDS])

    def as_text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *counts, F.sha2(as_text("base").cast("binary"), 256).alias("base_sha256"),
                        as_text("spans").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words a mix of all sources takes of it; good documents are drawn first.

    Documents labelled good weigh four times as much as those labelled bad; the others lie between.
    """
    weights = read(spark, folder, "labels").select("doc_id", F.when(F.col("quality") == 1, 2.0).when(
        F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))
    return mixing.mix_sources(read(spark, folder, "documents"), weights)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how the tokens of two public tokenizers lie over each other."""
    return alignment.align_tokens(read(spark, folder, "documents"))
