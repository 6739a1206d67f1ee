"""Runnable heart-disease jobs: each takes (spark, base folder of the raw tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.heart import models as m
from tablewright.plans.heart import tuning
from tablewright.session import fresh_run_dir, stable
from tablewright.sources.tables import Tables

SEED = 42


def _scaled(spark: SparkSession, base: str) -> DataFrame:
    return stable(m.patient_features_scaled(Tables(spark, base).patients))


def patient_split(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct patient assigned to training or test rows by a hash of the patient id."""
    return m.patient_split(Tables(spark, base).patients)


def patient_features(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned, imputed and encoded numeric feature vector per patient."""
    return m.patient_features(Tables(spark, base).patients)


def patient_features_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Patient feature vectors standardised with training-row statistics only."""
    return m.patient_features_scaled(Tables(spark, base).patients)


def heart_knn_classify(spark: SparkSession, base: str) -> DataFrame:
    """Test patients predicted by the majority of their five nearest training patients."""
    return m.heart_knn_classify(_scaled(spark, base))


def heart_logistic_classify(spark: SparkSession, base: str) -> DataFrame:
    """Test patients predicted by a logistic regression fitted on training patients."""
    return m.heart_logistic_classify(_scaled(spark, base))


def heart_forest_classify(spark: SparkSession, base: str) -> DataFrame:
    """Test patients predicted by a seeded random forest fitted on training patients."""
    return m.heart_forest_classify(_scaled(spark, base), SEED)


def patient_pca(spark: SparkSession, base: str) -> DataFrame:
    """Patient features projected on the first principal components of the training rows."""
    return m.patient_pca(_scaled(spark, base))


def classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and positive-class F1 of the three classifiers on the test patients."""
    scaled = _scaled(spark, base)
    return m.classifier_comparison(m.heart_knn_classify(scaled), m.heart_logistic_classify(scaled),
                                   m.heart_forest_classify(scaled, SEED))


def heart_feature_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Patient indicators ranked by their importance in the trained random forest."""
    return m.feature_ranking(spark, m.fit_forest(_scaled(spark, base), SEED))


def heart_model_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Settings of the three classifiers compared by five-fold cross-validation on the training
    patients."""
    return tuning.tune_classifiers(_scaled(spark, base))


def heart_disease_model_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """End to end: features, split, three models; writes predictions and metrics; returns
    metrics."""
    out = out_dir or fresh_run_dir(spark, "heart_disease_model_run")
    scaled = _scaled(spark, base)
    scaled.write.mode("overwrite").parquet(f"{out}/features")
    knn = stable(m.heart_knn_classify(scaled))
    logistic = stable(m.heart_logistic_classify(scaled))
    forest_model = m.fit_forest(scaled, SEED)
    forest = stable(m.forest_predictions(scaled, forest_model))
    for name, preds in (("knn", knn), ("logistic", logistic), ("forest", forest)):
        preds.write.mode("overwrite").parquet(f"{out}/predictions/model={name}")
    m.feature_ranking(spark, forest_model).write.mode("overwrite").parquet(f"{out}/feature_ranking")
    metrics = m.classifier_comparison(knn, logistic, forest)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
