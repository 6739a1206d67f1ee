"""Classification: split reproducibility, scaling laws, exact k-NN, PCA, model accuracy laws."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import classify
from tablewright.plans.heart import models as m
from tablewright.sources.tables import Tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def scaled(spark):
    return m.patient_features_scaled(Tables(spark, data_dir("sf0.01")).patients).cache()


def test_split_is_md5_of_decimal_id(spark):
    split = m.patient_split(Tables(spark, data_dir("odd")).patients).collect()
    for r in split:
        h = int(hashlib.md5(str(r.patient_id).encode()).hexdigest()[:8], 16)
        assert r.split == ("test" if h % 5 == 0 else "train")
    assert len({r.patient_id for r in split}) == len(split)


def test_scaled_training_positions_have_mean_0_and_sd_1_or_0(scaled):
    train = np.array([r.scaled for r in scaled.where("split = 'train'").collect()])
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9)
    sd = train.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1, atol=1e-9) | np.isclose(sd, 0, atol=1e-12))


def test_knn_matches_brute_force(spark, scaled):
    rows = scaled.collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    tr = np.array([r.scaled for r in train])
    tr_ids = np.array([r.patient_id for r in train])
    tr_lab = np.array([r.label for r in train])
    want = {}
    for r in test:
        d2 = ((tr - np.array(r.scaled)) ** 2).sum(axis=1)
        order = np.lexsort((tr_ids, d2))[:5]
        want[r.patient_id] = int(tr_lab[order].sum() * 2 > 5)
    # Small blocks so that several (train block, test block) tasks take part.
    train_df = scaled.where("split = 'train'").select(F.col("patient_id").alias("id"),
                                                      F.col("scaled").alias("vec"), "label")
    test_df = scaled.where("split = 'test'").select(F.col("patient_id").alias("id"), F.col("scaled").alias("vec"))
    got = {r.test_id: r.prediction for r in classify.knn_classify(train_df, test_df, 5, block_rows=97).collect()}
    assert got == want


def test_pca_matches_numpy_up_to_sign(spark, scaled):
    out = {r.patient_id: (r.pc1, r.pc2, r.pc3) for r in m.patient_pca(scaled).collect()}
    rows = scaled.collect()
    train = np.array([r.scaled for r in rows if r.split == "train"])
    vals, vecs = np.linalg.eigh(np.cov(train, rowvar=False, ddof=1))
    axes = vecs[:, np.argsort(vals)[::-1][:3]]
    for r in rows[:200]:
        want = np.array(r.scaled) @ axes
        got = np.array(out[r.patient_id])
        assert np.allclose(np.abs(got), np.abs(want), rtol=1e-6, atol=1e-9)


def test_models_meet_accuracy_laws_on_a_thousand_test_patients(spark):
    scaled = m.patient_features_scaled(Tables(spark, data_dir("sf0.1")).patients).cache()
    log = m.heart_logistic_classify(scaled)
    forest = m.heart_forest_classify(scaled, seed=7)
    knn = m.heart_knn_classify(scaled)
    metrics = {r.model: r for r in m.classifier_comparison(knn, log, forest).collect()}
    assert metrics["logistic"].test_rows >= 1000
    assert metrics["logistic"].accuracy >= 0.82
    assert metrics["forest"].accuracy >= 0.80
    for preds in (log, forest):
        assert preds.where((F.col("prediction") == 1) != (F.col("probability") >= 0.5)).count() == 0
    again = m.heart_forest_classify(scaled, seed=7)
    assert sorted(forest.collect()) == sorted(again.collect())


def test_planted_signal_is_learned(spark):
    # Made-up patients whose label is exactly "oldpeak above 1".
    rng = np.random.default_rng(3)
    noise, peak = rng.normal(size=2000), rng.uniform(0, 2, 2000)
    df = spark.createDataFrame([(i, [float(a), float(b)], int(b > 1.0)) for i, (a, b) in enumerate(zip(noise, peak))],
                               "patient_id long, scaled array<double>, label int")
    df = df.withColumn("split", classify.hash_split("patient_id"))
    forest = m.heart_forest_classify(df, seed=1)
    acc = forest.where(F.col("prediction") == F.col("label")).count() / forest.count()
    assert acc > 0.97


def test_feature_ranking_sums_to_one(spark, scaled):
    ranking = m.feature_ranking(spark, m.fit_forest(scaled, 42)).collect()
    assert len(ranking) == 18
    assert abs(sum(r.importance for r in ranking) - 1) < 1e-9
    assert sorted(r.importance_rank for r in ranking) == list(range(1, 19))


def test_metrics_f1_is_null_without_positives(spark):
    df = spark.createDataFrame([("a", 1, 0, 0), ("a", 2, 0, 0)], "model string, patient_id long, label int, prediction int")
    row = classify.classifier_metrics(df).first()
    assert row.accuracy == 1.0 and row.f1 is None


def test_feature_ranking_covers_every_position_and_sums_to_one(spark, scaled):
    ranking = m.feature_ranking(spark, m.fit_forest(scaled, 42)).collect()
    assert [r.feature for r in sorted(ranking, key=lambda r: m.FEATURE_NAMES.index(r.feature))] == m.FEATURE_NAMES
    assert all(r.importance >= 0 for r in ranking)
    assert math.isclose(sum(r.importance for r in ranking), 1.0, rel_tol=1e-9)
    ordered = sorted(ranking, key=lambda r: (-r.importance, r.feature))
    assert [r.importance_rank for r in ordered] == list(range(1, 19))


def test_model_run_writes_predictions_and_metrics_that_agree(spark, tmp_path):
    from tablewright.plans.heart import jobs as heart_jobs
    out = str(tmp_path / "run")
    metrics = {r.model: r for r in heart_jobs.heart_disease_model_run(spark, data_dir("sf0.01"), out).collect()}
    assert set(metrics) == {"knn", "logistic", "forest"}
    features = spark.read.parquet(f"{out}/features")
    n_test = features.where("split = 'test'").count()
    preds = spark.read.parquet(f"{out}/predictions")
    for name, r in metrics.items():
        rows = preds.where(F.col("model") == name).select("label", "prediction").collect()
        assert len(rows) == n_test == r.test_rows
        ok = sum(1 for x in rows if x.label == x.prediction)
        assert math.isclose(r.accuracy, ok / n_test, rel_tol=1e-12)
    assert spark.read.parquet(f"{out}/feature_ranking").count() == len(m.FEATURE_NAMES)


def test_knn_breaks_distance_ties_by_training_id(spark):
    # Made-up points: many training rows share a position, so the five nearest are
    # decided by the smaller training id among equal distances.
    train = [(i, [0.0, 0.0], 1 if i % 3 == 0 else 0) for i in range(40)]
    train += [(100 + i, [1.0, 1.0], 1) for i in range(10)] + [(200, [0.5, 0.5], 0)]
    test = [(1000, [0.0, 0.0]), (1001, [1.0, 1.0]), (1002, [0.5, 0.5]), (1003, [0.25, 0.25])]
    tr = np.array([v for _, v, _ in train])
    tr_ids = np.array([i for i, _, _ in train])
    tr_lab = np.array([y for _, _, y in train])
    want = {}
    for tid, v in test:
        d2 = ((tr - np.array(v)) ** 2).sum(axis=1)
        order = np.lexsort((tr_ids, d2))[:5]
        want[tid] = int(tr_lab[order].sum() * 2 > 5)
    train_df = spark.createDataFrame(train, "id bigint, vec array<double>, label int")
    test_df = spark.createDataFrame(test, "id bigint, vec array<double>")
    for block in (3, 7, 1000):
        got = {r.test_id: r.prediction
               for r in classify.knn_classify(train_df, test_df, 5, block_rows=block).collect()}
        assert got == want, block
