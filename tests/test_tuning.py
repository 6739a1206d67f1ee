"""Cross-validation: no patient's prediction depends on labels of the patient's own fold."""

import random

from pyspark.sql import functions as F

from tablewright.operators.classify import fold_of
from tablewright.plans.heart.tuning import fold_predictions, tune_classifiers

SCHEMA = "patient_id long, split string, scaled array<double>, label int"


def made_up_patients(spark, n=120):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        label = rng.randint(0, 1)
        rows.append((i, "train" if i % 6 else "test", [rng.gauss(label, 1.0), rng.gauss(0, 1)], label))
    return spark.createDataFrame(rows, SCHEMA)


def predictions(scaled):
    return {(r.patient_id, r.model, r.setting): (r.prediction, r.label) for r in fold_predictions(scaled).collect()}


def test_no_fold_sees_its_own_labels_and_every_patient_is_predicted(spark):
    scaled = made_up_patients(spark)
    first = predictions(scaled)
    inside = fold_of("patient_id") == 2
    turned = predictions(scaled.withColumn("label", F.when(inside, 1 - F.col("label")).otherwise(F.col("label"))))
    mine = {r.patient_id for r in scaled.where(inside & (F.col("split") == "train")).collect()}
    assert mine and all(first[k][0] == turned[k][0] for k in first if k[0] in mine)
    assert any(first[k][0] != turned[k][0] for k in first if k[0] not in mine)

    out = tune_classifiers(scaled).collect()
    assert {(r.model, r.setting) for r in out} == {k[1:] for k in first}
    for r in out:
        pairs = [v for k, v in first.items() if k[1:] == (r.model, r.setting)]
        hits = sum(p == y == 1 for p, y in pairs)
        assert r.scored_rows == len(pairs) == 100
        assert abs(r.f1 - 2 * hits / (sum(p for p, _ in pairs) + sum(y for _, y in pairs))) < 1e-9
    for model in ("knn", "logistic", "forest"):
        mine = [r for r in out if r.model == model]
        assert [r.setting for r in mine if r.chosen] == [min(mine, key=lambda r: (-r.f1, r.setting)).setting]


def test_patients_of_one_fold_give_no_rows(spark):
    assert tune_classifiers(made_up_patients(spark, 2)).collect() == []
