"""Choose classifier settings by cross-validation on the training patients.

Patients fall into folds by a hash of their id.  Each fold is predicted by models fitted on the
other folds, so no prediction has seen the patient's own label, and the settings are compared on
the predictions of all folds together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators import classify
from tablewright.operators.neighbours import nearest_neighbours
from tablewright.plans.heart.models import FOREST_PARTITION_ROWS
from tablewright.session import stable

FOLDS = 5
NEIGHBOURS = (3, 5, 9)
# The strength of the penalty on large weights.
PENALTIES = (0.0, 0.1)
TREE_DEPTHS = (4, 8)
SEED = 42


def _estimators() -> dict[tuple[str, str], object]:
    columns = {"featuresCol": "vec", "labelCol": "label"}
    return {("logistic", f"regParam={p}"): LogisticRegression(maxIter=200, regParam=p, **columns) for p in PENALTIES} | {
        ("forest", f"maxDepth={d}"): RandomForestClassifier(numTrees=30, maxDepth=d, seed=SEED, **columns)
        for d in TREE_DEPTHS}


def _neighbour_predictions(train: DataFrame) -> DataFrame:
    """All folds and neighbour counts from one search for the largest count."""
    rows = train.select(F.col("patient_id").alias("id"), "vec", "label", "fold")
    near = stable(nearest_neighbours(rows, rows.drop("label"), max(NEIGHBOURS), fold="fold"))
    out = None
    for k in NEIGHBOURS:
        votes = classify.majority_vote(near, k).select(
            F.lit("knn").alias("model"), F.lit(str(k)).alias("setting"), F.col("test_id").alias("patient_id"), "prediction")
        out = votes if out is None else out.union(votes)
    return out.join(train.select("patient_id", "label"), "patient_id")


def fold_predictions(scaled: DataFrame, concurrency: int = 8) -> DataFrame:
    """(patient_id, model, setting, prediction, label) for each training patient and setting.

    ``scaled`` has patient_id, split, scaled (features) and label.  Models are fitted from up to
    ``concurrency`` threads, which share the executors.
    """
    train = scaled.where("split = 'train'").select(
        "patient_id", F.col("scaled").alias("vec"), "label", classify.fold_of("patient_id", FOLDS).alias("fold"))
    # Forests sample rows by partition and place, which the patients alone decide here.
    parts = max(1, -(-train.count() // FOREST_PARTITION_ROWS))
    train = stable(train.repartition(parts, "patient_id").sortWithinPartitions("patient_id"))
    vectors = train.withColumn("vec", array_to_vector("vec"))

    def predict(task) -> DataFrame:
        fold, name = task
        if name is None:
            return _neighbour_predictions(train)
        model = estimators[name].fit(vectors.where(F.col("fold") != fold))
        return model.transform(vectors.where(F.col("fold") == fold)).select(
            "patient_id", F.lit(name[0]).alias("model"), F.lit(name[1]).alias("setting"),
            (classify.positive_probability() >= 0.5).cast("int").alias("prediction"), "label")

    estimators = _estimators()
    present = [r.fold for r in train.select("fold").distinct().orderBy("fold").collect()]
    if len(present) < 2:
        return scaled.limit(0).select("patient_id", F.lit("").alias("model"), F.lit("").alias("setting"),
                                      F.lit(0).alias("prediction"), "label")
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        parts = list(pool.map(inheritable_thread_target(scaled.sparkSession)(predict),
                              [(None, None), *((fold, name) for fold in present for name in estimators)]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tune_classifiers(scaled: DataFrame) -> DataFrame:
    """Each model's settings with their F1 over all folds, and which one is chosen.

    Of settings with equal F1 the first by name is chosen; one without positives comes last.
    Patients that all lie in one fold can't be validated and give no rows.
    """
    found = fold_predictions(scaled).withColumn("both", F.struct("model", "setting"))
    metrics = classify.classifier_metrics(found, "both")
    best_first = Window.partitionBy("both.model").orderBy(F.col("f1").desc_nulls_last(), "both.setting")
    return metrics.select("both.model", "both.setting", F.col("test_rows").alias("scored_rows"), "f1",
                          (F.row_number().over(best_first) == 1).alias("chosen"))
