"""Patient cleaning, split, features and the three classifiers.

Every statistic that shapes features (imputation means, scaling, PCA axes) is fitted on
training rows only, so test rows never leak into the model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import classify

# Feature positions of the 18-value vector, in order.
FEATURE_NAMES = [
    "age", "sex", "cp_typical", "cp_atypical", "cp_non_anginal", "cp_asymptomatic",
    "resting_bp", "cholesterol", "fasting_blood_sugar", "ecg_normal", "ecg_st_t", "ecg_lvh",
    "max_heart_rate", "exercise_angina", "oldpeak", "slope_up", "slope_flat", "slope_down",
]
# Category values encoded as 0/1 flags (exact match), in feature order.
CHEST_PAIN = ["typical", "atypical", "non-anginal", "asymptomatic"]
RESTING_ECG = ["normal", "st-t abnormality", "lv hypertrophy"]
ST_SLOPE = ["up", "flat", "down"]
# Training rows in one partition of the forest's input.
FOREST_PARTITION_ROWS = 1 << 14


def distinct_patients(patients: DataFrame) -> DataFrame:
    """One record per patient_id (repeated records are full copies)."""
    return patients.dropDuplicates(["patient_id"])


def patient_split(patients: DataFrame) -> DataFrame:
    """Each distinct patient assigned to training or test rows by a hash of the patient id."""
    return distinct_patients(patients).select("patient_id", classify.hash_split("patient_id").alias("split"))


def _flag(col: str, value: str) -> Column:
    return F.when(F.col(col) == value, 1.0).otherwise(0.0)


def patient_features(patients: DataFrame) -> DataFrame:
    """18 numeric features per patient; missing measurements take training means.

    resting_bp and cholesterol of 0 or NULL and a NULL max_heart_rate are missing.
    """
    rows = distinct_patients(patients).withColumn("split", classify.hash_split("patient_id"))
    bp = F.when(F.col("resting_bp") != 0, F.col("resting_bp"))
    chol = F.when(F.col("cholesterol") != 0, F.col("cholesterol"))
    means = (rows.where(F.col("split") == "train")
             .agg(F.struct(F.avg(bp).alias("bp"), F.avg(chol).alias("chol"),
                           F.avg("max_heart_rate").alias("hr"))).scalar())
    sex = F.lower(F.trim("sex"))
    values = [
        F.col("age").cast("double"),
        F.when(sex.isin("m", "male"), 1.0).otherwise(0.0),
        *[_flag("chest_pain_type", v) for v in CHEST_PAIN],
        F.coalesce(bp.cast("double"), means["bp"]),
        F.coalesce(chol.cast("double"), means["chol"]),
        F.col("fasting_blood_sugar").cast("double"),
        *[_flag("resting_ecg", v) for v in RESTING_ECG],
        F.coalesce(F.col("max_heart_rate").cast("double"), means["hr"]),
        F.when(F.col("exercise_angina") == "Y", 1.0).otherwise(0.0),
        F.col("oldpeak").cast("double"),
        *[_flag("st_slope", v) for v in ST_SLOPE],
    ]
    return rows.select("patient_id", "split", F.array(*values).alias("features"),
                       F.col("heart_disease").cast("int").alias("label"))


def patient_features_scaled(patients: DataFrame) -> DataFrame:
    """Patient feature vectors standardised with training-row statistics only."""
    feats = patient_features(patients)
    scaled = classify.scale_features(feats, "features", "scaled", F.col("split") == "train")
    return scaled.select("patient_id", "split", "scaled", "label")


def _train_test(scaled: DataFrame):
    vec = scaled.withColumn("vec", array_to_vector("scaled"))
    return vec.where(F.col("split") == "train"), vec.where(F.col("split") == "test")


def heart_knn_classify(scaled: DataFrame, k: int = 5) -> DataFrame:
    """Test patients predicted by the majority of their five nearest training patients."""
    train = scaled.where(F.col("split") == "train").select(
        F.col("patient_id").alias("id"), F.col("scaled").alias("vec"), "label")
    test = scaled.where(F.col("split") == "test")
    preds = classify.knn_classify(train, test.select(F.col("patient_id").alias("id"),
                                                     F.col("scaled").alias("vec")), k)
    return (test.select("patient_id", "label")
            .join(preds, test.patient_id == preds.test_id).select("patient_id", "label", "prediction"))


def _predictions(model, test: DataFrame) -> DataFrame:
    out = model.transform(test)
    prob = classify.positive_probability("probability")
    return out.select("patient_id", "label", prob.alias("probability"),
                      F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def fit_logistic(scaled: DataFrame):
    """Logistic regression fitted on the training rows of the scaled features."""
    train, _ = _train_test(scaled)
    return LogisticRegression(featuresCol="vec", labelCol="label", maxIter=200, regParam=0.0).fit(train)


def heart_logistic_classify(scaled: DataFrame) -> DataFrame:
    """Test patients predicted by a logistic regression fitted on training patients."""
    _, test = _train_test(scaled)
    return _predictions(fit_logistic(scaled), test)


def fit_forest(scaled: DataFrame, seed: int = 42):
    """Random forest fitted on the training rows of the scaled features.

    Trees sample rows by partition and place, so both are fixed by the patients alone: the
    same rows give the same forest however they are stored or shuffled.
    """
    train, _ = _train_test(scaled)
    parts = max(1, -(-train.count() // FOREST_PARTITION_ROWS))
    train = train.repartition(parts, "patient_id").sortWithinPartitions("patient_id")
    forest = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=30, maxDepth=8,
                                    seed=seed)
    return forest.fit(train)


def forest_predictions(scaled: DataFrame, model) -> DataFrame:
    """Test-row predictions of a fitted forest."""
    _, test = _train_test(scaled)
    return _predictions(model, test)


def heart_forest_classify(scaled: DataFrame, seed: int = 42) -> DataFrame:
    """Test patients predicted by a seeded random forest fitted on training patients."""
    return forest_predictions(scaled, fit_forest(scaled, seed))


def patient_pca(scaled: DataFrame, k: int = 3) -> DataFrame:
    """Patient features projected on the first principal components of the training rows."""
    out = classify.pca_project(scaled, "scaled", k, F.col("split") == "train")
    return out.select("patient_id", *[f"pc{i + 1}" for i in range(k)])


def classifier_comparison(knn: DataFrame, logistic: DataFrame, forest: DataFrame) -> DataFrame:
    """Accuracy and positive-class F1 of the three classifiers on the test patients."""
    cols = ["patient_id", "label", "prediction"]
    preds = (knn.select(F.lit("knn").alias("model"), *cols)
             .unionByName(logistic.select(F.lit("logistic").alias("model"), *cols))
             .unionByName(forest.select(F.lit("forest").alias("model"), *cols)))
    return classify.classifier_metrics(preds)


def feature_ranking(spark: SparkSession, forest_model) -> DataFrame:
    """The forest's feature importances (18 values, summing to 1) ranked, ties by name."""
    importances = [float(v) for v in forest_model.featureImportances.toArray()]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    df = spark.createDataFrame(list(zip(FEATURE_NAMES, importances)), schema)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("importance_rank", F.row_number().over(w).cast("int"))
