"""Classification helpers: reproducible splits, training-only scaling, exact k-NN, metrics.

Models come from ``pyspark.ml``; k-NN has no built-in estimator, so it votes over the exact
search of ``tablewright.operators.neighbours``.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.neighbours import BLOCK_ROWS, nearest_neighbours


def hash_split(key, modulus: int = 5) -> Column:
    """'test' when the first 8 hex digits of md5(decimal text of key) divide by ``modulus``.

    Depends only on the key, never on row order or partitioning.
    """
    c = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.when(h % modulus == 0, F.lit("test")).otherwise(F.lit("train"))


def fit_standard_scaler(df: DataFrame, features: str, out: str, train: Column):
    """StandardScaler (mean and sample deviation) fitted on training rows only.

    A position whose deviation is 0 scales to 0.  Returns the fitted model, which
    transforms vectors in ``<features>__vec`` into ``<out>__vec``.
    """
    scaler = StandardScaler(inputCol=f"{features}__vec", outputCol=f"{out}__vec",
                            withMean=True, withStd=True)
    return scaler.fit(df.where(train).select(array_to_vector(features).alias(f"{features}__vec")))


def scale_features(df: DataFrame, features: str, out: str, train: Column) -> DataFrame:
    """Standardise an array column with mean and deviation fitted on the rows matching ``train``."""
    model = fit_standard_scaler(df, features, out, train)
    vec = df.withColumn(f"{features}__vec", array_to_vector(features))
    return (model.transform(vec).withColumn(out, vector_to_array(f"{out}__vec"))
            .drop(f"{features}__vec", f"{out}__vec"))


def pca_project(df: DataFrame, features: str, k: int, train: Column, prefix: str = "pc") -> DataFrame:
    """Project onto the top-k eigenvectors of the training rows' covariance (no centring)."""
    vec = df.withColumn("__vec", array_to_vector(features))
    model = PCA(k=k, inputCol="__vec", outputCol="__pcs").fit(vec.where(train))
    out = model.transform(vec).withColumn("__pcs", vector_to_array("__pcs"))
    return out.select(*df.columns, *[F.col("__pcs")[i].alias(f"{prefix}{i + 1}") for i in range(k)])


def fold_of(key, folds: int = 5) -> Column:
    """The cross-validation fold of a row, from hex digits 9 to 16 of md5(decimal text of key)."""
    c = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(c.cast("string")), 9, 8), 16, 10).cast("bigint")
    return (h % folds).cast("int")


def majority_vote(neighbours: DataFrame, k: int) -> DataFrame:
    """(test_id, prediction): 1 when more than half of the k nearest labels are 1."""
    votes = neighbours.where(F.col("place") <= k).groupBy("test_id").agg(
        F.sum("label").alias("__ones"), F.count(F.lit(1)).alias("__n"))
    return votes.select("test_id", F.when(F.col("__ones") * 2 > F.col("__n"), 1).otherwise(0)
                        .cast("int").alias("prediction"))


def knn_classify(train: DataFrame, test: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(test_id, prediction) by the majority of the k nearest training rows; see
    ``nearest_neighbours``."""
    return majority_vote(nearest_neighbours(train, test, k, block_rows), k)


def positive_probability(col: str = "probability") -> Column:
    """The class-1 probability from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def classifier_metrics(predictions: DataFrame, model_col: str = "model") -> DataFrame:
    """Per model: row count, accuracy and F1 of class 1 (NULL when 2TP+FP+FN is 0)."""
    p, y = F.col("prediction"), F.col("label")
    agg = predictions.groupBy(model_col).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(p == y).alias("__ok"),
        F.count_if((p == 1) & (y == 1)).alias("__tp"),
        F.count_if((p == 1) & (y == 0)).alias("__fp"),
        F.count_if((p == 0) & (y == 1)).alias("__fn"))
    denom = 2 * F.col("__tp") + F.col("__fp") + F.col("__fn")
    return agg.select(model_col, F.col("test_rows").cast("bigint"),
                      (F.col("__ok") / F.col("test_rows")).cast("double").alias("accuracy"),
                      F.when(denom > 0, 2 * F.col("__tp") / denom).cast("double").alias("f1"))

