"""Shared helpers for the supervised models: the 20% holdout split and logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str) -> Column:
    """Flag the holdout rows, which are scored for evaluation but excluded from training."""
    return (F.col(id_col) % FOLDS == 0).alias("held_out")


def filter_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows that have a non-null ``label_col`` and are not held out."""
    return df.filter(~F.col("held_out") & F.col(label_col).isNotNull())


def with_probability(
    df: DataFrame, examples: DataFrame, label_col: str, penalty: float
) -> DataFrame:
    """Add the positive-class ``probability``, using logistic regression on the ``inputs`` array.

    The model is trained on ``examples``, weighted by ``count``. If they do not contain both
    classes, every row gets their Laplace-smoothed base rate.
    """
    class_counts = dict(examples.groupBy(label_col).agg(F.sum("count")).collect())
    if len(class_counts) < 2:
        base_rate = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
        return df.withColumn("probability", F.lit(base_rate))
    features = array_to_vector(F.col("inputs")).alias("features")
    labelled = examples.select(
        features, F.col(label_col).cast("double").alias("label"), "count"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=50, tol=1e-5
    )
    model = regression.fit(labelled)
    terms = (
        F.col("inputs")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return df.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
