"""Covariance, correlation and PCA of daily minutes per activity category."""

from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import evaluate_once
from tallyard.functions.numbers import row_sum
from tallyard.operators.small import create_local_table
from tallyard.plans.diaries.activities import (
    CATEGORY_LENGTH,
    MINUTES_PER_DAY,
    minute_columns,
)

_NEGLIGIBLE_LOADING = 1e-9


def group_columns_by_category(diaries: DataFrame) -> dict[str, list[str]]:
    """Map each category to its minute columns, ordered by category code."""
    by_category = groupby(
        minute_columns(diaries.columns), lambda name: name[:CATEGORY_LENGTH]
    )
    return {category: list(columns) for category, columns in by_category}


def full_days(diaries: DataFrame) -> DataFrame:
    """Return distinct cases that sum to a full day, with minutes per category in ``day``."""
    category_minutes = F.array(
        *map(row_sum, group_columns_by_category(diaries).values())
    )
    category_totals_df = diaries.select("case_id", category_minutes.alias("day"))
    days_df = category_totals_df.withColumn("day", evaluate_once(F.col("day")))
    total_minutes = F.aggregate("day", F.lit(0.0), lambda acc, minutes: acc + minutes)
    return days_df.filter(total_minutes == MINUTES_PER_DAY).distinct()


def compute_covariances(diaries: DataFrame) -> DataFrame:
    """Compute the covariance and full-day count for each pair of category indexes ``a <= b``."""
    pairs_df = (
        full_days(diaries)
        .select("day", F.posexplode("day").alias("a", "minutes_a"))
        .select("a", "minutes_a", F.posexplode("day").alias("b", "minutes_b"))
        .filter(F.col("a") <= F.col("b"))
    )
    # Rounding error from merging partial means can give a constant category a tiny variance.
    has_variance = F.min("minutes_a") < F.max("minutes_a")
    covariance = F.when(has_variance, F.covar_pop("minutes_a", "minutes_b")).otherwise(
        0.0
    )
    return pairs_df.groupBy("a", "b").agg(
        F.count("*").alias("diaries"), covariance.alias("covariance")
    )


def compute_correlations(diaries: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of categories; null if either is constant."""
    variance = F.max(F.when(F.col("a") == F.col("b"), F.col("covariance")))
    scale = F.sqrt(
        variance.over(Window.partitionBy("a")) * variance.over(Window.partitionBy("b"))
    )
    correlations_df = compute_covariances(diaries).withColumn(
        "correlation", F.try_divide("covariance", scale)
    )
    pairs_df = create_local_table(
        diaries.sparkSession,
        (
            (*a, *b)
            for a, b in combinations(enumerate(group_columns_by_category(diaries)), 2)
        ),
        "a int, category_a string, b int, category_b string",
    )
    joined_df = pairs_df.join(F.broadcast(correlations_df), ["a", "b"], "left").fillna(
        0, "diaries"
    )
    return joined_df.select("category_a", "category_b", "diaries", "correlation")


def compute_principal_components(
    diaries: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components; empty unless full days outnumber categories.

    Spark computes the category covariance matrix, which is then decomposed on the driver.
    """
    categories = list(group_columns_by_category(diaries))
    cov_rows = compute_covariances(diaries).collect()
    rows = []
    if cov_rows and cov_rows[0].diaries > len(categories):
        cov_matrix = np.zeros((len(categories), len(categories)))
        for cov_row in cov_rows:
            cov_matrix[cov_row.a, cov_row.b] = cov_row.covariance
        eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
        for component in range(1, min(num_components, len(categories)) + 1):
            variance_ratio = (
                eigenvalues[-component] / eigenvalues.sum()
                if cov_matrix.any()
                else None
            )
            loadings = zip(
                categories, _normalize_sign(eigenvectors[:, -component]), strict=True
            )
            rows += [
                (component, category, loading, variance_ratio)
                for category, loading in loadings
            ]
    schema = "component int, category string, loading double, variance_share double"
    return create_local_table(diaries.sparkSession, rows, schema)


def _normalize_sign(eigenvector: np.ndarray) -> np.ndarray:
    """Orient the vector so its largest-magnitude entry is positive, and zero out rounding noise."""
    oriented = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
    return np.where(np.abs(oriented) < _NEGLIGIBLE_LOADING, 0.0, oriented)
