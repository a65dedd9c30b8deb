"""Cluster diaries into day types using k-means on the minutes per activity category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal
from tallyard.operators.small import create_local_table
from tallyard.plans.diaries.categories import group_columns_by_category, full_days
from tallyard.workspace import materialize


@dataclass(frozen=True)
class DayTypes:
    """The type assigned to each full day, and each type's size and mean minutes per category."""

    diaries: DataFrame
    profiles: DataFrame


def cluster_day_types(diaries: DataFrame, k: int = 8, seed: int = 42) -> DayTypes:
    """Cluster the full days into ``k`` day types, numbered by descending size.

    An empty cluster is reseeded with the day farthest from its centroid, so there are fewer than
    ``k`` types only if there are fewer than ``k`` distinct days.
    """
    categories = list(group_columns_by_category(diaries))
    # K-means initialization samples by row position, so sort for reproducible results.
    sorted_days = full_days(diaries).sortWithinPartitions("case_id")
    days = _assign_clusters(materialize(sorted_days, "full-days"), k, seed)
    clusters = _summarize_clusters(days, len(categories))
    while 0 < len(clusters) < k:
        farthest = (
            _assign_day_types(days, clusters)
            .orderBy(F.desc("squared_distance"), "case_id")
            .first()
        )
        if farthest.squared_distance == 0:
            break
        new_cluster = F.when(F.col("day") == F.lit(farthest.day), k + len(clusters))
        days = days.withColumn("cluster", new_cluster.otherwise(F.col("cluster")))
        clusters = _summarize_clusters(days, len(categories))

    profiles = (
        (day_type, cluster.diaries, category, minutes)
        for day_type, cluster in enumerate(clusters)
        for category, minutes in zip(categories, cluster.mean, strict=True)
    )
    schema = "day_type int, diaries bigint, category string, mean_minutes double"
    return DayTypes(
        _assign_day_types(days, clusters).select(
            "case_id", "day_type", "squared_distance"
        ),
        create_local_table(diaries.sparkSession, profiles, schema),
    )


def _assign_clusters(days: DataFrame, k: int, seed: int) -> DataFrame:
    if days.isEmpty():
        return days.withColumn("cluster", F.lit(0))
    vectors = days.withColumn("features", array_to_vector(F.col("day")))
    # The block solver fails when there are fewer than k distinct days.
    k_means = KMeans(
        k=k, seed=seed, maxIter=30, tol=1.0, solver="row", predictionCol="cluster"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _summarize_clusters(days: DataFrame, num_categories: int) -> list[Row]:
    """Return each cluster's size and centroid, largest cluster first."""
    cluster_stats = days.groupBy("cluster").agg(
        F.count("*").alias("diaries"),
        F.min("case_id").alias("first_case"),
        F.array(*(F.avg(F.col("day")[index]) for index in range(num_categories))).alias(
            "mean"
        ),
    )
    return sorted(
        cluster_stats.collect(),
        key=lambda cluster: (-cluster.diaries, cluster.first_case),
    )


def _assign_day_types(days: DataFrame, clusters: Sequence[Row]) -> DataFrame:
    ids_by_size = nested_literal([row.cluster for row in clusters], "array<int>")
    centroids = nested_literal([row.mean for row in clusters], "array<array<double>>")
    day_type = (F.array_position(ids_by_size, F.col("cluster")) - 1).cast("int")
    squared_diffs = F.zip_with(
        "day", F.get(centroids, day_type), lambda x, mean: (x - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return days.withColumns(
        {"day_type": day_type, "squared_distance": squared_distance}
    )
