"""Initialization strategies for cluster centers."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.errors import InputError
from tallyard.operators.ranking import draw, place, top_per_group
from tallyard.plans.clusters.centers import (
    Center,
    create_indexed_centers,
    assign_nearest_center,
)
from tallyard.plans.clusters.fitting import total_cost
from tallyard.plans.clusters.points import LanguageAxis
from tallyard.workspace import materialize

CLUSTERS = 45
SEED = 42

# Below this spread, clusters mix languages, so initial sampling is not stratified by language.
MIN_SEPARATING_SPREAD = 500


def points_per_language(axis: LanguageAxis, clusters: int) -> int:
    """Return the number of initial centers per language."""
    num_languages = len(axis.languages)
    if num_languages == 0 or clusters < 1 or clusters % num_languages:
        raise ValueError(
            f"{clusters} is no positive multiple of the {num_languages} languages"
        )
    return clusters // num_languages


def sample_per_language(
    points: DataFrame,
    axis: LanguageAxis,
    clusters: int = CLUSTERS,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Sample an equal number of points per language, adding ``lang`` and ``draw_no``.

    If a language has too few points, return all of them, or raise ``InputError`` if ``strict``.
    """
    sample_size = points_per_language(axis, clusters)
    sampled_df = draw(points, sample_size, seed, per=["x"]).select(
        axis.language_at(F.col("x")).alias("lang"),
        place(points.columns, within=["x"]).alias("draw_no"),
        *points.columns,
    )
    if strict:
        sampled_df = materialize(sampled_df, "seeds")
        counts = Counter(row.lang for row in sampled_df.select("lang").collect())
        if undersized := [
            name for name in axis.languages.names if counts[name] < sample_size
        ]:
            raise InputError(
                f"fewer than {sample_size} points for {', '.join(undersized)}"
            )
    return sampled_df


def draw_overall(
    points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Sample ``clusters`` points regardless of language (all if too few), adding ``draw_no``."""
    sampled_df = draw(points, clusters, seed)
    return sampled_df.select(place(points.columns).alias("draw_no"), *points.columns)


def init_random_centers(
    points: DataFrame,
    axis: LanguageAxis,
    clusters: int,
    seed: int = SEED,
    strict: bool = False,
) -> list[Center]:
    """Sample initial centers, stratified by language if the spread separates the languages."""
    if axis.spread < MIN_SEPARATING_SPREAD:
        sampled_df = draw_overall(points, clusters, seed)
    else:
        sampled_df = sample_per_language(points, axis, clusters, seed, strict)
    centers = create_indexed_centers(sampled_df.select("x", "y").collect())
    if strict and len(centers) < clusters:
        raise InputError(f"only {len(centers)} points for {clusters} clusters")
    return centers


def init_geometric_centers(
    axis: LanguageAxis, per_language: int, ratio: int = 4
) -> list[Center]:
    """Build data-independent initial centers per language, with powers of ``ratio`` as scores."""
    return [
        Center(index * per_language + exponent, index * axis.spread, ratio**exponent)
        for index in axis.languages.indexes
        for exponent in range(per_language)
    ]


def select_greedy_seeds(points: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Select seed points greedily, each with its cluster's ``questions`` count and ``cost``.

    Start with the point closest to each language's mean. Then add, in small batches, the points
    that most reduce the sum of squared distances, which captures the rare high scores.
    """
    location_counts_df = points.groupBy("x", "y").agg(
        F.count("*").alias("questions"), F.min("question_id").alias("question_id")
    )
    locations = materialize(location_counts_df, "locations")
    seeds = _find_central_points(locations, clusters)
    batch_size = max(1, clusters // 4)
    while len(seeds) < clusters:
        new_seeds = _select_next_centers(
            locations, seeds, min(batch_size, clusters - len(seeds))
        )
        if not new_seeds:
            break
        seeds += new_seeds
    by_center = assign_nearest_center(locations, create_indexed_centers(seeds)).groupBy(
        "center_index"
    )
    return by_center.agg(
        *(F.min_by(name, "distance").alias(name) for name in ("question_id", "x", "y")),
        F.sum("questions").alias("questions"),
        total_cost().alias("cost"),
    )


def _find_central_points(locations: DataFrame, limit: int) -> list[tuple[int, int]]:
    language_window = Window.partitionBy("x")
    size = F.sum("questions").over(language_window)
    mean = (
        F.sum(F.col("questions") * F.col("y").cast("double")).over(language_window)
        / size
    )
    offsets_df = locations.withColumns(
        {"size": size, "offset": F.abs(F.col("y") - mean)}
    )
    central_df = top_per_group(offsets_df, ["x"], ["offset", "y"], 1)
    return central_df.orderBy(F.desc("size"), "x").select("x", "y").take(limit)


def _select_next_centers(
    locations: DataFrame, seeds: Sequence[tuple[int, int]], limit: int
) -> list[tuple[int, int]]:
    """Select the best new centers, at most one per language on each side of an existing center.

    At least the points beyond a new center are reassigned to it. Their cost reduction is computed
    from running sums, so every location is evaluated without pairwise comparisons.
    """
    centers = create_indexed_centers(seeds)
    center_y = F.get(F.lit([center.y for center in centers]), F.col("center_index"))
    non_centers_df = assign_nearest_center(locations, centers).filter(
        F.col("distance") > 0
    )
    candidates_df = non_centers_df.withColumn("above", F.col("y") > center_y)
    partition_keys = ["center_index", "x", "above"]
    distance_window = Window.partitionBy(*partition_keys).orderBy(F.desc("distance"))

    def running_sum(value):
        return F.sum(F.col("questions") * value).over(distance_window)

    y = F.col("y").cast("double")
    gain = (
        running_sum(F.col("distance") - y * y)
        + 2 * y * running_sum(y)
        - y * y * running_sum(F.lit(1.0))
    )
    sort_keys = [F.desc("saving"), "x", "y"]
    best_df = top_per_group(
        candidates_df.withColumn("saving", gain), partition_keys, sort_keys, 1
    )
    return best_df.orderBy(*sort_keys).select("x", "y").take(limit)
