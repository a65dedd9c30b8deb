"""Entry points that run the clustering jobs on a directory of input tables.

Jobs write their tables to ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans.clusters import fitting, seeds
from tallyard.plans.clusters.centers import (
    centers_to_df,
    read_center_sets,
    read_centers,
)
from tallyard.plans.clusters.history import FitHistory
from tallyard.plans.clusters.job import ClusteringJob
from tallyard.plans.clusters.points import (
    SPREAD,
    LanguageAxis,
    get_answered_questions,
    count_by_location,
    build_question_points,
    validate_points,
)
from tallyard.sources.languages import read_languages
from tallyard.sources.lines import export_lines
from tallyard.sources.tables import read_table
from tallyard.workspace import materialize, new_scratch_folder

START_SETS = tuple(f"start_{number}" for number in range(1, 9))


def question_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clustering job on the archived export files and print its report.

    Returns one row per center with its initial position, final position and cluster statistics.
    Initialization samples three random points per language. Empty clusters have null statistics.
    """
    export_path = export_lines(read_table(spark, data_dir, "posting_lines"))
    result = ClusteringJob(read_languages(spark, data_dir)).run(spark, export_path)
    print(result.report())
    return result.clusters


def question_clustering_low_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with a spread of 10, so that clusters span languages, and print the report.

    The output schema matches ``question_clustering_job``. Points come from the postings table,
    and the initial centers are sampled without stratifying by language.
    """
    job = ClusteringJob(read_languages(spark, data_dir), spread=10)
    result = job.run_on_table(read_table(spark, data_dir, "postings"))
    print(result.report())
    return result.clusters


def clustering_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the strict clustering job, returning all validation errors instead of failing fast.

    Each row counts a file's malformed lines, answered questions with no tag or a given unlisted
    tag, or the points of a language that has too few. A valid export returns no rows.
    """
    job = ClusteringJob(read_languages(spark, data_dir))
    return job.check_input(read_table(spark, data_dir, "posting_lines"))


def question_vectors(
    spark: SparkSession, data_dir: str, spread: int = SPREAD, strict: bool = False
) -> DataFrame:
    """Build the clustering input: a point for each answered question in a listed language.

    Returns one row per question. Tags must match a language exactly; in ``strict`` mode, any other
    tag on an answered question raises an error.
    """
    axis = LanguageAxis(read_languages(spark, data_dir), spread)
    answered_questions = get_answered_questions(
        read_table(spark, data_dir, "postings"), axis
    )
    points, _ = validate_points(answered_questions, strict)
    return points


def seed_sample_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select initial k-means centers by stratified sampling: three per language, however rare.

    The sample is deterministic. ``draw_no`` numbers each language's points by question id.
    """
    return seeds.sample_per_language(*_read_points_and_axis(spark, data_dir))


def seed_sample_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select initial k-means centers as a simple random sample of 45 points.

    The sample is deterministic. ``draw_no`` numbers the points by question id.
    """
    points, _ = _read_points_and_axis(spark, data_dir)
    return seeds.draw_overall(points)


def seed_sample_spread_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select initial k-means centers greedily, so that rare languages and top scores are covered.

    The selected points have distinct coordinates. Each row has the number of ``questions`` nearest
    to its point and the sum of their squared distances as ``cost``.
    """
    points, _ = _read_points_and_axis(spark, data_dir)
    return seeds.select_greedy_seeds(points)


def kmeans_step(
    spark: SparkSession, data_dir: str, centers: str = "coarse"
) -> DataFrame:
    """Run a single k-means iteration and report each center's new position and shift.

    Returns one row per center in the set ``centers``. Shifts are squared distances, and
    ``total_shift`` and ``converged`` are the same on all rows.
    """
    return fitting.run_kmeans_iteration(
        _locations(spark, data_dir), read_centers(spark, data_dir, centers)
    )


def kmeans_fit(spark: SparkSession, data_dir: str, start: str = "start_1") -> DataFrame:
    """Run k-means from a stored center set until convergence or the iteration limit.

    Each row has a center's final position and question count. ``rounds`` and ``converged``
    describe the whole fit.
    """
    locations = materialize(_locations(spark, data_dir), "locations")
    result = fitting.fit(locations, read_centers(spark, data_dir, start))
    converged = F.lit(fitting.DEFAULT_CONVERGENCE.converged(result))
    return fitting.summarize_fitted_centers(locations, result).withColumn(
        "converged", converged
    )


def kmedians_fit(
    spark: SparkSession, data_dir: str, start: str = "start_3"
) -> DataFrame:
    """Run k-medians, which is more robust than k-means to the long-tailed score distribution.

    Points are assigned by Manhattan distance, and the fit converges when no center moves. Each row
    has a center's final position and question count.
    """
    locations = materialize(_locations(spark, data_dir), "locations")
    centers = read_centers(spark, data_dir, start)
    result = fitting.fit(
        locations, centers, stop=fitting.EXACT_CONVERGENCE, method=fitting.K_MEDIANS
    )
    return fitting.summarize_fitted_centers(locations, result, fitting.K_MEDIANS)


def kmeans_trace_with_restart(
    spark: SparkSession,
    data_dir: str,
    start: str = "start_2",
    pause_after: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a checkpointed fit, pause and resume it, and return its history.

    Returns one row per iteration and center, with the old and new positions. Pass the
    ``output_dir`` of an earlier run on the same data to resume from its latest checkpoint.
    """
    locations = materialize(_locations(spark, data_dir), "locations")
    centers = read_centers(spark, data_dir, start)
    checkpoint_dir = output_dir or new_scratch_folder(spark, "fit-history")
    FitHistory(spark, checkpoint_dir).resume(
        locations, centers, fitting.StoppingCriteria(max_rounds=pause_after)
    )
    restored_history = FitHistory(spark, checkpoint_dir)
    restored_history.resume(locations, centers)
    return restored_history.table()


def kmeans_best_of_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit eight initializations to guard against poor local optima; write the lowest-cost centers.

    Returns one row per initialization. ``cost`` is the sum of squared distances from all points to
    their final centers, and ``used_centers`` is the number of non-empty clusters.
    """
    locations = materialize(_locations(spark, data_dir), "locations")
    fits = fitting.fit_all(locations, read_center_sets(spark, data_dir, START_SETS))
    metrics = materialize(fitting.compare_fits(locations, fits), "fits")
    best = metrics.orderBy("cost", "fit").first().fit
    best_centers = centers_to_df(spark, fits[best].new)
    best_centers.write.parquet(output_dir or new_scratch_folder(spark, "best-centers"))
    return metrics.withColumn("is_best", F.col("fit") == best).withColumnRenamed(
        "fit", "set_name"
    )


def kmeans_cluster_count_sweep(
    spark: SparkSession, data_dir: str, max_per_language: int = 6
) -> DataFrame:
    """Compute elbow plot data by fitting 1 to ``max_per_language`` centers per language.

    Returns one row per number of ``clusters``, with the same metrics as ``kmeans_best_of_starts``.
    Each language's centers are initialized at scores 1, 4, 16 and so on.
    """
    points, axis = _read_points_and_axis(spark, data_dir)
    locations = materialize(count_by_location(points), "locations")
    center_sets = (
        seeds.init_geometric_centers(axis, n) for n in range(1, max_per_language + 1)
    )
    fits = fitting.fit_all(
        locations, {str(len(centers)): centers for centers in center_sets}
    )
    return fitting.compare_fits(locations, fits).select(
        F.col("fit").cast("int").alias("clusters"), "rounds", "cost", "used_centers"
    )


def _read_points_and_axis(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LanguageAxis]:
    axis = LanguageAxis(read_languages(spark, data_dir))
    return build_question_points(read_table(spark, data_dir, "postings"), axis), axis


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = _read_points_and_axis(spark, data_dir)
    return count_by_location(points)
