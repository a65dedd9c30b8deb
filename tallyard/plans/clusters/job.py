"""End-to-end job that reads the posting export, clusters its questions and builds a report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.errors import report_skipped_input
from tallyard.plans.clusters import reports, seeds
from tallyard.plans.clusters.centers import centers_to_df
from tallyard.plans.clusters.fitting import DEFAULT_CONVERGENCE, StoppingCriteria, fit
from tallyard.plans.clusters.points import (
    SPREAD,
    LanguageAxis,
    get_answered_questions,
    count_by_location,
    validate_points,
)
from tallyard.plans.questions.scores import high_scores
from tallyard.sources.languages import Languages
from tallyard.sources.lines import read_lines
from tallyard.sources.posting_export import FIELDS, parse_postings
from tallyard.workspace import materialize


@dataclass(frozen=True)
class ClusteringResult:
    """The output of the clustering job, with counts of skipped input records."""

    clusters: DataFrame
    rounds: int
    converged: bool
    malformed_lines: int
    unlisted_questions: int

    def report(self) -> str:
        """Format the non-empty clusters as a text table, sorted by ascending mean score."""
        return reports.report_text(self.clusters)


class ClusteringJob:
    """Scores questions by their best answer and clusters them with randomly initialized k-means.

    In ``strict`` mode, the job fails on malformed lines, answered questions without a listed tag,
    or too few points for initialization. Otherwise it reports and skips them.
    """

    def __init__(
        self,
        languages: Languages,
        spread: int = SPREAD,
        clusters: int = seeds.CLUSTERS,
        stop: StoppingCriteria = DEFAULT_CONVERGENCE,
        seed: int = seeds.SEED,
        strict: bool = False,
    ):
        self.axis = LanguageAxis(languages, spread)
        self.points_per_language = seeds.points_per_language(self.axis, clusters)
        self.clusters = clusters
        self.stop = stop
        self.seed = seed
        self.strict = strict

    def run(self, spark: SparkSession, path: str) -> ClusteringResult:
        """Cluster the questions in the export's text files; each distinct record is a point."""
        parsed = _parse_and_materialize(read_lines(spark, path, "the posting export"))
        malformed_count = parsed.filter(F.col("problem").isNotNull()).count()
        report_skipped_input(malformed_count, f"malformed lines in {path}", self.strict)
        x = self.axis.x_of(self.axis.languages.index_of("tag"))
        scored = high_scores(parsed, versions_differ=True).withColumnRenamed(
            "high_score", "y"
        )
        return self._cluster(scored.withColumn("x", x).drop("tag"), malformed_count)

    def run_on_table(self, postings: DataFrame) -> ClusteringResult:
        """Cluster the questions in a typed postings table."""
        return self._cluster(
            get_answered_questions(postings, self.axis), malformed_lines=0
        )

    def check_input(self, lines: DataFrame) -> DataFrame:
        """Return the export's strict-mode validation errors as (problem, subject, cases) rows."""
        languages = self.axis.languages
        parsed = _parse_and_materialize(lines)
        malformed = (
            parsed.filter(F.col("problem").isNotNull()).groupBy("file_name").count()
        )
        scored = high_scores(parsed, versions_differ=True)
        per_tag = scored.groupBy(F.col("tag").alias("lang")).count()
        tags = per_tag.join(languages.table(lines.sparkSession), "lang", "full").fillna(
            0, "count"
        )
        problem = (
            F.when(F.col("lang").isNull(), "no_tag")
            .when(F.col("lang_index").isNull(), "unlisted_tag")
            .when(F.col("count") < self.points_per_language, "too_few_points")
        )
        errors = malformed.select(F.lit("malformed_line"), "file_name", "count").union(
            tags.filter(problem.isNotNull()).select(
                problem, F.coalesce("lang", F.lit("")), "count"
            )
        )
        return errors.toDF("problem", "subject", "cases")

    def _cluster(
        self, answered_questions: DataFrame, malformed_lines: int
    ) -> ClusteringResult:
        spark = answered_questions.sparkSession
        points, unlisted_count = validate_points(answered_questions, self.strict)
        initial_centers = seeds.init_random_centers(
            points, self.axis, self.clusters, self.seed, self.strict
        )
        locations = materialize(count_by_location(points), "locations")
        result = fit(locations, initial_centers, stop=self.stop)
        summary = reports.describe(locations, result.new, self.axis)
        clusters = (
            centers_to_df(spark, initial_centers, "start_")
            .join(centers_to_df(spark, result.new), "center_index")
            .join(
                summary.select(
                    "center_index", "questions", "lang", "lang_percent", "mean_score"
                ),
                "center_index",
                "left",
            )
            .fillna(0, "questions")
        )
        converged = self.stop.converged(result)
        return ClusteringResult(
            clusters, result.number, converged, malformed_lines, unlisted_count
        )


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    return materialize(
        parse_postings(lines).select("file_name", *FIELDS, "problem"), "postings"
    )
