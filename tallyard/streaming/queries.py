"""Backfill streaming jobs from a directory of input tables and return their final results.

``output_dir`` holds a job's checkpoint and output tables, and defaults to a scratch directory. A
stopped job resumes when rerun with the same directory. ``batches`` is the number of micro-batches
to split the input into, and is derived from the table size by default.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import epoch_micros, month_number
from tallyard.plans.clusters.centers import read_centers
from tallyard.plans.clusters.points import LanguageAxis
from tallyard.sources.languages import read_languages
from tallyard.streaming import articles, clusters, diaries, questions
from tallyard.streaming.replay import StreamReplay


def stream_language_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Incrementally rank languages from a stream of article dump lines.

    Only mentioned languages are returned. Their counts match ``language_ranking_job``.
    """
    job = partial(articles.start_ranking, languages=read_languages(spark, data_dir))
    replay = StreamReplay(spark, data_dir, "article_lines", output_dir, batches)
    return replay.in_any_order(job, F.col("line_id")).read(articles.RANKING)


def stream_edit_language_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain language mention counts from the edit stream. Edits can also decrease a count.

    Returns one row per language. ``current_articles`` counts articles that mention it in their
    latest edit, and ``former_articles`` those that mention it only in an earlier edit.
    """
    job = partial(articles.start_edit_counts, languages=read_languages(spark, data_dir))
    replay = StreamReplay(spark, data_dir, "article_edits", output_dir, batches)
    return replay.in_any_order(job, _arrival_micros()).read(articles.EDIT_COUNTS)


def stream_posting_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Upsert postings by id from a stream of export lines, quarantining malformed lines.

    Each posting takes its fields from its latest valid line. ``deliveries`` counts its valid lines.
    """
    replay = StreamReplay(spark, data_dir, "posting_lines", output_dir, batches)
    return replay.in_any_order(questions.start_ingest, F.col("line_id")).read(
        questions.POSTINGS
    )


def stream_question_high_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain each question's high score, allowing answers to arrive before their question.

    Returns one row per answered question, with its tag and distinct answer count.
    """
    unused_columns = ["accepted_answer", "created_at", "received_at"]
    replay = StreamReplay(
        spark, data_dir, "postings", output_dir, batches, unused_columns
    )
    return replay.in_any_order(questions.start_high_scores, _arrival_micros()).read(
        questions.HIGH_SCORES
    )


def stream_daily_question_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain daily question counts, handling duplicates and late-arriving data.

    Returns one row per language and UTC creation date. Questions that arrive over 24 hours late
    are counted in ``late_questions`` and also written to a separate table. All questions count
    unless ``forget_after`` sets a watermark, which bounds the state but drops rows older than it.
    """
    languages = read_languages(spark, data_dir)
    job = partial(
        questions.start_daily_counts, languages=languages, forget_after=forget_after
    )
    unused_columns = ["accepted_answer", "parent_id", "score"]
    replay = StreamReplay(
        spark, data_dir, "postings", output_dir, batches, unused_columns
    )
    return replay.in_order(job, _arrival_micros()).read(questions.DAILY_COUNTS)


def stream_unanswered_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Alert on questions that are not answered within 24 hours.

    Returns the alerts still active at the end of the stream. Answers are evaluated by event time,
    not arrival time. A question whose deadline has not passed has no alert.
    """
    unused_columns = ["accepted_answer", "score", "received_at"]
    replay = StreamReplay(
        spark, data_dir, "postings", output_dir, batches, unused_columns
    )
    return replay.in_order(questions.start_alerts, _arrival_micros()).read(
        questions.ALERTS
    )


def stream_cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    centers: str = "start_1",
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain cluster sizes for fixed centers, reassigning questions as their scores increase.

    Returns the question count and truncated mean high score for each center.
    """
    job = partial(
        clusters.start_sizes, **_read_cluster_parameters(spark, data_dir, centers)
    )
    unused_columns = ["accepted_answer", "received_at"]
    replay = StreamReplay(
        spark, data_dir, "postings", output_dir, batches, unused_columns
    )
    return replay.in_any_order(job, _arrival_micros()).read(clusters.CLUSTER_SIZES)


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    start: str = "start_1",
    output_dir: str | None = None,
    batches: int | None = None,
    table: str = "postings",
) -> DataFrame:
    """Run streaming k-means with time decay so that the centers track drift in the data.

    Centers are updated once per calendar month of arrival time, regardless of batch boundaries.
    Each row has a center's final position, its contributing ``questions`` and their ``weight``,
    which decays with a six-month half-life. ``table`` can name another site's postings table.
    """
    job = partial(
        clusters.start_moving_centers,
        **_read_cluster_parameters(spark, data_dir, start)
    )
    replay = StreamReplay(
        spark, data_dir, table, output_dir, batches, unused=["accepted_answer"]
    )
    return replay.in_order(job, month_number(F.col("received_at"))).read(
        clusters.MOVING_CENTERS
    )


def stream_time_use_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain time-use averages from a deduplicated stream of diaries.

    Returns the distinct case count and unrounded mean hours for each population group.
    """
    replay = StreamReplay(spark, data_dir, "diaries", output_dir, batches)
    return replay.in_any_order(diaries.start_averages, F.col("case_id")).read(
        diaries.AVERAGES
    )


def _arrival_micros() -> Column:
    return epoch_micros(F.col("received_at"))


def _read_cluster_parameters(
    spark: SparkSession, data_dir: str, center_set: str
) -> dict:
    return {
        "axis": LanguageAxis(read_languages(spark, data_dir)),
        "centers": read_centers(spark, data_dir, center_set),
    }
