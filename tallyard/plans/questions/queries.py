"""Entry points for the Q&A jobs, which read from a directory of input tables.

``output_dir`` is where a job writes its tables. It defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import epoch_micros
from tallyard.operators.positions import compute_range_bounds, get_range_index
from tallyard.plans.questions import audit, by_language, changes, scores, threads
from tallyard.sinks.store import Store
from tallyard.sources.languages import Languages, read_languages
from tallyard.sources.tables import read_table
from tallyard.workspace import new_scratch_folder


def question_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join answers to their questions, returning one row per pair.

    This is an inner join: duplicates fan out, and unanswered questions and orphaned answers are
    dropped.
    """
    return threads.join_questions_and_answers(read_table(spark, data_dir, "postings"))


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the postings into threads, split into blocks to bound the row size.

    Each row holds up to 1,000 ``answers`` to one question, ordered by id. ``thread_size`` is the
    answer count across all of its blocks. Duplicates fan out as in ``question_answer_pairs``.
    """
    return threads.nest_threads(read_table(spark, data_dir, "postings"))


def thread_answers(
    spark: SparkSession, data_dir: str, threads_dir: str | None = None
) -> DataFrame:
    """Flatten nested threads to one row per question-answer pair, for tools that need flat data.

    Nesting is lossless, so the pairs match ``question_answer_pairs``. Set ``threads_dir`` to reuse
    saved ``question_threads`` output instead of recomputing it.
    """
    return threads.flatten_threads(_read_or_build_threads(spark, data_dir, threads_dir))


def thread_high_scores(
    spark: SparkSession, data_dir: str, threads_dir: str | None = None
) -> DataFrame:
    """Compute high scores from nested threads, for teams that store postings in that format.

    The scores match ``question_high_scores``. See ``thread_answers`` for ``threads_dir``.
    """
    return threads.score_threads(_read_or_build_threads(spark, data_dir, threads_dir))


def question_high_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high score of each answered question.

    Each question appears once with its own fields, regardless of tag. ``high_score`` is 0 if all
    of its answers have negative scores.
    """
    return scores.high_scores(read_table(spark, data_dir, "postings"))


def top_answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answers per question, with their score gap to the best answer.

    Ties are broken by lowest id. ``answers`` is the thread's total number of distinct answers.
    """
    return threads.get_top_answers(read_table(spark, data_dir, "postings"))


def accepted_versus_best_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threads where another answer scores higher than the accepted one.

    The accepted answer must belong to the question's own thread. Each row gives the best answer
    and the number of distinct answers that outscore the accepted one.
    """
    return threads.find_outscored_accepted_answers(
        read_table(spark, data_dir, "postings")
    )


def posting_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and return the postings with invalid references.

    An answer is flagged if its parent is null, unknown, not a question, or created after it.
    A question is flagged if its accepted answer is unknown or is not one of its own answers.
    """
    return audit.find_broken_links(read_table(spark, data_dir, "postings"))


def language_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly questions are answered in each language.

    Every language gets a row, and duplicates are counted once. The wait is the time from a
    question to its first answer, floored at 0.
    """
    return by_language.compute_answer_stats(
        *_read_postings_and_languages(spark, data_dir)
    )


def high_score_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each question within its language so that high scores are comparable.

    Tied scores share a ``place``. ``share_below`` is the fraction of the language's answered
    questions with a lower score.
    """
    return by_language.rank_high_scores(*_read_postings_and_languages(spark, data_dir))


def language_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly time series of question counts and scores for each language.

    Every language has a row for every UTC month from the first question to the last. A question's
    high score is attributed to the month in which it was asked.
    """
    return by_language.compute_monthly_trend(
        *_read_postings_and_languages(spark, data_dir)
    )


def approx_answer_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer score percentiles for each language, from the 25th to the 99th.

    Answers inherit their question's language. There is one row per language and percentile, and
    ``score`` is never interpolated. The result is exact, although an approximation would suffice.
    """
    return by_language.compute_answer_score_percentiles(
        *_read_postings_and_languages(spark, data_dir)
    )


def language_popularity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's popularity in articles and in questions.

    Every language gets its distinct article and question counts, a rank by each, and the mean high
    score of its answered questions.
    """
    articles = read_table(spark, data_dir, "articles")
    return by_language.compare_popularity(
        articles, *_read_postings_and_languages(spark, data_dir)
    )


def posting_changes_merge(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a postings snapshot in batches and return the merged table.

    A posting's latest change either overwrites all of its fields or deletes it.
    ``last_change_id`` is null for postings that never changed.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "postings"))
    changes.load_postings_snapshot(store, read_table(spark, data_dir, "postings"))
    feed = read_table(spark, data_dir, "posting_changes")
    received_micros = epoch_micros(F.col("received_at"))
    batch_col = get_range_index(
        received_micros, compute_range_bounds(feed, received_micros, batches)
    )
    for batch_index in range(batches):
        changes.apply_changes(
            store, feed.filter(batch_col == batch_index), f"feed-{batch_index}"
        )
    return changes.read_current_postings(store)


def high_score_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore only the threads affected by the change feed and return old and new high scores.

    A question is included if it has a high score before or after the changes. The old or new score
    is null if the question does not exist or has no answers at that point.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "high-scores"))
    changes.load_postings_snapshot(
        store, read_table(spark, data_dir, "postings"), with_high_scores=True
    )
    old_scores = store.read(changes.HIGH_SCORES)
    changes.apply_changes(store, read_table(spark, data_dir, "posting_changes"), "feed")
    return changes.compare_scores(old_scores, store.read(changes.HIGH_SCORES))


def _read_or_build_threads(
    spark: SparkSession, data_dir: str, threads_dir: str | None
) -> DataFrame:
    return (
        spark.read.parquet(threads_dir)
        if threads_dir
        else question_threads(spark, data_dir)
    )


def _read_postings_and_languages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Languages]:
    return read_table(spark, data_dir, "postings"), read_languages(spark, data_dir)
