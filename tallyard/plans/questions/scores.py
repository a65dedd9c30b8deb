"""Question high scores: the maximum answer score per question, floored at 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.plans.questions.postings import (
    answers,
    filter_threaded_postings,
    is_answer,
    is_question,
    question_value,
    questions,
    thread_id,
)
from tallyard.sources.languages import Languages


def high_score() -> Column:
    """Aggregate a thread's postings to its ``high_score``, or null if it has no answers."""
    return F.max(F.when(is_answer(), _floored_score())).alias("high_score")


def high_scores(postings: DataFrame, versions_differ: bool = False) -> DataFrame:
    """Return each answered question with its own fields and its ``high_score``.

    Uses one scan and one shuffle by default. If ``versions_differ`` is set, as for a raw export,
    uses a join to return one row per distinct version of each question.
    """
    fields = ["accepted_answer", "parent_id", "score", "tag"]
    if versions_differ:
        per_thread = answers(postings, "score").groupBy("question_id")
        max_scores = per_thread.agg(F.max(_floored_score()).alias("high_score"))
        return questions(postings, *fields).distinct().join(max_scores, "question_id")
    threads = filter_threaded_postings(postings).groupBy(thread_id())
    aggregated = threads.agg(
        question_value(F.struct(*fields)).alias("question"), high_score()
    )
    answered = aggregated.dropna(subset=["question", "high_score"])
    return answered.select("question_id", "question.*", "high_score")


def scored_questions(postings: DataFrame, languages: Languages) -> DataFrame:
    """Return one row per question id with ``lang_index``, ``asked_at`` and ``high_score``.

    ``lang_index`` is null for tags not in ``languages``, and ``high_score`` is null for unanswered
    questions. This is a single aggregation with no join, and it also supports streaming input.
    """
    threads = filter_threaded_postings(postings).groupBy(thread_id())
    aggregated = threads.agg(
        F.bool_or(is_question()).alias("is_asked"),
        question_value(languages.index_of("tag")).alias("lang_index"),
        question_value(F.col("created_at")).alias("asked_at"),
        high_score(),
    )
    return aggregated.filter("is_asked").drop("is_asked")


def _floored_score() -> Column:
    return F.greatest("score", F.lit(0))
