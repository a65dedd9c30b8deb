"""Shared views and column expressions for the postings table.

Answers can be heavily skewed toward a single question. Wherever possible, they are aggregated
before being combined with their question, to benefit from map-side partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.sources.languages import Languages

# The posting_type values included in threads.
QUESTION = 1
ANSWER = 2


def is_question() -> Column:
    """Return a predicate matching questions."""
    return F.col("posting_type") == QUESTION


def is_answer() -> Column:
    """Return a predicate matching answers with a non-null ``parent_id``."""
    return (F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()


def thread_id() -> Column:
    """Return the ``question_id`` of the posting's thread, or null. The question may not exist."""
    question_id = F.when(is_question(), F.col("id")).when(
        is_answer(), F.col("parent_id")
    )
    return question_id.alias("question_id")


def question_value(value: Column) -> Column:
    """Aggregate a thread to its question's ``value``, assumed to be equal across duplicates."""
    return F.max(F.when(is_question(), value))


def answer_value(col_name: str) -> Column:
    """Return the column's value for answers and null for other postings."""
    return F.when(is_answer(), F.col(col_name))


def filter_threaded_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that have a ``thread_id``."""
    return postings.filter(is_question() | is_answer())


def questions(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``question_id`` and the given ``columns`` from the question rows."""
    return postings.filter(is_question()).select(
        F.col("id").alias("question_id"), *columns
    )


def answers(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``question_id``, ``answer_id`` and the given ``columns`` from the answer rows."""
    id_cols = F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id")
    return postings.filter(is_answer()).select(*id_cols, *columns)


def get_thread_members(
    postings: DataFrame, languages: Languages | None = None
) -> DataFrame:
    """Return deduplicated questions and answers, using one scan and one evenly distributed shuffle.

    A question is merged into its accepted answer's row if that answer is in the same thread, and
    otherwise gets its own row. ``asked_at`` and ``lang_index`` are set only on rows containing a
    question, and ``score`` and ``answered_at`` only on rows containing an answer.
    """
    agg_exprs = [
        question_value(F.col("created_at")).alias("asked_at"),
        F.max(answer_value("score")).alias("score"),
        F.max(answer_value("created_at")).alias("answered_at"),
        (F.bool_or(is_question()) & F.bool_or(is_answer())).alias("is_accepted"),
    ]
    if languages is not None:
        agg_exprs.append(question_value(languages.index_of("tag")).alias("lang_index"))
    answer_id = F.when(is_question(), F.col("accepted_answer")).otherwise(F.col("id"))
    return (
        filter_threaded_postings(postings)
        .groupBy(thread_id(), answer_id.alias("answer_id"))
        .agg(*agg_exprs)
    )
