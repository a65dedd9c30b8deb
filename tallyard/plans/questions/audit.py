"""Check referential integrity between postings, since scoring silently ignores broken links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import salted_join
from tallyard.plans.questions.postings import ANSWER, QUESTION, is_question


def find_broken_links(postings: DataFrame) -> DataFrame:
    """Return a row per posting whose link to its question or accepted answer has a ``problem``."""
    linked_id = F.when(is_question(), F.col("accepted_answer")).otherwise(
        F.col("parent_id")
    )
    needs_check = (F.col("posting_type") == ANSWER) | (
        is_question() & linked_id.isNotNull()
    )
    # An answer without a parent uses its own id as the join key, to avoid skew from null keys.
    sources = postings.filter(needs_check).select(
        "id",
        "posting_type",
        "created_at",
        linked_id.alias("linked_id"),
        F.coalesce(linked_id, "id").alias("target_id"),
    )
    targets = postings.groupBy(F.col("id").alias("target_id")).agg(
        F.max("posting_type").alias("target_type"),
        F.max("parent_id").alias("target_parent"),
        F.max("created_at").alias("target_created_at"),
    )

    is_unmatched = F.col("target_type").isNull()
    parent_matches = F.col("target_parent").eqNullSafe(F.col("id"))
    is_own_answer = (F.col("target_type") == ANSWER) & parent_matches
    question_problem = F.when(is_unmatched, "accepted_unknown").when(
        ~is_own_answer, "accepted_elsewhere"
    )
    answer_problem = (
        F.when(F.col("linked_id").isNull(), "no_parent")
        .when(is_unmatched, "parent_unknown")
        .when(F.col("target_type") != QUESTION, "parent_not_question")
        .when(F.col("target_created_at") > F.col("created_at"), "before_question")
    )
    problem = F.when(is_question(), question_problem).otherwise(answer_problem)
    joined = salted_join(sources, targets, ["target_id"], "left")
    validated = joined.select("id", problem.alias("problem"), "linked_id")
    return validated.filter(F.col("problem").isNotNull()).distinct()
