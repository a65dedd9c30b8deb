"""Predict which answer is accepted, using features that compare it with the rest of its thread."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import salted_join
from tallyard.plans.models.training import (
    held_out,
    filter_training_rows,
    with_probability,
)
from tallyard.plans.questions.postings import answers, questions
from tallyard.workspace import materialize

# Counts are log-scaled and quantized to this many steps per doubling.
_STEPS_PER_DOUBLING = 4


def predict_acceptance(postings: DataFrame) -> DataFrame:
    """Predict the acceptance probability of every answer that has a matching question.

    The holdout split is by thread. The features have low cardinality, so identical examples are
    aggregated into weighted rows and the regression iterates over that small table, not all answers.
    """
    features = materialize(_build_answer_features(postings), "answer-traits")
    group_cols = [
        name for name in features.columns if name not in ("answer_id", "question_id")
    ]
    weighted = (
        filter_training_rows(features, "is_accepted").groupBy(*group_cols).count()
    )
    examples = materialize(
        weighted.sortWithinPartitions(*group_cols), "answer-examples"
    )
    scored = with_probability(
        features.withColumn("inputs", _acceptance_features()),
        examples.withColumn("inputs", _acceptance_features()),
        "is_accepted",
        penalty=0.001,
    )
    return scored.select(
        "answer_id", "question_id", "is_accepted", "held_out", "probability"
    )


def _build_answer_features(postings: DataFrame) -> DataFrame:
    unique_answers = answers(postings, "score", "created_at").distinct()
    thread_stats = unique_answers.groupBy("question_id").agg(
        F.count("*").alias("answers"),
        F.max("score").alias("best_score"),
        F.min("created_at").alias("first_at"),
    )
    unique_questions = questions(postings, "accepted_answer").dropDuplicates(
        ["question_id"]
    )
    threads = thread_stats.join(unique_questions, "question_id")
    score = F.col("score").cast("bigint")
    return salted_join(
        unique_answers, threads, ["question_id"], profile=answers(postings)
    ).select(
        "answer_id",
        "question_id",
        F.col("accepted_answer").eqNullSafe(F.col("answer_id")).alias("is_accepted"),
        held_out("question_id"),
        _quantized_log2(F.col("answers") - 1).alias("rivals"),
        _quantized_log2(score).alias("votes"),
        _quantized_log2(F.col("best_score") - score).alias("deficit"),
        (F.col("created_at") == F.col("first_at")).alias("is_first"),
    )


def _quantized_log2(value: Column) -> Column:
    steps = F.rint(F.log2(F.abs(value) + 1) * _STEPS_PER_DOUBLING)
    return F.signum(value) * steps / _STEPS_PER_DOUBLING


def _acceptance_features() -> Column:
    other_answers = F.col("rivals")
    is_best = (F.col("deficit") == 0).cast("double")
    is_only_answer = (other_answers == 0).cast("double")
    is_first = F.col("is_first").cast("double")
    return F.array(
        other_answers,
        is_only_answer,
        "votes",
        "deficit",
        is_best,
        is_best * other_answers,
        is_first,
    )
