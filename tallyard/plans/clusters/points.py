"""Question feature vectors: ``x`` is the language index times the spread, ``y`` the high score.

Many questions share the same point, so clustering runs on *locations*: distinct points weighted by
their ``questions`` count. The results are identical to clustering all points. The number of
locations grows very slowly: a million distinct scores in a language would need 500 billion votes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.errors import report_skipped_input
from tallyard.plans.questions.scores import scored_questions
from tallyard.sources.languages import Languages
from tallyard.workspace import materialize

SPREAD = 50_000
_MAX_COORDINATE = 2**31 - 1


class LanguageAxis:
    """Maps languages to x coordinates, spaced ``spread`` apart in list order."""

    def __init__(self, languages: Languages, spread: int = SPREAD):
        if spread < 1:
            raise ValueError(
                f"the spread must be at least 1 to tell languages apart, not {spread}"
            )
        if spread * max(map(abs, languages.indexes), default=0) > _MAX_COORDINATE:
            raise ValueError(
                f"a spread of {spread} puts the last language beyond 32 bits"
            )
        self.languages = languages
        self.spread = spread

    def x_of(self, lang_index: Column) -> Column:
        """Return the x coordinate for a language index."""
        return (lang_index * self.spread).cast("int")

    def language_at(self, x: Column) -> Column:
        """Return the name of the language at ``x``."""
        return self.languages.name_of((x / self.spread).cast("int"))


def get_answered_questions(
    postings: DataFrame, axis: LanguageAxis, *extra_cols: Column
) -> DataFrame:
    """Return ``question_id``, ``x`` and ``y`` per answered question; x is null for unlisted tags.

    ``extra_cols`` may reference any column of ``scored_questions``.
    """
    scored = scored_questions(postings, axis.languages).filter(
        F.col("high_score").isNotNull()
    )
    x = axis.x_of(F.col("lang_index"))
    return scored.select(
        "question_id", x.alias("x"), F.col("high_score").alias("y"), *extra_cols
    )


def build_question_points(
    postings: DataFrame, axis: LanguageAxis, *extra_cols: Column
) -> DataFrame:
    """Build a point for each answered question tagged with a listed language."""
    return get_answered_questions(postings, axis, *extra_cols).filter(
        F.col("x").isNotNull()
    )


def validate_points(
    answered_questions: DataFrame, strict: bool = False
) -> tuple[DataFrame, int]:
    """Materialize answered questions and return the valid points and the invalid row count.

    Null or unlisted tags raise an error in ``strict`` mode, and are otherwise reported and dropped.
    """
    points = materialize(answered_questions, "points")
    unlisted_count = points.filter(F.col("x").isNull()).count()
    report_skipped_input(
        unlisted_count, "answered questions with a null or unlisted tag", strict
    )
    return points.filter(F.col("x").isNotNull()), unlisted_count


def count_by_location(points: DataFrame) -> DataFrame:
    """Count the ``questions`` at each distinct (x, y) location."""
    return points.groupBy("x", "y").agg(F.count("*").alias("questions"))
