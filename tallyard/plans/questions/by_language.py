"""Question and answer statistics by language. Duplicate postings are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.times import MICROS_PER_SECOND, micros_between
from tallyard.operators.joins import lookup_join
from tallyard.operators.positions import with_positions
from tallyard.operators.quantiles import exact_median, histogram_percentiles
from tallyard.plans.articles.ranking import distinct_mention_counts, language_rank
from tallyard.plans.questions.postings import get_thread_members
from tallyard.plans.questions.scores import scored_questions
from tallyard.sources.languages import Languages
from tallyard.workspace import materialize

SCORE_PERCENTILES = (25, 50, 75, 90, 99)


def compute_answer_stats(postings: DataFrame, languages: Languages) -> DataFrame:
    """Compute question, unanswered, answer and accepted counts and median wait per language."""
    wait_micros = micros_between(F.max("asked_at"), F.min("answered_at"))
    per_question = (
        get_thread_members(postings, languages)
        .groupBy("question_id")
        .agg(
            F.max("lang_index").alias("lang_index"),
            F.count("score").alias("answers"),
            F.bool_or("is_accepted").alias("is_accepted"),
            F.when(wait_micros < 0, 0).otherwise(wait_micros).alias("wait"),
        )
    )
    with_language = per_question.filter(F.col("lang_index").isNotNull()).drop(
        "question_id"
    )
    materialized = materialize(with_language, "question-waits")
    totals = materialized.groupBy("lang_index").agg(
        F.count("*").alias("questions"),
        F.count_if(F.col("answers") == 0).alias("unanswered"),
        F.sum("answers").alias("answers"),
        F.count_if("is_accepted").alias("accepted"),
    )
    medians = exact_median(materialized, ["lang_index"], "wait")
    count_cols = ["questions", "unanswered", "answers", "accepted"]
    stats = totals.join(F.broadcast(medians), "lang_index", "left")
    return languages.complete(stats, count_cols).select(
        "lang",
        *count_cols,
        (F.col("median") / MICROS_PER_SECOND).alias("median_wait_seconds"),
    )


def rank_high_scores(postings: DataFrame, languages: Languages) -> DataFrame:
    """Rank each answered question by high score within its language.

    Ranks are computed on a score histogram and joined back to avoid sorting a language's questions.
    """
    join_keys = ["lang_index", "high_score"]
    scored = (
        scored_questions(postings, languages).select("question_id", *join_keys).dropna()
    )
    materialized = materialize(scored, "scored-questions")
    histogram = materialized.groupBy(*join_keys).count()
    num_below = F.col("position")
    group_size = F.col("group_size")
    score_ranks = with_positions(
        histogram, ["lang_index"], "high_score", F.col("count")
    ).select(
        *join_keys,
        languages.name_of("lang_index").alias("lang"),
        (group_size - num_below - F.col("count") + 1).alias("place"),
        (num_below / group_size).alias("share_below"),
    )
    ranked = lookup_join(
        materialized, materialize(score_ranks, "score-standings"), join_keys
    )
    return ranked.select("question_id", "lang", "high_score", "place", "share_below")


def compute_monthly_trend(postings: DataFrame, languages: Languages) -> DataFrame:
    """Compute monthly question count, share, rolling 12-month sum and mean high score by language.

    Missing months are filled in with a question count of zero.
    """
    month = F.trunc(F.col("asked_at").cast("date"), "month").alias("month_start")
    stats = materialize(
        _compute_question_stats(postings, languages, month), "monthly-figures"
    )
    months = F.sequence(
        F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")
    )
    date_spine = (
        stats.agg(months.alias("months"))
        .select(F.explode("months").alias("month_start"))
        .withColumn("lang_index", F.explode(F.lit(languages.indexes)))
    )
    filled = date_spine.join(stats, ["lang_index", "month_start"], "left").fillna(
        0, "questions"
    )
    month_window = Window.partitionBy("month_start")
    rolling_window = (
        Window.partitionBy("lang_index").orderBy("month_start").rowsBetween(-11, 0)
    )
    return filled.select(
        languages.name_of("lang_index").alias("lang"),
        "month_start",
        "questions",
        F.try_divide("questions", F.sum("questions").over(month_window)).alias(
            "question_share"
        ),
        F.sum("questions").over(rolling_window).alias("questions_12m"),
        "mean_high_score",
    )


def compute_answer_score_percentiles(
    postings: DataFrame,
    languages: Languages,
    percentiles: Sequence[int] = SCORE_PERCENTILES,
) -> DataFrame:
    """Compute score percentiles over all answers to each language's questions.

    Scores are low-cardinality vote counts, so an exact histogram is as small as a quantile sketch.
    """
    per_thread = (
        get_thread_members(postings, languages)
        .groupBy("question_id", "score")
        .agg(F.count("*").alias("answers"), F.max("lang_index").alias("lang_index"))
        .withColumn(
            "lang_index", F.max("lang_index").over(Window.partitionBy("question_id"))
        )
    )
    histogram = (
        per_thread.dropna()
        .groupBy("lang_index", "score")
        .agg(F.sum("answers").alias("answers"))
    )
    return histogram_percentiles(
        histogram, ["lang_index"], "score", "answers", percentiles
    ).select(
        languages.name_of("lang_index").alias("lang"),
        "percentile",
        "score",
        F.col("group_size").alias("answers"),
    )


def compare_popularity(
    articles: DataFrame, postings: DataFrame, languages: Languages
) -> DataFrame:
    """Compare each language's article count and rank with its question count and rank."""
    article_counts = distinct_mention_counts(articles, languages)
    stats = _compute_question_stats(postings, languages)
    joined = languages.complete(stats, ["questions"]).join(
        F.broadcast(article_counts), "lang", "left"
    )
    return joined.fillna(0, "articles").select(
        "lang",
        "articles",
        "questions",
        "mean_high_score",
        language_rank("articles").alias("article_place"),
        language_rank("questions").alias("question_place"),
    )


def _compute_question_stats(
    postings: DataFrame, languages: Languages, *extra_keys
) -> DataFrame:
    with_language = scored_questions(postings, languages).filter(
        F.col("lang_index").isNotNull()
    )
    return with_language.groupBy("lang_index", *extra_keys).agg(
        F.count("*").alias("questions"), F.avg("high_score").alias("mean_high_score")
    )
