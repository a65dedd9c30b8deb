"""Jobs that train and apply the models on a directory of input tables.

Jobs write their tables to ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.models import acceptance, day_types, employment, subjects, topics
from tallyard.sources.languages import read_languages
from tallyard.sources.tables import read_table
from tallyard.workspace import new_scratch_folder


def diary_day_type_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the diaries into eight day types and write a profile of each type.

    Day type 0 is the most common. ``squared_distance`` is measured between the diary's minutes per
    category and its cluster centroid.
    """
    clustering = day_types.cluster_day_types(read_table(spark, data_dir, "diaries"))
    clustering.profiles.write.parquet(
        output_dir or new_scratch_folder(spark, "day-types")
    )
    return clustering.diaries


def working_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute employment status from time use with logistic regression.

    Each case gets the ``probability`` of being employed. The 20% marked ``held_out`` are excluded
    from training and can be used to evaluate the model.
    """
    return employment.predict_working_status(read_table(spark, data_dir, "diaries"))


def work_hours_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict work hours at a finer grain than group means by also using the day of the week.

    Each employable case with complete work data gets ``predicted_hours`` alongside its actual
    hours. The 20% marked ``held_out`` are excluded from training.
    """
    return employment.predict_work_hours(read_table(spark, data_dir, "diaries"))


def answer_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each answer's acceptance probability from how it compares within its thread.

    Each distinct answer to a known question gets a ``probability``. The 20% of threads marked
    ``held_out`` are excluded from training.
    """
    return acceptance.predict_acceptance(read_table(spark, data_dir, "postings"))


def article_subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which language each article is about from its tokens, with language names removed.

    ``named_lang`` is set for articles that mention exactly one language. These form the training
    set, except for the 20% marked ``held_out``. Every distinct article gets a prediction.
    """
    articles = read_table(spark, data_dir, "articles")
    return subjects.predict_subjects(articles, read_languages(spark, data_dir))


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the articles that mention a language.

    Returns one row per language and topic, with the topic's ``top_tokens`` and its mean ``share``
    of the language's ``articles``. Each language's shares sum to 1.
    """
    articles = read_table(spark, data_dir, "articles")
    return topics.fit_language_topics(articles, read_languages(spark, data_dir))
