"""Load jobs that run on the archived lines in a directory of input tables.

Jobs write their tables to ``output_dir``, which defaults to a scratch directory. A ``strict`` load
fails on any malformed line and commits nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.loads import loading
from tallyard.sinks.store import Store
from tallyard.sources.article_dump import PREFIX_LENGTH, SUFFIX_LENGTH
from tallyard.sources.survey_files import (
    survey_from_archive,
    infer_column_types,
    with_inferred_types,
)
from tallyard.sources.tables import read_table
from tallyard.workspace import new_scratch_folder


def article_dump_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    head: int = PREFIX_LENGTH,
    tail: int = SUFFIX_LENGTH,
) -> DataFrame:
    """Load the article dump and return each line's title and text, or its ``problem``.

    A line is malformed if it has no delimiter between title and text, or fewer than ``head``
    characters before the delimiter or ``tail`` after it. Malformed lines are quarantined unchanged.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "article-load"))
    loading.load_articles(
        store, read_table(spark, data_dir, "article_lines"), strict, head, tail
    )
    return loading.get_line_outcomes(store, loading.ARTICLES)


def posting_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the posting export and return each line's typed fields, or its ``problem``.

    Lines with too few fields or an invalid integer are quarantined unchanged. Duplicate lines and
    ids are all loaded.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "posting-load"))
    loading.load_postings(store, read_table(spark, data_dir, "posting_lines"), strict)
    return loading.get_line_outcomes(store, loading.POSTINGS)


def survey_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the time-use files into a wide table and summarize the latest version of each case.

    Each row has the case's source line id, codes, total minutes and number of empty fields.
    Malformed lines are quarantined and never overwrite a stored case.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "diary-load"))
    loading.load_survey(
        store, survey_from_archive(read_table(spark, data_dir, "survey_lines")), strict
    )
    return loading.get_case_overview(store)


def survey_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time-use files to infer their schema before loading a new edition.

    For each column, return the narrowest of int, bigint, double and string that fits all its
    values, and the number of lines in which it is empty or missing.
    """
    return infer_column_types(
        survey_from_archive(read_table(spark, data_dir, "survey_lines"))
    )


def survey_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all time-use data lines with the inferred schema, for exploring a new edition.

    Column types match ``survey_schema_inference``. Empty and missing fields are null.
    """
    return with_inferred_types(
        survey_from_archive(read_table(spark, data_dir, "survey_lines"))
    )
