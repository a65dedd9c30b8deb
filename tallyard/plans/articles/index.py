"""Persisted inverted index from languages to articles.

The index has one row per entry and is partitioned by language. A popular language is written to
many files in parallel, and reading a single language prunes all other partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans.articles.ranking import rank_counts
from tallyard.sources.languages import Languages

_SCHEMA = "lang string, article_id bigint, title string, text string, lang_hex string"


def write_index(entries: DataFrame, path: str) -> None:
    """Write rows of ``lang``, ``title``, ``text`` and optionally ``article_id`` to a new path."""
    with_partition_key = entries.withColumn(
        "lang_hex", _encode_partition_value(F.col("lang"))
    )
    with_partition_key.write.partitionBy("lang_hex").parquet(path)


def read_index(spark: SparkSession, path: str, lang: str | None = None) -> DataFrame:
    """Read the index entries, optionally filtered to ``lang``."""
    entries = spark.read.schema(_SCHEMA).parquet(path)
    if lang is not None:
        entries = entries.filter(
            F.col("lang_hex") == _encode_partition_value(F.lit(lang))
        )
    return entries.drop("lang_hex")


def count_articles_per_language(index: DataFrame, count_col: str) -> DataFrame:
    """Count the articles per indexed language as column ``count_col``."""
    return index.groupBy("lang").agg(F.count("*").alias(count_col))


def with_article_counts(index: DataFrame) -> DataFrame:
    """Add ``lang_articles`` to each entry, broadcasting the counts (only one row per language)."""
    return index.join(
        F.broadcast(count_articles_per_language(index, "lang_articles")), "lang"
    )


def rank_from_index(index: DataFrame, languages: Languages) -> DataFrame:
    """Rank the indexed languages by article count without reading the title or text columns."""
    return rank_counts(count_articles_per_language(index, "articles"), languages)


def _encode_partition_value(lang: Column) -> Column:
    """Hex-encode the name so "C#" is path-safe and names differing only in case do not collide."""
    return F.hex(lang)
