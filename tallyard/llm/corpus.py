"""Corpus table schemas and shared helpers for document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.session import settings
from tallyard.sources.tables import table_path
from tallyard.workers import TEXT_SLICE_BYTES
from tallyard.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null ID."""
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def materialize_text_scan(df: DataFrame, label: str) -> DataFrame:
    """Materialize a step that passes full texts to Python, using small Arrow batches.

    Both the executor and its Python worker hold a batch off-heap, where Spark cannot spill it.
    """
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_SLICE_BYTES)}
    with settings(df.sparkSession, arrow_conf):
        return materialize(df, label)


def case_folded_words(text: Column) -> Column:
    """Split ``text`` into alphanumeric words, uppercased so German sharp s also matches ``ss``."""
    return F.array_remove(F.split(F.upper(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def filter_to_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the materialized table ``ids``."""
    return _filter_by_id(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or is in the materialized table ``ids``."""
    return _filter_by_id(documents, ids, "left_anti")


def _filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    # Nest the document columns in a struct to avoid name collisions in the join.
    nested = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(nested, ids.select("doc_id"), ["doc_id"], how).select("row.*")
