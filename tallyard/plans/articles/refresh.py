"""Incremental updates to the stored articles and their language index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.ranking import top_per_group
from tallyard.plans.articles.ranking import language_mentions
from tallyard.sinks.store import DELETED, Store, Table
from tallyard.sources.languages import Languages

ARTICLES = Table("articles", key=("article_id",), version=("edited_at", "edit_id"))
INDEX = Table("language_index", key=("article_id", "lang"))


def initialize_store(store: Store, articles: DataFrame, languages: Languages) -> None:
    """Reset the store to an article snapshot and index it. Any edit supersedes the snapshot."""
    snapshot = articles.select(
        "article_id",
        "title",
        "text",
        F.lit(False).alias(DELETED),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
    )
    with store.transaction():
        store.start_over()
        upserted = store.upsert(ARTICLES, snapshot)
        store.upsert(INDEX, _build_index_entries(upserted, languages))
        store.compact(ARTICLES)
        store.compact(INDEX)


def apply_edits(
    store: Store, edits: DataFrame, languages: Languages, batch_id: str
) -> None:
    """Merge edits and deletions into the article and index tables in a single transaction.

    Only the incoming text is scanned; existing articles are read for their ids and versions only.
    Edits older than the stored version and batches that were already applied have no effect.
    """
    if store.has_applied(batch_id):
        return
    versions = edits.select("article_id", "title", "text", DELETED, *ARTICLES.version)
    with store.transaction(batch_id):
        upserted = store.upsert(ARTICLES, ARTICLES.resolve(versions))
        store.upsert(INDEX, _compute_index_changes(store, upserted, languages))


def compare_indexes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each entry in either index with its latest title and added/kept/removed status."""
    old = before.select(*INDEX.key, F.struct("title").alias("old"))
    new = after.select(*INDEX.key, F.struct("title").alias("new"))
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("kept")
    )
    title = F.coalesce("new", "old")["title"]
    return old.join(new, list(INDEX.key), "full").select(
        "lang", "article_id", title.alias("title"), status.alias("status")
    )


def _compute_index_changes(
    store: Store, edits: DataFrame, languages: Languages
) -> DataFrame:
    """Return entries for the stored ``edits`` that are current, and tombstones for stale ones."""
    edited_ids = edits.select("article_id")
    current = store.read(ARTICLES, edited_ids).select("article_id", "edit_id")
    upserts = _build_index_entries(edits, languages).join(
        current, current.columns, "left_semi"
    )
    stale_entries = store.read(INDEX, edited_ids).join(
        current, current.columns, "left_anti"
    )
    changes = upserts.unionByName(stale_entries.withColumn(DELETED, F.lit(True)))
    return top_per_group(changes, INDEX.key, [DELETED], 1).drop("place")


def _build_index_entries(versions: DataFrame, languages: Languages) -> DataFrame:
    """Build language index entries, each tagged with its source ``edit_id``."""
    return language_mentions(
        versions, languages, "article_id", "title", "edit_id", DELETED
    )
