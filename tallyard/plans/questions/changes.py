"""Incremental updates to the stored postings and their high scores from a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.ranking import top_per_group
from tallyard.plans.questions.postings import (
    filter_threaded_postings,
    is_question,
    thread_id,
)
from tallyard.plans.questions.scores import high_score
from tallyard.sinks.store import DELETED, Store, Table

POSTINGS = Table("postings", key=("id",), version=("changed_at", "last_change_id"))
HIGH_SCORES = Table("high_scores", key=("question_id",))
# The posting columns needed for scoring, keyed by thread so threads can be read individually.
THREADS = Table("threads", key=("question_id", "id"))

_FIELDS = ("posting_type", "accepted_answer", "parent_id", "score", "tag")


def load_postings_snapshot(
    store: Store, postings: DataFrame, with_high_scores: bool = False
) -> None:
    """Reset the store to a snapshot and optionally compute its high scores.

    Snapshot rows have a null version, so any change supersedes them.
    """
    snapshot = postings.select(
        "id",
        *_FIELDS,
        F.lit(False).alias(DELETED),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
    )
    with store.transaction():
        store.start_over()
        stored = store.upsert(POSTINGS, snapshot)
        store.compact(POSTINGS)
        if with_high_scores:
            members = store.upsert(
                THREADS, _build_thread_memberships(stored, is_deleted=False)
            )
            store.upsert(
                HIGH_SCORES, _scores(members).withColumn(DELETED, F.lit(False))
            )
            store.compact(THREADS)
            store.compact(HIGH_SCORES)


def apply_changes(store: Store, changes: DataFrame, batch_id: str) -> None:
    """Upsert a batch of changes into the postings and refresh the high scores, if stored.

    The latest change per posting wins, regardless of batch order. All tables are updated in one
    commit, and replaying a batch is a no-op.
    """
    if store.has_applied(batch_id):
        return
    versions = changes.select(
        F.col("posting_id").alias("id"),
        *_FIELDS,
        DELETED,
        "changed_at",
        F.col("change_id").alias("last_change_id"),
    )
    with store.transaction(batch_id):
        upserted = store.upsert(POSTINGS, POSTINGS.resolve(versions))
        if store.has(HIGH_SCORES):
            store.upsert(HIGH_SCORES, _rescored(store, upserted.select("id")))


def read_current_postings(store: Store) -> DataFrame:
    """Read the stored postings, each with the id of the last change applied to it."""
    return store.read(POSTINGS).select("id", *_FIELDS, "last_change_id")


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new high score for every question in either table."""
    old = before.withColumnRenamed("high_score", "old_high_score")
    return old.join(
        after.withColumnRenamed("high_score", "new_high_score"), "question_id", "full"
    )


def _build_thread_memberships(postings: DataFrame, is_deleted: bool) -> DataFrame:
    members = filter_threaded_postings(postings).select(
        thread_id(), "id", "posting_type", "parent_id", "score"
    )
    return members.withColumn(DELETED, F.lit(is_deleted))


def _scores(members: DataFrame) -> DataFrame:
    has_question = F.bool_or(is_question()).alias("is_asked")
    threads = members.groupBy("question_id").agg(has_question, high_score())
    return threads.filter("is_asked").select("question_id", "high_score").dropna()


def _rescored(store: Store, changed_ids: DataFrame) -> DataFrame:
    """Update thread memberships and return a new score or a tombstone for each affected thread.

    Scores can decrease, so affected threads are rescored from all their postings. Other threads
    are not read.
    """
    committed = Store(store.spark, store.path)
    deletes = _build_thread_memberships(
        committed.read(POSTINGS, changed_ids), is_deleted=True
    )
    inserts = _build_thread_memberships(
        store.read(POSTINGS, changed_ids), is_deleted=False
    )
    updates = top_per_group(deletes.union(inserts), THREADS.key, [DELETED], 1).drop(
        "place"
    )
    affected_ids = store.upsert(THREADS, updates).select("question_id").distinct()
    rescored = affected_ids.join(
        _scores(store.read(THREADS, affected_ids)), "question_id", "left"
    )
    return rescored.withColumn(DELETED, F.col("high_score").isNull())
