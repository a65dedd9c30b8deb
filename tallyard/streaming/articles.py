"""Streaming jobs that update language counts from article dump files and edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.columns import evaluate_once
from tallyard.functions.text import distinct_mentions
from tallyard.plans.articles.ranking import mention_counts, rank_counts
from tallyard.sinks.store import Store, Table
from tallyard.sources.article_dump import PREFIX_LENGTH, SUFFIX_LENGTH, parse_articles
from tallyard.sources.languages import Languages
from tallyard.streaming.increments import add_to_totals, upsert_with_retractions
from tallyard.streaming.target import StreamTarget

RANKING = Table("language_ranking")
EDITED_ARTICLES = Table("edited_articles", key=("article_id",))
EDIT_COUNTS = Table("edit_language_counts")


def start_ranking(
    lines: DataFrame,
    target: StreamTarget,
    languages: Languages,
    head: int = PREFIX_LENGTH,
    tail: int = SUFFIX_LENGTH,
) -> StreamingQuery:
    """Update ``RANKING`` after each micro-batch of dump lines, ignoring malformed lines."""

    def process_batch(store: Store, counts_df: DataFrame) -> None:
        store.replace(RANKING, rank_counts(counts_df, languages))

    articles_df = parse_articles(lines, head, tail)
    return target.start(
        mention_counts(articles_df, languages), "complete", process_batch
    )


def start_edit_counts(
    edits: DataFrame, target: StreamTarget, languages: Languages
) -> StreamingQuery:
    """Update ``EDIT_COUNTS``: how many edited articles mention, or once mentioned, each language.

    Per-article state holds the languages in the latest edit and across all edits, but no text. Both
    are max aggregations, so duplicate and late edits need no special handling.
    """
    active_text = F.when(~F.col("is_deleted"), F.col("text"))
    mentions_df = edits.withColumn(
        "langs", evaluate_once(distinct_mentions(active_text, languages.names))
    )
    ever_mentioned = (
        F.when(F.bool_or(F.array_contains("langs", name)), name)
        for name in languages.names
    )
    article_state_df = mentions_df.groupBy("article_id").agg(
        F.max_by("langs", F.struct("edited_at", "edit_id")).alias("current"),
        F.array_compact(F.array(*ever_mentioned)).alias("ever"),
    )

    def process_batch(store: Store, updates_df: DataFrame) -> None:
        changes_df = upsert_with_retractions(store, EDITED_ARTICLES, updates_df)
        is_current = F.array_contains("current", F.col("lang"))
        deltas_df = changes_df.withColumn("lang", F.explode("ever")).select(
            "lang",
            F.when(is_current, F.col("sign")).alias("current_articles"),
            F.when(~is_current, F.col("sign")).alias("former_articles"),
        )
        zero_counts_df = languages.table(store.spark).select("lang", F.lit(0), F.lit(0))
        add_to_totals(store, EDIT_COUNTS, deltas_df.union(zero_counts_df), ["lang"])

    return target.start(article_state_df, "update", process_batch)
