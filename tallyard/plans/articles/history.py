"""Historical end-of-day language rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal, evaluate_once
from tallyard.functions.text import distinct_mentions
from tallyard.operators.ranking import place
from tallyard.operators.versions import latest_per_key
from tallyard.sources.languages import Languages


def build_ranking_history(
    articles: DataFrame, edits: DataFrame, languages: Languages
) -> DataFrame:
    """Compute each language's article count, gains, losses and rank per day of the edit feed.

    No full daily snapshots are built. Each text is scanned once, deltas are derived from an
    article's consecutive states, and the counts are running sums of those deltas.
    """
    deltas = _compute_language_deltas(_build_daily_states(articles, edits, languages))
    date_spine = _build_date_spine(edits, languages).withColumn("change", F.lit(0))
    daily_deltas = (
        deltas.unionByName(date_spine)
        .groupBy("as_of", "lang")
        .agg(
            F.count_if(F.col("change") > 0).alias("gained"),
            F.count_if(F.col("change") < 0).alias("lost"),
        )
    )
    running_window = Window.partitionBy("lang").orderBy("as_of")
    totals = daily_deltas.withColumn(
        "articles", F.sum(F.col("gained") - F.col("lost")).over(running_window)
    )
    rank = place([F.desc("articles"), languages.index_of("lang")], within=["as_of"])
    daily_totals = totals.filter(F.col("as_of").isNotNull())
    return daily_totals.select(
        "as_of", "lang", "articles", "gained", "lost", rank.alias("place")
    )


def _build_daily_states(
    articles: DataFrame, edits: DataFrame, languages: Languages
) -> DataFrame:
    """Return end-of-day ``langs`` per article and edit date. Snapshot rows have null ``as_of``."""
    snapshot = articles.select(
        "article_id", _mentioned_languages(F.col("text"), languages)
    )
    updates = edits.select(
        "article_id",
        _mentioned_languages(F.when(~F.col("is_deleted"), F.col("text")), languages),
        F.col("edited_at").cast("date").alias("as_of"),
        "edited_at",
        "edit_id",
    )
    versions = updates.unionByName(
        snapshot.filter(F.size("langs") > 0), allowMissingColumns=True
    )
    return latest_per_key(versions, ["article_id", "as_of"], ["edited_at", "edit_id"])


def _compute_language_deltas(states: DataFrame) -> DataFrame:
    """Compute ``change`` per article, day and language: 1 if added, -1 if removed, else 0."""
    previous_langs = F.lag("langs").over(
        Window.partitionBy("article_id").orderBy("as_of")
    )
    transitions = states.withColumn("before", F.coalesce(previous_langs, F.array()))
    exploded = transitions.withColumn(
        "lang", F.explode(F.array_union("langs", "before"))
    )
    in_current, in_previous = (
        F.array_contains(name, F.col("lang")).cast("int")
        for name in ("langs", "before")
    )
    return exploded.select("as_of", "lang", (in_current - in_previous).alias("change"))


def _build_date_spine(edits: DataFrame, languages: Languages) -> DataFrame:
    edit_date = F.col("edited_at").cast("date")
    date_range = edits.agg(F.sequence(F.min(edit_date), F.max(edit_date)).alias("days"))
    dates = date_range.select(F.explode("days").alias("as_of"))
    return dates.withColumn(
        "lang", F.explode(nested_literal(languages.names, "array<string>"))
    )


def _mentioned_languages(text: Column, languages: Languages) -> Column:
    return evaluate_once(distinct_mentions(text, languages.names)).alias("langs")
