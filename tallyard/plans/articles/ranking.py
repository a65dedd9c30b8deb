"""Language rankings by article count, each computed in a single pass over the articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.functions.columns import evaluate_once
from tallyard.operators.ranking import is_sampled, place
from tallyard.sources.languages import Languages


def language_rank(count_col: str) -> Column:
    """Return a language's rank by descending ``count_col``, breaking ties by list order."""
    return place([F.desc(count_col), "lang_index"])


def language_mentions(
    articles: DataFrame, languages: Languages, *keep_cols: str
) -> DataFrame:
    """Explode each article row into one row per mentioned ``lang``, retaining ``keep_cols``."""
    lang_col = F.explode_outer(text.distinct_mentions("text", languages.names)).alias(
        "lang"
    )
    return articles.select(lang_col, *keep_cols).filter(F.col("lang").isNotNull())


def mention_counts(articles: DataFrame, languages: Languages) -> DataFrame:
    """Count the article rows per mentioned language. Also supports streaming DataFrames."""
    return _articles_per_language(language_mentions(articles, languages))


def distinct_mention_counts(articles: DataFrame, languages: Languages) -> DataFrame:
    """Count distinct articles per mentioned language. Deduplication shuffles IDs, never text."""
    return _articles_per_language(
        language_mentions(articles, languages, "article_id").distinct()
    )


def rank_counts(
    counts: DataFrame, languages: Languages, include_zero: bool = False
) -> DataFrame:
    """Rank (``lang``, ``articles``) rows in ``place``, optionally adding zero-count languages."""
    if include_zero:
        lang_counts = languages.complete(counts, ["articles"])
    else:
        lang_counts = counts.withColumn("lang_index", languages.index_of("lang"))
    ranked = lang_counts.select(
        "lang", "articles", language_rank("articles").alias("place")
    )
    return ranked.orderBy("place")


def rank_languages(
    articles: DataFrame, languages: Languages, include_zero: bool = False
) -> DataFrame:
    """Rank the languages by the number of article rows that mention them."""
    return rank_counts(mention_counts(articles, languages), languages, include_zero)


def compare_loose_matching(articles: DataFrame, languages: Languages) -> DataFrame:
    """Return every language's count and rank under both exact token and loose matching."""
    extracted = articles.select(
        text.distinct_mentions("text", languages.names).alias("strict"),
        evaluate_once(text.extract_loose_matches("text", languages.names)).alias(
            "passages"
        ),
    )
    loose_langs = (
        F.when(text.loosely_mentions("passages", name), name)
        for name in languages.names
    )
    matches = extracted.filter(F.col("passages") != "").withColumn(
        "lang", F.explode(F.array(*loose_langs))
    )
    counts = (
        matches.filter(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(
            F.count_if(F.array_contains("strict", F.col("lang"))).alias(
                "strict_articles"
            ),
            F.count("*").alias("loose_articles"),
        )
    )
    return languages.complete(counts, ["strict_articles", "loose_articles"]).select(
        "lang",
        "strict_articles",
        "loose_articles",
        language_rank("strict_articles").alias("strict_place"),
        language_rank("loose_articles").alias("loose_place"),
    )


def estimate_ranking(
    articles: DataFrame, languages: Languages, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the ranking from a deterministic sample, searching only the sampled articles."""
    sample = articles.filter(is_sampled("article_id", fraction, seed))
    ranking = rank_counts(
        distinct_mention_counts(sample, languages), languages, include_zero=True
    )
    return ranking.select(
        "lang",
        F.col("articles").alias("sampled_articles"),
        F.round(F.col("articles") / fraction)
        .cast("bigint")
        .alias("estimated_articles"),
        "place",
    )


def _articles_per_language(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("lang").agg(F.count("*").alias("articles"))
