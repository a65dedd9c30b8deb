"""Article-level language mentions: filtering, frequency and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.functions.columns import evaluate_once
from tallyard.operators.ranking import top_per_group
from tallyard.sources.languages import Languages
from tallyard.workspace import materialize


def filter_by_mention(articles: DataFrame, word: str) -> DataFrame:
    """Return the article rows whose text contains ``word`` as a token."""
    return articles.filter(text.mentions("text", word))


def filter_by_mention_with_count(articles: DataFrame, word: str) -> DataFrame:
    """Filter by ``word`` and add the total row count as ``matches``, scanning each text once."""
    matched = materialize(filter_by_mention(articles, word), "mentioning-articles")
    return matched.withColumn("matches", matched.agg(F.count("*")).scalar())


def top_articles(
    articles: DataFrame, languages: Languages, limit: int = 10
) -> DataFrame:
    """Return each language's top articles by mention count, with their length in tokens."""
    mentions = evaluate_once(text.all_mentions("text", languages.names))
    matched = articles.withColumn("named", mentions).filter(F.size("named") > 0)
    with_token_count = matched.withColumn(
        "tokens", F.size(text.tokens("text")).cast("bigint")
    )
    per_language = with_token_count.withColumn(
        "lang", F.explode(F.array_distinct("named"))
    )
    mention_count = F.size("named") - F.size(F.array_remove("named", F.col("lang")))
    stats = per_language.select(
        "lang",
        "article_id",
        "title",
        mention_count.cast("bigint").alias("mentions"),
        "tokens",
    )
    ranked = top_per_group(
        stats.distinct(), ["lang"], [F.desc("mentions"), "article_id"], limit
    )
    return ranked.select("lang", "place", "article_id", "title", "mentions", "tokens")


def compute_co_mentions(articles: DataFrame, languages: Languages) -> DataFrame:
    """Return co-occurring language pairs with the Jaccard index of their article sets.

    Articles are pre-aggregated by language combination, so pairs are generated once per
    combination and their number depends on the language list, not on the number of articles.
    """
    langs = evaluate_once(F.sort_array(text.distinct_mentions("text", languages.names)))
    article_langs = articles.select("article_id", langs.alias("langs")).filter(
        F.size("langs") > 0
    )
    combinations = article_langs.distinct().groupBy("langs").count()
    pairs = (
        combinations.withColumn("lang_a", F.explode("langs"))
        .withColumn("lang_b", F.explode("langs"))
        .filter(languages.index_of("lang_a") <= languages.index_of("lang_b"))
        .groupBy("lang_a", "lang_b")
        .agg(F.sum("count").alias("shared_articles"))
    )
    # A language's self-pair holds its total article count.
    self_pair_count = F.max(
        F.when(F.col("lang_a") == F.col("lang_b"), F.col("shared_articles"))
    )
    with_totals = pairs.withColumns(
        {
            "articles_a": self_pair_count.over(Window.partitionBy("lang_a")),
            "articles_b": self_pair_count.over(Window.partitionBy("lang_b")),
        }
    )
    union_size = F.col("articles_a") + F.col("articles_b") - F.col("shared_articles")
    co_mentions = with_totals.filter(F.col("lang_a") != F.col("lang_b"))
    return co_mentions.withColumn("jaccard", F.col("shared_articles") / union_size)
