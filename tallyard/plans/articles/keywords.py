"""Rankings and saved searches based on user-defined keyword lists.

A list consists of ``list_id``, ``list_pos`` and ``keyword`` rows. Lists small enough to broadcast
are matched during the article scan. Larger ones are joined to the tokenized articles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.operators.joins import salted_join
from tallyard.operators.ranking import place
from tallyard.operators.small import fits_broadcast
from tallyard.plans.articles.vocabulary import deduplicate_articles
from tallyard.workspace import materialize


def rank_keywords(articles: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """Rank each list's distinct keywords by matching article rows, including zero counts."""
    tokens = articles.select(F.explode(text.distinct_tokens("text")).alias("keyword"))
    if fits_broadcast(keyword_lists):
        tokens = tokens.join(F.broadcast(keyword_lists), "keyword", "left_semi")
    counts = tokens.groupBy("keyword").agg(F.count("*").alias("articles"))
    keyword_counts = (
        _distinct_keywords(keyword_lists)
        .join(counts, "keyword", "left")
        .fillna(0, "articles")
    )
    rank = place([F.desc("articles"), "list_pos"], within=["list_id"])
    return keyword_counts.select("list_id", "keyword", "articles", rank.alias("place"))


def search(articles: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """Find the articles containing all of a list's keywords, with total occurrences in ``hits``."""
    search_fn = _search_in_scan if fits_broadcast(keyword_lists) else _search_by_join
    return search_fn(articles, _distinct_keywords(keyword_lists))


def _distinct_keywords(keyword_lists: DataFrame) -> DataFrame:
    return keyword_lists.groupBy("list_id", "keyword").agg(
        F.min("list_pos").alias("list_pos")
    )


def _search_in_scan(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Search by broadcast join, prefiltering on each list's longest (likely rarest) keyword."""
    keyword_lists = keywords.groupBy("list_id").agg(
        F.max_by("keyword", F.length("keyword")).alias("token"),
        F.collect_list("keyword").alias("keywords"),
    )
    tokenized = articles.select(
        "article_id", "title", text.tokens("text").alias("tokens")
    )
    exploded = tokenized.withColumn("token", F.explode(F.array_distinct("tokens")))
    candidates = exploded.join(F.broadcast(keyword_lists), "token")
    full_matches = candidates.filter(F.size(F.array_except("keywords", "tokens")) == 0)
    hits = F.size(F.filter("tokens", lambda token: F.array_contains("keywords", token)))
    results = full_matches.select(
        "list_id", "article_id", "title", hits.cast("bigint").alias("hits")
    )
    return results.distinct()


def _search_by_join(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Search by salted join, keeping articles whose matched keyword count equals the list size."""
    exploded = deduplicate_articles(articles).withColumn(
        "keyword", F.explode(text.tokens("text"))
    )
    term_counts = materialize(
        exploded.groupBy("article_id", "title", "keyword").count(), "article-terms"
    )
    match_counts = (
        salted_join(term_counts, keywords, ["keyword"])
        .groupBy("list_id", "article_id", "title")
        .agg(F.count("*").alias("keywords"), F.sum("count").alias("hits"))
    )
    list_sizes = keywords.groupBy("list_id").agg(F.count("*").alias("keywords"))
    return salted_join(match_counts, list_sizes, ["list_id", "keywords"]).drop(
        "keywords"
    )
