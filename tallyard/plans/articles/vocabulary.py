"""Token-level jobs over all articles. Every job counts duplicate articles only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.functions.numbers import ratio_sort_key
from tallyard.operators.blocks import BLOCK_SIZE, split_runs_into_blocks
from tallyard.operators.copies import count_deduplicated, with_suspect_id
from tallyard.operators.positions import compute_range_bounds, get_range_index
from tallyard.operators.ranking import place, top_per_group
from tallyard.sources.languages import Languages

# 2**14 HyperLogLog registers keep the standard error of a distinct count under 1%.
_SKETCH_BITS = 14


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Return one row per article, partitioned by ``article_id``."""
    return articles.dropDuplicates(["article_id"])


def build_token_blocks(articles: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Build an inverted index from each token to its ascending article ids, split into blocks.

    Ids are aggregated by token and id range, which also deduplicates them. No text is shuffled,
    and a token found in every article is spread over one task per range to avoid skew.
    """
    id_range = get_range_index(
        F.col("article_id"), compute_range_bounds(articles, "article_id")
    )
    sorted_runs = (
        articles.withColumn("range", id_range)
        .withColumn("token", F.explode(text.distinct_tokens("text")))
        .groupBy("token", "range")
        .agg(F.sort_array(F.collect_set("article_id")).alias("article_ids"))
    )
    return split_runs_into_blocks(
        sorted_runs, ["token"], "article_ids", block_size
    ).select(
        "token", "block_no", "article_ids", F.col("group_size").alias("token_articles")
    )


def write_token_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """Write the blocks to a new path, sorted for Parquet page skipping, and read them back."""
    blocks.sortWithinPartitions("token", "block_no").write.parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def articles_with_token(blocks: DataFrame, token: str) -> DataFrame:
    """Return the ids of the articles containing ``token``, using only the index."""
    matching_blocks = blocks.filter(F.col("token") == token)
    return matching_blocks.select(F.explode("article_ids").alias("article_id"))


def frequent_tokens(articles: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Return tokens found in at least ``1 / one_in_n`` of articles, ranked by document frequency.

    The result has at most ``one_in_n`` times the average number of tokens per article, regardless
    of table size, so the final ranking is cheap.
    """
    token = F.explode(text.distinct_tokens("text")).alias("token")
    occurrences = with_suspect_id(articles, "article_id").select("suspect_id", token)
    counts = count_deduplicated(occurrences, ["token"], "articles")
    frequent = counts.filter(F.col("articles") * one_in_n >= _article_count(articles))
    return frequent.withColumn("place", place([F.desc("articles"), "token"]))


def vocabulary_sizes(articles: DataFrame, languages: Languages) -> DataFrame:
    """Count articles, tokens and approximate distinct tokens per mentioned language and ``all``.

    Duplicates do not affect a distinct count, so the sketches are built during the scan and no
    text or tokens are shuffled.
    """
    tokenized = articles.select(
        "article_id",
        text.tokens("text").alias("tokens"),
        _aggregation_scopes(languages).alias("scopes"),
    )
    token_counts = tokenized.withColumn("tokens", F.size("tokens")).distinct()
    totals = (
        token_counts.select(F.explode("scopes").alias("lang"), "tokens")
        .groupBy("lang")
        .agg(F.count("*").alias("articles"), F.sum("tokens").alias("tokens"))
    )
    sketch = F.hll_sketch_agg("token", _SKETCH_BITS)
    estimates = (
        tokenized.select(F.explode_outer("scopes").alias("lang"), "tokens")
        .select("lang", F.explode_outer("tokens").alias("token"))
        .groupBy("lang")
        .agg(F.hll_sketch_estimate(sketch).alias("distinct_tokens"))
    )
    return totals.join(F.broadcast(estimates), "lang").replace("", "all", "lang")


def associated_tokens(
    articles: DataFrame, languages: Languages, top_n: int = 20, min_support: int = 5
) -> DataFrame:
    """Return each language's highest-lift tokens among the articles that mention it."""
    tokenized = with_suspect_id(articles, "article_id").select(
        "suspect_id",
        text.distinct_tokens("text").alias("tokens"),
        _aggregation_scopes(languages).alias("scopes"),
    )
    per_scope = tokenized.select(
        "suspect_id", F.explode_outer("scopes").alias("lang"), "tokens"
    )
    occurrences = per_scope.select(
        "suspect_id", "lang", F.explode_outer("tokens").alias("token")
    )
    counts = count_deduplicated(occurrences, ["lang", "token"], "shared_articles")
    frequent = counts.filter(F.col("shared_articles") >= min_support)
    shared = F.col("shared_articles")
    overall = F.col("token_articles")
    # A token's maximum count across scopes is its count in the whole table.
    pairs = frequent.withColumn(
        "token_articles", F.max(shared).over(Window.partitionBy("token"))
    )

    # Rank the language's own name first, because that row holds the language's article count.
    sort_keys = [
        F.col("token") != F.col("lang"),
        ratio_sort_key(shared, overall).desc(),
        shared.desc(),
        "token",
    ]
    top = top_per_group(
        pairs.filter(F.col("lang") != ""), ["lang"], sort_keys, top_n + 1
    )
    with_totals = top.withColumn(
        "lang_articles", F.max(shared).over(Window.partitionBy("lang"))
    )
    lift = (shared / overall) / (F.col("lang_articles") / _article_count(articles))
    return with_totals.filter(F.col("place") > 1).select(
        "lang",
        (F.col("place") - 1).alias("place"),
        "token",
        shared,
        overall,
        lift.alias("lift"),
    )


def _aggregation_scopes(languages: Languages) -> Column:
    """Return the languages an article mentions, plus "" to represent the whole table."""
    return F.array_append(text.distinct_mentions("text", languages.names), "")


def _article_count(articles: DataFrame) -> Column:
    return articles.agg(F.count_distinct("article_id")).scalar()
