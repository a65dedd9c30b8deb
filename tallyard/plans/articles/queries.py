"""Entry points that run the article jobs on a directory of input tables.

Jobs write their tables to ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.articles import (
    index,
    keywords,
    mentions,
    ranking,
    refresh,
    vocabulary,
)
from tallyard.plans.articles.history import build_ranking_history
from tallyard.plans.articles.job import rank_dump
from tallyard.sinks.store import Store
from tallyard.sources.languages import Languages, read_languages
from tallyard.sources.lines import export_lines
from tallyard.sources.tables import read_table
from tallyard.workspace import new_scratch_folder


def language_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end ranking job: read the archived dump, index it and rank the languages.

    Returns one row per language. ``articles`` is counted from the dump and ``indexed_articles``
    from the index, which omits unmentioned languages. Duplicate lines count as separate articles.
    """
    dump_path = export_lines(read_table(spark, data_dir, "article_lines"))
    return rank_dump(spark, dump_path, read_languages(spark, data_dir)).ranking


def language_ranking_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages directly from the article text, the cheapest way to compute the ranking.

    Every article row is counted, including duplicates. Languages with no mentions are omitted.
    """
    return ranking.rank_languages(*_read_articles_and_languages(spark, data_dir))


def language_ranking_from_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Write the language index, then rank the languages by their number of entries.

    The output matches ``language_ranking_one_pass``, so this also validates the index. Pass
    ``index_dir`` to reuse an index written by ``language_index`` and skip reading the articles.
    """
    if index_dir is not None:
        entries = index.read_index(spark, index_dir)
        return index.rank_from_index(entries, read_languages(spark, data_dir))
    articles, languages = _read_articles_and_languages(spark, data_dir)
    return index.rank_from_index(_write_and_read_index(articles, languages), languages)


def language_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edit feed to compute the ranking at the end of each day.

    Returns one row per UTC day and language. Edits are dated by event time, not arrival time, and
    only an article's latest edit per day is used. Duplicates are counted once.
    """
    articles, languages = _read_articles_and_languages(spark, data_dir)
    return build_ranking_history(
        articles, read_table(spark, data_dir, "article_edits"), languages
    )


def articles_mentioning_language(
    spark: SparkSession, data_dir: str, lang: str = "C++"
) -> DataFrame:
    """Return all articles that mention ``lang`` (C++ by default).

    Rows are returned unchanged, including duplicates, with the total row count in ``matches``.
    """
    return mentions.filter_by_mention_with_count(
        read_table(spark, data_dir, "articles"), lang
    )


def language_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an inverted index from languages to articles, for lookups without a full scan.

    There is one entry per language and article row that mentions it, including duplicates. The
    persisted index also contains the text; use ``index.read_index`` to read a single language.
    """
    entries = _write_and_read_index(
        *_read_articles_and_languages(spark, data_dir), output_dir
    )
    return index.with_article_counts(entries).select(
        "lang", "article_id", "title", "lang_articles"
    )


def language_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the index from the edit feed without rescanning unchanged articles.

    An article's latest edit determines its state. ``status`` indicates whether an entry was kept,
    added or removed. Removed entries retain their last known title.
    """
    articles, languages = _read_articles_and_languages(spark, data_dir)
    store = Store(spark, output_dir or new_scratch_folder(spark, "articles"))
    refresh.initialize_store(store, articles, languages)
    previous_index = store.read(refresh.INDEX)
    refresh.apply_edits(
        store, read_table(spark, data_dir, "article_edits"), languages, "edits"
    )
    return refresh.compare_indexes(previous_index, store.read(refresh.INDEX))


def keyword_list_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the keywords within each user's list in a single pass over the articles.

    Returns one row per list and distinct keyword, including keywords with no matches. Duplicate
    articles are all counted, and ties are broken by list order.
    """
    keyword_lists = read_table(spark, data_dir, "keyword_lists")
    return keywords.rank_keywords(
        read_table(spark, data_dir, "articles"), keyword_lists
    )


def keyword_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run saved searches, matching each list to the articles that contain all of its keywords.

    Returns one row per list and distinct article. ``hits`` is the total number of occurrences of
    the list's keywords in the article.
    """
    keyword_lists = read_table(spark, data_dir, "keyword_lists")
    return keywords.search(read_table(spark, data_dir, "articles"), keyword_lists)


def token_index_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an inverted index of all tokens, so new keywords can be looked up without a full scan.

    Each row holds up to 1,000 ascending ``article_ids`` for one token. ``token_articles`` is the
    number of distinct articles containing the token.
    """
    blocks = vocabulary.build_token_blocks(read_table(spark, data_dir, "articles"))
    return vocabulary.write_token_blocks(
        blocks, output_dir or new_scratch_folder(spark, "token-index")
    )


def language_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often pairs of languages co-occur in articles.

    Each pair appears once, in list order, with its distinct article counts. ``jaccard`` is the
    number of articles mentioning both languages divided by the number mentioning either.
    """
    return mentions.compute_co_mentions(*_read_articles_and_languages(spark, data_dir))


def language_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles per language by mention count.

    ``mentions`` and ``tokens`` count occurrences. Ties are broken by lowest article ID, and
    duplicates are counted once.
    """
    return mentions.top_articles(*_read_articles_and_languages(spark, data_dir))


def language_ranking_loose_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strict ranking with a loose one that also matches ``java`` and ``[[Java]]``.

    Returns every language's article row count and rank under each rule. A loose match ignores
    ASCII case and only requires that no letter, digit, ``+`` or ``#`` is adjacent to the name.
    """
    return ranking.compare_loose_matching(
        *_read_articles_and_languages(spark, data_dir)
    )


def sampled_language_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly estimate the ranking from a 10% sample of the articles.

    Articles are sampled by a hash of their ID. Returns the sample count and the extrapolated total
    for every language.
    """
    return ranking.estimate_ranking(*_read_articles_and_languages(spark, data_dir))


def language_associated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest twenty additional keywords per language from the tokens that co-occur with it.

    ``lift`` is how many times more likely an article is to mention the language if it contains the
    token. A token must co-occur with the language in at least five distinct articles.
    """
    return vocabulary.associated_tokens(*_read_articles_and_languages(spark, data_dir))


def approx_language_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a token index, per language and overall.

    ``articles`` and ``tokens`` are exact and exclude duplicate articles. ``distinct_tokens`` comes
    from a sketch and is typically accurate to within 1%. The ``all`` row covers every article.
    """
    return vocabulary.vocabulary_sizes(*_read_articles_and_languages(spark, data_dir))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keywords: all tokens that occur in at least 1% of the articles.

    ``articles`` is the number of distinct articles containing the token. The count is exact,
    although an approximation would be sufficient.
    """
    return vocabulary.frequent_tokens(read_table(spark, data_dir, "articles"))


def _read_articles_and_languages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Languages]:
    return read_table(spark, data_dir, "articles"), read_languages(spark, data_dir)


def _write_and_read_index(
    articles: DataFrame, languages: Languages, path: str | None = None
) -> DataFrame:
    path = path or new_scratch_folder(articles.sparkSession, "language-index")
    entries = ranking.language_mentions(
        articles, languages, "article_id", "title", "text"
    )
    index.write_index(entries, path)
    return index.read_index(articles.sparkSession, path)
