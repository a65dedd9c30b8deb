"""End-to-end job that builds a language index and ranking from the dump's text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.errors import report_skipped_input
from tallyard.functions.text import distinct_mentions
from tallyard.operators.small import create_local_table
from tallyard.plans.articles.index import (
    count_articles_per_language,
    read_index,
    write_index,
)
from tallyard.plans.articles.ranking import language_mentions, language_rank
from tallyard.sources.article_dump import PREFIX_LENGTH, SUFFIX_LENGTH, parse_articles
from tallyard.sources.languages import Languages
from tallyard.sources.lines import read_lines
from tallyard.workspace import new_scratch_folder


@dataclass(frozen=True)
class DumpRankingResult:
    """Outputs of the ranking job."""

    ranking: DataFrame
    index: DataFrame
    malformed_lines: int


def rank_dump(
    spark: SparkSession,
    path: str,
    languages: Languages,
    index_path: str | None = None,
    strict: bool = False,
    head: int = PREFIX_LENGTH,
    tail: int = SUFFIX_LENGTH,
) -> DumpRankingResult:
    """Index the dump at ``path`` by language and rank all languages by article count.

    The first pass only counts mentions and malformed lines, so a ``strict`` run fails on malformed
    input before writing anything. The ranking reports both the first-pass and the index counts.
    ``head`` and ``tail`` are the number of characters before a line's title and after its text.
    """
    articles = parse_articles(read_lines(spark, path, "the article dump"), head, tail)
    counts, malformed_count = _count_mentions_and_malformed(articles, languages)
    report_skipped_input(malformed_count, f"malformed lines in {path}", strict)

    index_path = index_path or new_scratch_folder(spark, "language-index")
    write_index(language_mentions(articles, languages, "title", "text"), index_path)
    index = read_index(spark, index_path)
    joined = counts.join(
        F.broadcast(count_articles_per_language(index, "indexed_articles")),
        "lang",
        "left",
    )
    ranking = joined.select(
        "lang", "articles", "indexed_articles", language_rank("articles").alias("place")
    )
    return DumpRankingResult(ranking.orderBy("place"), index, malformed_count)


def _count_mentions_and_malformed(
    articles: DataFrame, languages: Languages
) -> tuple[DataFrame, int]:
    """Return the article count for every language and the number of malformed lines."""
    lang_col = F.explode_outer(distinct_mentions("text", languages.names)).alias("lang")
    count_rows = (
        articles.select(lang_col, "problem")
        .groupBy("lang", "problem")
        .count()
        .collect()
    )
    counts_by_lang = {lang: count for lang, _, count in count_rows}
    rows = [(index, name, counts_by_lang.get(name, 0)) for index, name in languages]
    schema = "lang_index int, lang string, articles bigint"
    malformed_count = sum(count for _, parse_error, count in count_rows if parse_error)
    return create_local_table(articles.sparkSession, rows, schema), malformed_count
