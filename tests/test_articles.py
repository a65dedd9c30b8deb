"""Tests for article job behavior that the SQL equivalence tests cannot cover."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyard import InputError
from tallyard.operators.ranking import is_sampled
from tallyard.plans.articles import (
    equivalent_sql,
    index,
    mentions,
    queries,
    ranking,
    refresh,
    vocabulary,
)
from tallyard.plans.articles.job import rank_dump
from tallyard.sinks.store import Store
from tallyard.sources.languages import Languages, read_languages
from tallyard.sources.tables import read_table
from tests.builders import articles, make_dump_line, write_lines
from tests.comparing import (
    assert_matches_sql,
    get_exchange_columns,
    get_physical_plan,
    collect_sorted_rows,
)

LANGUAGES = Languages(["Perl", "C#", "C++", "c#", "Ruby"])
TEXTS = ("C++ then C# then C++", "only C++", "C#", "c# Perl", "Ruby, [[Ruby]]", None)
EXPECTED_RANKING = [("C#", 2, 1), ("C++", 2, 2), ("Perl", 1, 3), ("c#", 1, 4)]


def in_order(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def index_path(spark, tmp_path):
    mentions_df = ranking.language_mentions(
        articles(spark, *TEXTS), LANGUAGES, "article_id", "title", "text"
    )
    index.write_index(mentions_df, f"{tmp_path}/index")
    return f"{tmp_path}/index"


def test_article_with_repeated_mentions_counts_once(spark):
    matches_df = mentions.filter_by_mention_with_count(articles(spark, *TEXTS), "C++")
    assert collect_sorted_rows(matches_df, "article_id", "matches") == [(1, 2), (2, 2)]


def test_rankings_agree_and_break_ties_in_list_order(spark, index_path):
    articles_df = articles(spark, *TEXTS)
    assert in_order(ranking.rank_languages(articles_df, LANGUAGES)) == EXPECTED_RANKING
    assert in_order(ranking.rank_languages(articles_df, LANGUAGES, True)) == [
        *EXPECTED_RANKING,
        ("Ruby", 0, 5),
    ]
    index_df = index.read_index(spark, index_path)
    assert in_order(index.rank_from_index(index_df, LANGUAGES)) == EXPECTED_RANKING


def test_empty_language_list_returns_empty_ranking(spark):
    assert ranking.rank_languages(
        articles(spark, *TEXTS), Languages([]), True
    ).isEmpty()


def test_ranking_scans_once_and_prunes_to_text_column(spark, sample_dir):
    plan = get_physical_plan(queries.language_ranking_one_pass(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<text:string>" in plan


def test_single_language_index_read_prunes_partitions(spark, index_path):
    index_df = index.read_index(spark, index_path, "C#")
    assert collect_sorted_rows(index_df) == [
        ("C#", 1, "title 1", TEXTS[0]),
        ("C#", 3, "title 3", "C#"),
    ]
    assert "PartitionFilters: [isnotnull(lang_hex" in get_physical_plan(index_df)


def test_ranking_query_accepts_stored_index(spark, tmp_path, index_path):
    LANGUAGES.table(spark).write.parquet(f"{tmp_path}/tables/languages.parquet")
    ranking_df = queries.language_ranking_from_index(
        spark, f"{tmp_path}/tables", index_path
    )
    assert in_order(ranking_df) == EXPECTED_RANKING


def test_ranking_job(spark, tmp_path):
    # The last two lines are intentionally malformed.
    lines = [*(make_dump_line("Ruby", text or "") for text in TEXTS), "Ruby C#", ""]
    dump = write_lines(tmp_path / "dump/part.dat", *lines)
    result = rank_dump(spark, dump, LANGUAGES)
    expected_mentioned = [
        (lang, count, count, rank) for lang, count, rank in EXPECTED_RANKING
    ]
    assert in_order(result.ranking) == [*expected_mentioned, ("Ruby", 0, None, 5)]
    assert result.malformed_lines == 2
    assert collect_sorted_rows(
        result.index.filter("lang = 'Perl'"), "title", "text"
    ) == [("Ruby", "c# Perl")]

    with pytest.raises(InputError, match="2 malformed lines"):
        rank_dump(spark, dump, LANGUAGES, f"{tmp_path}/index", strict=True)
    assert not (tmp_path / "index").exists()


def test_ranking_job_raises_on_missing_dump(spark, tmp_path):
    with pytest.raises(InputError, match="the article dump is missing"):
        rank_dump(spark, f"{tmp_path}/nowhere", LANGUAGES)


def test_token_blocks_contain_sorted_distinct_article_ids(spark, awkward_dir):
    articles_df = read_table(spark, awkward_dir, "articles")
    article_ids_by_token = defaultdict(set)
    for row in articles_df.collect():
        for token in filter(None, (row.text or "").split(" ")):
            article_ids_by_token[token].add(row.article_id)
    expected = [
        (token, start // 4, sorted(ids)[start : start + 4], len(ids))
        for token, ids in article_ids_by_token.items()
        for start in range(0, len(ids), 4)
    ]
    blocks_df = vocabulary.build_token_blocks(articles_df, block_size=4)
    assert collect_sorted_rows(blocks_df) == sorted(expected)
    assert collect_sorted_rows(
        vocabulary.articles_with_token(blocks_df, "C#")
    ) == sorted(zip(article_ids_by_token["C#"]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.approx_frequent_tokens, equivalent_sql.FREQUENT_TOKENS),
        (queries.language_associated_tokens, equivalent_sql.LANGUAGE_ASSOCIATED_TOKENS),
    ],
    ids=["frequent", "associated"],
)
def test_text_is_not_shuffled_when_all_ids_are_duplicate_candidates(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr("tallyard.operators.copies.FILTER_WORDS", 1)
    result_df = query(spark, awkward_dir)
    shuffled_columns = get_exchange_columns(result_df)
    assert "token" in shuffled_columns and shuffled_columns.isdisjoint(
        ["text", "tokens"]
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_approx_vocabulary_sizes_are_close_to_exact_counts(spark, data_dir):
    languages = set(read_languages(spark, data_dir).names)
    token_lists_by_scope = defaultdict(list)
    for row in set(read_table(spark, data_dir, "articles").collect()):
        tokens = list(filter(None, (row.text or "").split(" ")))
        for scope in {"all", *languages.intersection(tokens)}:
            token_lists_by_scope[scope].append(tokens)
    actual = queries.approx_language_vocabulary(spark, data_dir).collect()
    assert sorted(row.lang for row in actual) == sorted(token_lists_by_scope)
    for row in actual:
        token_lists = token_lists_by_scope[row.lang]
        assert (row.articles, row.tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert row.distinct_tokens == pytest.approx(
            len(set().union(*token_lists)), rel=0.05, abs=2
        )


def test_estimated_ranking_is_accurate_deterministic_and_ignores_duplicates(spark):
    articles_df = spark.range(30_000).selectExpr(
        "id * 10 AS article_id", "if(id % 3 = 0, 'C#', 'Perl') AS text"
    )
    estimates = collect_sorted_rows(ranking.estimate_ranking(articles_df, LANGUAGES))
    assert estimates == collect_sorted_rows(
        ranking.estimate_ranking(
            articles_df.union(articles_df).repartition(3), LANGUAGES
        )
    )
    for lang, sampled, estimated, _ in estimates:
        true_count = {"C#": 10_000, "Perl": 20_000}.get(lang, 0)
        assert estimated == 10 * sampled and abs(
            estimated - true_count
        ) <= 12 * math.sqrt(true_count)


def test_sampled_ranking_matches_exact_counts_of_sample(spark, awkward_dir):
    articles_df = read_table(spark, awkward_dir, "articles")
    sampled_rows = set(
        articles_df.filter(is_sampled("article_id", 0.1, seed=42)).collect()
    )
    counts = {
        name: sum(name in (row.text or "").split(" ") for row in sampled_rows)
        for name in read_languages(spark, awkward_dir).names
    }
    ranked = enumerate(sorted(counts, key=counts.get, reverse=True), start=1)
    expected = [(name, counts[name], 10 * counts[name], rank) for rank, name in ranked]
    assert any(counts.values())
    assert in_order(queries.sampled_language_ranking(spark, awkward_dir)) == expected


def test_apply_edits_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    languages = read_languages(spark, awkward_dir)
    edits_df = read_table(spark, awkward_dir, "article_edits")
    store = Store(spark, str(tmp_path))
    refresh.initialize_store(
        store, read_table(spark, awkward_dir, "articles"), languages
    )
    before_df = store.read(refresh.INDEX)
    for batch_id, parity in enumerate([1, 0, 1]):
        refresh.apply_edits(
            store,
            edits_df.filter(F.col("edit_id") % 2 == parity),
            languages,
            str(batch_id),
        )
    revision = store.revision
    refresh.apply_edits(store, edits_df, languages, "2")
    assert store.revision == revision

    after_df = Store(spark, store.path).read(refresh.INDEX)
    comparison_df = refresh.compare_indexes(before_df, after_df)
    assert_matches_sql(
        comparison_df, equivalent_sql.LANGUAGE_INDEX_REFRESH, awkward_dir
    )
    rebuilt_df = ranking.language_mentions(
        store.read(refresh.ARTICLES), languages, "article_id", "title"
    )
    assert collect_sorted_rows(after_df, *rebuilt_df.columns) == collect_sorted_rows(
        rebuilt_df
    )
