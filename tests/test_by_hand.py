"""Tests for named queries on small inputs, with expected results computed by hand, not by SQL."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyard.catalog import get_named_queries
from tests.builders import (
    make_answer,
    articles,
    diaries,
    timestamp_at_hour,
    question,
    table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner taking DataFrames or row lists; languages default to Java and Go."""

    def run_query(query_name: str, **tables) -> list[tuple]:
        for table_name, data in {
            "languages": [(0, "Java"), (1, "Go")],
            **tables,
        }.items():
            df = table(spark, table_name, data) if isinstance(data, list) else data
            df.write.parquet(f"{tmp_path}/{table_name}.parquet")
        return collect_sorted_rows(
            get_named_queries()[query_name](spark, str(tmp_path))
        )

    return run_query


def test_keyword_list_search(spark, run):
    articles_df = articles(spark, "a b a", "b, a", "b", None)
    keyword_lists = [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, "b"), (3, 1, "a b")]
    assert run(
        "keyword_list_search",
        articles=articles_df.union(articles_df),
        keyword_lists=keyword_lists,
    ) == [
        (1, 1, "title 1", 3),
        (2, 1, "title 1", 1),
        (2, 3, "title 3", 1),
    ]


def test_associated_tokens(spark, run):
    articles_df = articles(spark, *["Java bean the bean"] * 5, *["Go the"] * 4, None)
    assert_same_rows(
        run(
            "language_associated_tokens",
            articles=articles_df.union(articles_df.filter("article_id > 3")),
        ),
        [("Java", 1, "bean", 5, 5, 2.0), ("Java", 2, "the", 5, 9, 10 / 9)],
    )


def test_ranking_history(spark, run):
    edits = [
        (1, 1, False, "t", "nothing", timestamp_at_hour(3), timestamp_at_hour(900)),
        (2, 1, False, "t", "Go", timestamp_at_hour(3), timestamp_at_hour(3)),
        (3, 2, True, "t", "Java Go", timestamp_at_hour(48), timestamp_at_hour(48)),
        (4, 9, False, "t", "Go", timestamp_at_hour(71.9), timestamp_at_hour(72)),
    ]
    articles_df = articles(spark, "Java", "Java Go")
    assert run(
        "language_ranking_history",
        articles=articles_df.union(articles_df),
        article_edits=edits * 2,
    ) == [
        (date(2022, 5, 1), "Go", 2, 1, 0, 1),
        (date(2022, 5, 1), "Java", 1, 0, 1, 2),
        (date(2022, 5, 2), "Go", 2, 0, 0, 1),
        (date(2022, 5, 2), "Java", 1, 0, 0, 2),
        (date(2022, 5, 3), "Go", 2, 1, 1, 1),
        (date(2022, 5, 3), "Java", 0, 0, 1, 2),
    ]


def test_link_audit(run):
    postings = [
        *(question(1, accepted=2), make_answer(2, 1, at=0), make_answer(3, 1, at=-1)),
        *(question(4, accepted=2), question(5, accepted=99)),
        *(make_answer(6, None), make_answer(7, 99), make_answer(8, 2)),
    ]
    assert run("posting_link_audit", postings=postings * 2) == [
        (3, "before_question", 1),
        (4, "accepted_elsewhere", 2),
        (5, "accepted_unknown", 99),
        (6, "no_parent", None),
        (7, "parent_unknown", 99),
        (8, "parent_not_question", 2),
    ]


def test_accepted_versus_best_answer(run):
    postings = [
        *(
            question(1, accepted=2),
            make_answer(2, 1, -5),
            make_answer(4, 1, -1),
            make_answer(3, 1, -1),
        ),
        *(
            question(5, accepted=7),
            make_answer(6, 5, score=3),
            make_answer(7, 5, score=3),
        ),
        *(question(8, accepted=2), make_answer(9, 8, score=9)),
    ]
    assert run("accepted_versus_best_answer", postings=postings * 2) == [
        (1, 2, -5, 3, -1, 2)
    ]


def test_monthly_trend(run):
    initial_postings = [
        question(1),
        question(2),
        question(3),
        question(4, "Go"),
        question(5, "go", at=-999),
    ]
    later_postings = [
        question(6, at=24 * 61),
        make_answer(7, 1, score=5, at=9_000),
        make_answer(8, 2, score=-2),
    ]
    assert run(
        "language_monthly_trend", postings=initial_postings * 2 + later_postings
    ) == [
        ("Go", date(2022, 5, 1), 1, 0.25, 1, None),
        ("Go", date(2022, 6, 1), 0, None, 1, None),
        ("Go", date(2022, 7, 1), 0, 0.0, 1, None),
        ("Java", date(2022, 5, 1), 3, 0.75, 3, 2.5),
        ("Java", date(2022, 6, 1), 0, None, 3, None),
        ("Java", date(2022, 7, 1), 1, 1.0, 4, None),
    ]


def test_subtotals_average_over_respondents(spark, run):
    cases = [
        {"t050101": 60},
        {"t050101": 120},
        {"t050101": None},
        {"t050101": 540, "tesex": 2},
    ]
    diaries_df = diaries(spark, cases)
    stats_by_sex = {
        "male": (3, 1.5, 1.5),
        "female": (1, 9.0, 9.0),
        "all": (4, 4.0, 2.0),
    }
    assert run("time_use_subtotals", diaries=diaries_df.union(diaries_df)) == sorted(
        (working, sex, age, respondent_count, 0.0, mean, 0.0, median)
        for working in ("working", "all")
        for sex, (respondent_count, mean, median) in stats_by_sex.items()
        for age in ("active", "all")
    )


def test_weighted_trend(spark, run):
    years = [2020, 2020, 2020, 2021, 2021, 2023]
    minutes = [60, 300, None, 60, 999, 120]
    cases = [
        {"survey_year": y, "t050101": m} for y, m in zip(years, minutes, strict=True)
    ]
    weight = F.element_at(
        F.lit([1.0, 3.0, 5.0, 2.0, 0.0, 1.0]), F.col("case_id").cast("int")
    )
    weighted_df = diaries(spark, cases).withColumn("case_weight", weight)
    actual = run("time_use_weighted_trend", diaries=weighted_df)
    assert [(row[0], row[4], row[6], row[8]) for row in actual] == [
        (2020, 9.0, 4.0, None),
        (2021, 2.0, 1.0, -3.0),
        (2023, 1.0, 2.0, None),
    ]
