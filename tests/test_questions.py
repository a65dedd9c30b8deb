"""Tests for question-and-answer job behavior that SQL equivalence checks alone cannot cover."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyard.plans.questions import changes, queries, scores, threads
from tallyard.plans.questions.equivalent_sql import (
    HIGH_SCORE_REFRESH,
    POSTING_CHANGES_MERGE,
)
from tallyard.session import settings
from tallyard.sinks.store import Store
from tallyard.sources.languages import Languages
from tallyard.sources.tables import read_table
from tests.builders import make_answer, timestamp_at_hour, question, table
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows


def test_high_score_rules(spark):
    postings = [
        *(question(1), make_answer(2, 1, score=7), make_answer(3, 1, score=-3)),
        *(question(4, tag=None), question(4, tag=None), make_answer(5, 4, score=-4)),
        *(
            question(6),
            make_answer(7, None, score=9),
            make_answer(8, 2, score=9),
            make_answer(9, 99, score=9),
        ),
    ]
    scored = scores.high_scores(table(spark, "postings", postings))
    assert collect_sorted_rows(scored, "question_id", "tag", "high_score") == [
        (1, "Java", 7),
        (4, None, 0),
    ]


def test_scoring_uses_one_scan_and_one_shuffle(spark, sample_dir):
    postings = read_table(spark, sample_dir, "postings")
    plan = get_physical_plan(
        scores.scored_questions(postings, Languages(["Java"])).drop("asked_at")
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_max" in plan and "Join" not in plan and "created_at" not in plan


def test_scoring_with_all_columns_uses_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.question_high_scores(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_max" in plan and "Join" not in plan


def test_outscored_answers_use_one_shuffle_for_small_threads(spark):
    postings = table(
        spark,
        "postings",
        [question(1, accepted=2), make_answer(2, 1), make_answer(3, 1, 4)],
    )
    plan = get_physical_plan(threads.find_outscored_accepted_answers(postings))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_outscored_answers_aggregate_by_score_for_large_threads(spark):
    thread = [
        question(1, accepted=10),
        *(make_answer(n, 1, n % 10) for n in range(10, 20_010)),
    ]
    outscored = threads.find_outscored_accepted_answers(
        table(spark, "postings", thread)
    )
    assert "Union" in get_physical_plan(outscored)
    assert collect_sorted_rows(outscored) == [(1, 10, 0, 19, 9, 18_000)]


@pytest.mark.parametrize("huge", [False, True])
def test_outscored_answers_handle_edge_cases_and_duplicates(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    min_long = -(2**63)
    postings = [
        *[
            question(1, accepted=2),
            make_answer(2, 1, -5),
            make_answer(4, 1, -1),
            make_answer(3, 1, -1),
        ]
        * 2,
        *(
            make_answer(5, 1, -5),
            make_answer(6, 1, None),
            make_answer(None, 1, -1),
            make_answer(7, None, 9),
        ),
        *(
            question(10, accepted=11),
            make_answer(11, 10, 1),
            make_answer(12, 10, 0),
            make_answer(12, 10, 4),
        ),
        *(question(20, accepted=21), question(20, accepted=22), question(20)),
        *(
            make_answer(21, 20, 5),
            make_answer(22, 20, 1),
            make_answer(23, 20, 3),
            make_answer(None, 20, 6),
        ),
        *(
            question(30, accepted=31),
            make_answer(31, 30),
            make_answer(32, 30, 1),
            make_answer(min_long, 30, 1),
        ),
        *(
            question(40),
            make_answer(None, 40),
            make_answer(41, 40, 1),
            question(None, accepted=41),
        ),
        *(question(50, accepted=2), make_answer(51, 50, 9), make_answer(52, 99, 9)),
        *(question(60, accepted=61), make_answer(61, 60, None), make_answer(62, 60, 9)),
    ]
    outscored = threads.find_outscored_accepted_answers(
        table(spark, "postings", postings)
    )
    assert ("Union" in get_physical_plan(outscored)) == huge
    assert collect_sorted_rows(outscored) == [
        (1, 2, -5, 3, -1, 3),
        (10, 11, 1, 12, 4, 1),
        (20, 22, 5, None, 6, 1),
        (30, 31, 0, min_long, 1, 2),
    ]
    assert (
        collect_sorted_rows(
            threads.find_outscored_accepted_answers(table(spark, "postings", []))
        )
        == []
    )


def test_question_answer_join_handles_skew_on_either_side(spark, as_if_huge):
    question_skew = [*[question(1)] * 80, make_answer(2, 1), make_answer(3, 1)]
    answer_skew = [question(4), *(make_answer(100 + n, 4) for n in range(80))]
    postings = table(
        spark,
        "postings",
        [*question_skew, *answer_skew, question(5), make_answer(6, 5)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs = threads.join_questions_and_answers(postings.repartition(8)).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_sorted_rows(pairs, "question_id", "answer_id", "task")
    expected = [*[(1, 2), (1, 3)] * 80, *((4, 100 + n) for n in range(80)), (5, 6)]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for hot_key in (1, 4):
        assert (
            len(
                {
                    partition_id
                    for question_id, _, partition_id in rows
                    if question_id == hot_key
                }
            )
            > 2
        )


@pytest.mark.parametrize("huge", [False, True])
def test_nested_threads_preserve_all_pairs_in_order(spark, awkward_dir, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    postings = read_table(spark, awkward_dir, "postings")
    pairs = collect_sorted_rows(
        threads.join_questions_and_answers(postings),
        "question_id",
        "tag",
        "answer_id",
        "answer_score",
    )
    answers_by_question = defaultdict(list)
    for question_id, tag, *answer in pairs:
        answers_by_question[question_id, tag].append(tuple(answer))
    expected = [
        (question_id, start // 3, tag, thread[start : start + 3], len(thread))
        for (question_id, tag), thread in answers_by_question.items()
        for start in range(0, len(thread), 3)
    ]
    nested = threads.nest_threads(postings, block_size=3)
    assert ("Union" in get_physical_plan(nested)) == huge
    assert collect_sorted_rows(nested) == expected
    assert collect_sorted_rows(threads.flatten_threads(nested)) == pairs


def test_stored_thread_queries_do_not_require_postings_table(spark, tmp_path):
    postings = table(spark, "postings", [question(1), make_answer(2, 1, score=7)])
    threads.nest_threads(postings).write.parquet(f"{tmp_path}/threads")
    args = spark, str(tmp_path), f"{tmp_path}/threads"
    assert collect_sorted_rows(queries.thread_answers(*args)) == [(1, "Java", 2, 7)]
    assert collect_sorted_rows(queries.thread_high_scores(*args)) == [(1, "Java", 7)]


def test_apply_changes_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    changes.load_postings_snapshot(
        store, read_table(spark, awkward_dir, "postings"), with_high_scores=True
    )
    before = store.read(changes.HIGH_SCORES)
    change_feed = read_table(spark, awkward_dir, "posting_changes")
    for batch_id, bucket in enumerate([2, 0, 1, 2]):
        changes.apply_changes(
            store, change_feed.filter(F.col("change_id") % 3 == bucket), str(batch_id)
        )
    revision = store.revision
    changes.apply_changes(store, change_feed, "3")
    assert store.revision == revision

    reopened = Store(spark, store.path)
    assert_matches_sql(
        changes.read_current_postings(reopened), POSTING_CHANGES_MERGE, awkward_dir
    )
    score_diff = changes.compare_scores(before, reopened.read(changes.HIGH_SCORES))
    assert_matches_sql(score_diff, HIGH_SCORE_REFRESH, awkward_dir)


def test_only_affected_threads_are_rescored(spark, tmp_path, monkeypatch, as_if_huge):
    store = Store(spark, str(tmp_path))
    captured_inputs = []
    score_fn = changes._scores
    postings = [
        row for n in (1, 2, 3) for row in (question(n), make_answer(10 + n, n, score=n))
    ]
    changes.load_postings_snapshot(
        store, table(spark, "postings", postings), with_high_scores=True
    )
    monkeypatch.setattr(
        changes, "_scores", lambda df: captured_inputs.append(df) or score_fn(df)
    )
    moved_answer = (
        1,
        12,
        False,
        2,
        None,
        1,
        9,
        None,
        timestamp_at_hour(5),
        timestamp_at_hour(5),
    )
    changes.apply_changes(
        store, table(spark, "posting_changes", [moved_answer]), "feed"
    )
    assert collect_sorted_rows(store.read(changes.HIGH_SCORES)) == [(1, 9), (3, 3)]
    assert collect_sorted_rows(captured_inputs[0], "question_id", "id") == [
        (1, 1),
        (1, 11),
        (1, 12),
        (2, 2),
    ]


def test_merge_job_can_rerun_on_same_store(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merged = queries.posting_changes_merge(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
        assert_matches_sql(merged, POSTING_CHANGES_MERGE, awkward_dir)


def test_failed_merge_rolls_back(spark, awkward_dir, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    changes.load_postings_snapshot(
        store, read_table(spark, awkward_dir, "postings"), with_high_scores=True
    )
    before = collect_sorted_rows(changes.read_current_postings(store))
    failing_df = spark.range(1).select(
        F.raise_error("out of luck").cast("int").alias("high_score")
    )
    monkeypatch.setattr(changes, "_rescored", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="out of luck"):
        changes.apply_changes(
            store, read_table(spark, awkward_dir, "posting_changes"), "feed"
        )
    for reader in (Store(spark, store.path), store):
        assert collect_sorted_rows(changes.read_current_postings(reader)) == before
        assert not reader.has_applied("feed")
