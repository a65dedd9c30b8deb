"""Test the quality classifier's held-out accuracy, and its rules against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from tallyard.llm import queries
from tallyard.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    with_quality_scores,
)
from tallyard.llm.rule_ensemble import Condition, RuleEnsemble
from tallyard.llm.text_statistics import text_statistics
from tallyard.operators.small import create_local_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_rows,
    with_conflicting_columns,
)

EXCESSIVE_CAPS_CONDITIONS = (
    Condition("capital_share", True, 0.5),
    Condition("words", False, 3.0),
)


def labels(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    scored_df = queries.quality_scores(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    true_labels = {
        row["doc_id"]: row["quality"] for row in load_sample_rows(sample_dir, "labels")
    }
    held_out_ids = [doc_id for doc_id in true_labels if rows_by_id[doc_id].held_out]
    for label in (0, 1):
        correct = [
            rows_by_id[doc_id].predicted == label
            for doc_id in held_out_ids
            if true_labels[doc_id] == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    assert "Exchange" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)

    corrupted_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, corrupted_labels).write.parquet(f"{tmp_path}/labels.parquet")
    shuffled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3)
    shuffled_df.drop("lang", "source").write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == sorted(
        rows_by_id.values()
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, ["Go go go.\nGo go go.\n\n#1234 #1234", ""])
    stats, empty_stats = (
        row[0] for row in docs_df.select(text_statistics(F.col("text"))).collect()
    )
    assert stats.asDict() == {
        "words": 8,
        "chars_per_word": 4,
        "words_per_line": 8 / 3,
        "stops_per_word": 2 / 8,
        "symbol_share": 2 / 32,
        "capital_share": 2 / 32,
        "digit_share": 8 / 32,
        "short_word_share": 6 / 8,
        "stutter_share": 1 / 8,
        "distinct_pair_share": 6 / 8,
        "distinct_line_share": 2 / 3,
    }
    assert set(empty_stats) == {0}


def test_compiled_rules_score_edge_case_rows(spark):
    model = RuleEnsemble(1.0, ((-4.0, EXCESSIVE_CAPS_CONDITIONS),))
    assert RuleEnsemble.from_json(model.to_json()) == model
    texts = [
        "STOP IT",
        "STOP IT",
        "STOP IT RIGHT NOW",
        generate_random_text(50_000, seed=1),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, *range(3, len(texts))])
    )
    logits = [-3, -3] + [1] * (len(texts) - 2)
    scores = [row.score for row in with_quality_scores(docs_df, model).collect()]
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in logits])
    assert drop_low_quality(docs_df, model).collect() == docs_df.collect()[2:]


def test_scoring_computes_only_statistics_used_by_rules(spark):
    model = RuleEnsemble(1.0, ((-3.0, EXCESSIVE_CAPS_CONDITIONS),))
    assert model.tested_statistics == ["capital_share", "words"]
    docs_df = documents(spark, ["BUY NOW", "", generate_random_text(40, seed=1)])
    scored_df = with_quality_scores(docs_df, model).select("doc_id", "score")
    assert "capital_share" in get_physical_plan(
        scored_df
    ) and "symbol_share" not in get_physical_plan(scored_df)
    stats_df = docs_df.withColumn("all", text_statistics(F.col("text")))
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        stats_df.select("doc_id", model.probability("all"))
    )


def test_lasso_selects_few_rules_and_learns_conjunction(spark):
    # In this synthetic corpus, a text is low quality only if it is both short and uppercase.
    texts = [generate_random_text(5 if seed % 2 else 60, seed) for seed in range(200)]
    texts = [text.upper() if seed % 4 < 2 else text for seed, text in enumerate(texts)]
    true_labels = [(seed, int(seed % 4 != 1)) for seed in range(200)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = fit_quality_model(docs_df, labels(spark, true_labels), max_examples=120)
    assert (
        collect_sorted_rows(with_quality_scores(docs_df, model), "doc_id", "predicted")
        == true_labels
    )
    assert len(model.weighted_rules) < 40


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1 / 2), ([(0, 1), (0, 1), (1, None), (1, 7), (9, 0), (None, 0)], 2 / 3)],
    ids=["no labels", "one usable label"],
)
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, ["a", None, "a"], [0, 1, 0])
    scored_df = with_quality_scores(
        docs_df, fit_quality_model(docs_df, labels(spark, marks))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_handles_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert (
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
