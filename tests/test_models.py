"""Tests for model accuracy on held-out rows and on synthetic data with known patterns."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyard.plans.models import (
    acceptance,
    day_types,
    employment,
    queries,
    subjects,
    topics,
)
from tallyard.sources.languages import Languages
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.builders import make_answer, articles, diaries, question, table
from tests.comparing import assert_same_rows, collect_sorted_rows

LANGUAGES = Languages(["Perl", "C++", "Ruby"])


def area_under_curve(pdf, label_col) -> float:
    is_positive = pdf[label_col].astype(bool)
    positives = is_positive.sum()
    rank_sum = pdf.probability.rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def assert_same_predictions(actual, expected) -> None:
    key, *_, prediction = actual.columns
    assert_same_rows(
        collect_sorted_rows(actual, key, prediction),
        collect_sorted_rows(expected, key, prediction),
    )


def generate_topic_texts(count: int) -> list[tuple[str, str]]:
    """Return (language, text) pairs mixing synthetic language-specific tokens with stop words."""
    rng = random.Random(2)
    topic_ids = rng.choices(range(3), weights=[5, 3, 2], k=count)
    vocab = [
        [f"theme{topic}-{n}" for n in range(30)] + ["the", "of"] * 9
        for topic in range(3)
    ]
    return [
        (LANGUAGES.names[topic], " ".join(rng.choices(vocab[topic], k=25)))
        for topic in topic_ids
    ]


def test_working_status_classifier(spark, sample_dir):
    df = read_table(spark, sample_dir, "diaries")
    predictions = employment.predict_working_status(df)
    result = predictions.toPandas()
    expected = df.where("telfs IS NULL OR telfs <= 4").selectExpr(
        "case_id", "telfs IN (1, 2)"
    )
    assert collect_sorted_rows(
        predictions, "case_id", "is_working"
    ) == collect_sorted_rows(expected.distinct())
    assert result.probability.between(0, 1).all() and result.held_out.equals(
        result.case_id % 5 == 0
    )
    holdout = result[result.held_out & result.is_working.notna()]
    assert area_under_curve(holdout, "is_working") > 0.7

    relabeled_df = df.withColumn(
        "telfs", F.expr("if(case_id % 5 = 0 AND telfs IN (1, 2), 3, telfs)")
    )
    refit_predictions = employment.predict_working_status(relabeled_df)
    assert_same_predictions(refit_predictions, predictions)


def test_work_hours_regression(spark, sample_dir):
    df = read_table(spark, sample_dir, "diaries")
    predictions = employment.predict_work_hours(df)
    result = predictions.toPandas()
    assert result.case_id.is_unique and result.predicted_hours.between(0, 24).all()
    holdout = result[result.held_out]
    train_mean = result[~result.held_out].work_hours.mean()
    error = np.linalg.norm(holdout.predicted_hours - holdout.work_hours)
    assert error <= 0.88 * np.linalg.norm(train_mean - holdout.work_hours)

    relabeled_df = df.withColumn(
        "t050101", F.expr("t050101 + if(case_id % 5 = 0, 300, 0)")
    )
    refit_predictions = employment.predict_work_hours(relabeled_df)
    assert_same_predictions(refit_predictions, predictions)


def test_employment_models_learn_synthetic_work_week(spark):
    respondents = [
        {
            "telfs": status,
            "diary_day": day,
            "t050101": 480 * (status == 1 and 1 < day < 7),
        }
        for _ in range(10)
        for status in (1, 3)
        for day in range(1, 8)
    ]
    edge_cases = [
        {"telfs": None, "t050101": 480, "t010101": None},
        {"telfs": 0, "t020101": -30},
    ]
    df = diaries(spark, [*respondents, *edge_cases, {"telfs": 5}])
    df = df.union(df.where("case_id < 20"))

    hours = employment.predict_work_hours(df).where("held_out").toPandas()
    assert list(hours.predicted_hours) == pytest.approx(list(hours.work_hours), abs=0.2)
    status = employment.predict_working_status(df).orderBy("case_id").toPandas()
    assert list(status.case_id) == list(range(1, 143))
    assert area_under_curve(status[status.held_out], "is_working") > 0.8
    assert status.probability[140] > 0.9 > 0.5 > status.probability[141]


def test_work_hours_handles_null_features_and_empty_training_set(spark):
    respondents = [
        {"t050101": 60, "t180501": 30, "teage": None, "tesex": None},
        {"t180501": None},
    ]
    assert collect_sorted_rows(
        employment.predict_work_hours(diaries(spark, respondents))
    ) == [(1, 1.5, False, 1.5)]
    holdout_only = diaries(spark, [{"case_id": 5}])
    assert collect_sorted_rows(employment.predict_work_hours(holdout_only)) == [
        (5, 0, True, 0)
    ]


def test_answer_acceptance_model(spark, sample_dir):
    postings = read_table(spark, sample_dir, "postings")
    predictions = acceptance.predict_acceptance(postings)
    result = predictions.toPandas()
    assert result.answer_id.is_unique and result.probability.between(0, 1).all()
    holdout = result[result.held_out]
    assert area_under_curve(holdout, "is_accepted") > 0.75
    assert holdout.probability.mean() == pytest.approx(
        holdout.is_accepted.mean(), abs=0.05
    )

    masked_df = postings.withColumn(
        "accepted_answer", F.expr("if(id % 5 = 0, NULL, accepted_answer)")
    )
    refit_predictions = acceptance.predict_acceptance(masked_df)
    assert_same_predictions(refit_predictions, predictions)


def test_acceptance_model_learns_preference_for_top_scoring_answer(spark):
    postings = [
        question(-10, accepted=7, tag=None),
        make_answer(-9, -10, -(2**31)),
        make_answer(-8, None),
    ]
    for i in range(60):
        question_id, best_id = 4 * i, 4 * i + 1 + i % 3
        postings += [question(question_id, accepted=best_id)] * 2
        postings += [
            make_answer(id_, question_id, 9 * (id_ == best_id))
            for id_ in range(question_id + 1, question_id + 4)
        ]
    result = acceptance.predict_acceptance(
        table(spark, "postings", postings)
    ).toPandas()
    assert len(result) == 181
    assert area_under_curve(result[result.held_out], "is_accepted") == 1


def test_acceptance_model_handles_single_class_training_set(spark):
    postings = [
        question(1),
        make_answer(2, 1),
        make_answer(2, 1),
        make_answer(3, 1),
        make_answer(4, 99),
    ]
    postings += [question(5, accepted=6), make_answer(6, 5)]
    assert collect_sorted_rows(
        acceptance.predict_acceptance(table(spark, "postings", postings))
    ) == [
        (2, 1, False, False, 0.25),
        (3, 1, False, False, 0.25),
        (6, 5, True, True, 0.25),
    ]


def test_subject_classifier_excludes_language_names_from_features(spark):
    samples = generate_topic_texts(400)
    labeled = [f"{lang} {text}" for lang, text in samples[:300]]
    misleading = [f"{text} [[perl]] Perl, PERL" for _, text in samples[300:]]
    df = articles(spark, *labeled, *misleading, "Perl Ruby", None)
    result = (
        subjects.predict_subjects(df.union(df), LANGUAGES)
        .orderBy("article_id")
        .toPandas()
    )
    assert list(result.named_lang) == [lang for lang, _ in samples[:300]] + [None] * 102
    assert list(result.predicted_lang[:400]) == [lang for lang, _ in samples]
    assert result.predicted_lang[400] == result.predicted_lang[401] in LANGUAGES.names


def test_subject_classifier_beats_majority_class_baseline(spark, sample_dir):
    result = queries.article_subject_classifier(spark, sample_dir).dropna().toPandas()
    holdout = result[result.held_out]
    majority_class = result[~result.held_out].named_lang.mode()[0]
    baseline = (holdout.named_lang == majority_class).mean()
    assert (holdout.named_lang == holdout.predicted_lang).mean() >= baseline + 0.2


def test_topic_model_recovers_synthetic_topics(spark):
    texts = [f"{lang} {text}" for lang, text in generate_topic_texts(300)]
    df = articles(spark, *texts, "Perl", "no language here", None)
    result = topics.fit_language_topics(
        df, LANGUAGES, topics=6, top_tokens=5
    ).toPandas()
    for topic, lang in enumerate(LANGUAGES.names):
        mixture = result[result.lang == lang]
        assert len(mixture) == 6 and mixture.share.sum() == pytest.approx(1)
        assert set(mixture.articles) == {sum(text.startswith(lang) for text in texts)}
        matches_topic = [
            all(f"theme{topic}" in word for word in words)
            for words in mixture.top_tokens
        ]
        assert mixture.share[matches_topic].sum() > 0.8


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    # Each of the 21,000 synthetic tokens occurs in 8 articles; each of the 12 topic tokens in only 6.
    common_texts = [
        " ".join(f"w{n % 210}-{k}" for k in range(100)) for n in range(1_680)
    ]
    rare_tokens = [f"rare{k}" for k in range(12)]
    texts = [f"{LANGUAGES.names[n % 2]} {text}" for n, text in enumerate(common_texts)]
    df = articles(spark, *texts, *[" ".join(["Ruby", *rare_tokens])] * 6)
    result = topics.fit_language_topics(
        df, LANGUAGES, topics=3, top_tokens=5
    ).toPandas()
    top_topic = result[result.lang == "Ruby"].nlargest(1, "share").iloc[0]
    assert top_topic.share > 0.8 and set(top_topic.top_tokens) <= set(rare_tokens)
    assert result.groupby("lang").articles.max().sum() == 1_686


def test_topic_model_recovers_from_noisy_language_initialization(spark):
    # Two thirds of the articles mention their topic's language; the rest mention the next language.
    samples = generate_topic_texts(300)
    next_lang = dict(zip(LANGUAGES.names, [*LANGUAGES.names[1:], "Perl"], strict=True))
    texts = [
        f"{lang if n % 3 else next_lang[lang]} {text}"
        for n, (lang, text) in enumerate(samples)
    ]
    result = topics.fit_language_topics(
        articles(spark, *texts), LANGUAGES, topics=3
    ).toPandas()
    assert {len({word[:6] for word in words}) for words in result.top_tokens} == {1}
    assert (result[result.lang == "C++"].share > 0.3).sum() == 2


def make_random_topic_model(buckets: np.ndarray) -> topics._TopicModel:
    return topics._TopicModel(
        buckets, np.random.default_rng(0).gamma(0.3, 10, (len(buckets), 15))
    )


def test_topic_sums_match_per_token_reference_implementation():
    model = make_random_topic_model(np.arange(2, 1_000, 2))
    rng = np.random.default_rng(1)
    lengths = [0, 20_000, *rng.integers(1, 400, 300)]
    docs = [
        *(rng.integers(0, 1_200, length) for length in lengths),
        np.array([0, 999, 5_000]),
    ]
    by_article = np.zeros((len(docs), 15))
    by_bucket = np.zeros_like(model.counts)
    for sums, buckets in zip(by_article, docs, strict=True):
        indices = np.searchsorted(
            model.buckets, buckets[np.isin(buckets, model.buckets)]
        )
        for _ in range(12):
            mixture = sums + 0.1
            posteriors = model.chances[indices] * np.where(
                mixture > 1, mixture - 0.5, mixture**2 / 2
            )
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            sums[:] = posteriors.sum(axis=0)
        np.add.at(by_bucket, indices, posteriors)
    arrow_docs = pa.array(docs)
    np.testing.assert_allclose(model.article_sums(arrow_docs), by_article, rtol=1e-9)
    batches = [arrow_docs[:100], arrow_docs[:0], arrow_docs[100:-1], arrow_docs[-1:]]
    np.testing.assert_allclose(model.bucket_sums(batches), by_bucket, rtol=1e-9)


def test_topic_inference_does_not_materialize_per_token_posteriors():
    model = make_random_topic_model(np.arange(1_000))
    article = pa.array([np.arange(100_000) % 1_000])
    tracemalloc.start()
    try:
        sums = model.bucket_sums([article])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    probability_matrix_bytes = 100_000 * 15 * 8
    assert sums.sum() == pytest.approx(100_000) and peak < 2 * probability_matrix_bytes


@pytest.mark.parametrize(
    "texts", [[], ["Perl once"]], ids=["no article", "no common token"]
)
def test_empty_vocabulary_yields_no_topics(spark, texts):
    assert (
        topics.fit_language_topics(articles(spark, *texts), LANGUAGES).collect() == []
    )


def test_day_type_clustering(spark, sample_dir, tmp_path):
    result = queries.diary_day_type_clusters(spark, sample_dir, f"{tmp_path}/profiles")
    assignments = result.toPandas().set_index("case_id").sort_index()
    days = brute_force.full_days(sample_dir).sort_index()
    assert assignments.index.equals(days.index)
    centroids = days.groupby(assignments.day_type).mean()
    sizes = assignments.day_type.value_counts().sort_index()
    assert list(sizes.index) == list(range(8)) and sizes.is_monotonic_decreasing

    squared_distances = (
        (days.to_numpy() - centroids.to_numpy()[assignments.day_type]) ** 2
    ).sum(axis=1)
    assert list(assignments.squared_distance) == pytest.approx(squared_distances)
    nearest, _ = brute_force.assign(days.to_numpy(), centroids.to_numpy())
    assert (nearest == assignments.day_type).mean() >= 0.95
    assert (
        squared_distances.sum() <= 0.36 * ((days - days.mean()) ** 2).to_numpy().sum()
    )
    profiles = [
        (cluster, sizes[cluster], name, value)
        for (cluster, name), value in centroids.stack().items()
    ]
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/profiles")), profiles
    )


@pytest.mark.parametrize("different", [1, 3, 9])
def test_day_type_clustering_has_no_empty_clusters(spark, different):
    work_minutes = [0] * 40 + list(range(different))
    df = diaries(
        spark,
        ({"t010101": 1440 - minutes, "t050101": minutes} for minutes in work_minutes),
    )
    result = day_types.cluster_day_types(df).diaries.toPandas()
    assert sorted(set(result.day_type)) == list(range(min(different, 8)))


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_days_than_clusters_yields_singleton_clusters(spark, count):
    activity_minutes = dict.fromkeys(["t020101", "t120101", "t180101"], 100)
    df = diaries(
        spark,
        (
            {**activity_minutes, "t010101": 1139 - n, "t050101": 1 + n}
            for n in range(count)
        ),
    )
    result = day_types.cluster_day_types(df).diaries
    assert collect_sorted_rows(result) == [(n + 1, n, 0.0) for n in range(count)]


@pytest.mark.parametrize(
    "query",
    [
        queries.answer_acceptance_model,
        queries.article_subject_classifier,
        queries.article_topics,
        queries.diary_day_type_clusters,
        queries.work_hours_regression,
        queries.working_status_classifier,
    ],
)
def test_models_handle_edge_case_rows(spark, awkward_dir, query):
    result = query(spark, awkward_dir).toPandas()
    assert len(result) > 0 and result.iloc[:, -1].notna().all()
