"""Tests for question points, center initialization and the end-to-end clustering job."""

import logging
from collections import Counter

import numpy as np
import pytest

from tallyard import InputError
from tallyard.plans.clusters import queries, seeds
from tallyard.plans.clusters.job import ClusteringJob
from tallyard.plans.clusters.points import LanguageAxis, build_question_points
from tallyard.sources.languages import DEFAULT_NAMES, Languages
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.builders import write_lines
from tests.comparing import collect_sorted_rows

TWO_LANGUAGES = Languages(["Java", "C#"])
AXIS = LanguageAxis(Languages(DEFAULT_NAMES))

CLEAN_EXPORT = [
    "1,1,,,0,Java",
    "2,2,,1,9",
    "1,3,,,0,Java",
    "2,4,,3,2,",
    "1,5,,,0,C#",
    "2,6,,5,-1",
]


@pytest.mark.parametrize(
    ("query", "read_points", "spread"),
    [
        (queries.question_clustering_job, brute_force.export_points, 50_000),
        (queries.question_clustering_low_spread_job, brute_force.table_points, 10),
    ],
)
def test_job_matches_brute_force_from_same_initial_centers(
    spark, data_dir, capsys, query, read_points, spread
):
    points = read_points(data_dir) // [50_000, 1] * [spread, 1]
    actual = collect_sorted_rows(query(spark, data_dir))
    initial_centers = [row[1:3] for row in actual]
    assert initial_centers == sorted(initial_centers)
    assert Counter(initial_centers) <= Counter(map(tuple, points.tolist()))
    centers_per_language = {
        x: min(count, 3) for x, count in Counter(points[:, 0]).items()
    }
    if spread < 500:
        assert len(initial_centers) == min(45, len(points))
    else:
        assert Counter(x for x, _ in initial_centers) == centers_per_language

    final_centers = brute_force.compute_center_history(points, initial_centers)[-1]
    labels, _ = brute_force.assign(points, final_centers)
    assert actual == [
        (
            i,
            *initial_centers[i],
            *final_centers[i],
            *brute_force.describe(points[labels == i], spread),
        )
        for i in range(len(initial_centers))
    ]
    printed_scores = [
        int(line.split()[0]) for line in capsys.readouterr().out.splitlines()[2:]
    ]
    assert printed_scores == sorted(row[-1] for row in actual if row[-1] is not None)


def test_job_reports_skipped_records_and_logs_iterations(spark, tmp_path, caplog):
    # Synthetic invalid input: a malformed line, an unlisted tag and a missing tag.
    invalid_lines = ["1,x,,,0,Java", "1,7,,,0,java", "2,8,,7,1", "1,9,,,0", "2,10,,9,1"]
    export = write_lines(tmp_path / "export.csv", *CLEAN_EXPORT, *invalid_lines)
    with caplog.at_level(logging.INFO, "tallyard"):
        result = ClusteringJob(TWO_LANGUAGES, clusters=2).run(spark, export)
    assert (result.malformed_lines, result.unlisted_questions, result.converged) == (
        1,
        2,
        True,
    )
    assert "center 1: (50000, 0) -> (50000, 0), shift 0" in caplog.text
    assert result.report().splitlines()[2:] == [
        "      0  C#                (100.0%)            1",
        "      5  Java              (100.0%)            2",
    ]


@pytest.mark.parametrize(
    ("flawed", "clusters", "message"),
    [
        (["1,2"], 2, "1 malformed lines"),
        (
            ["1,7,,,0,COBOL", "2,8,,7,1"],
            2,
            "1 answered questions with a null or unlisted tag",
        ),
        ([], 4, "fewer than 2 points for C#"),
    ],
)
def test_strict_job_rejects_invalid_input(spark, tmp_path, flawed, clusters, message):
    export = write_lines(
        tmp_path / "export.csv", *CLEAN_EXPORT, "1,99,,,0,unanswered", *flawed
    )
    with pytest.raises(InputError, match=message):
        ClusteringJob(TWO_LANGUAGES, clusters=clusters, strict=True).run(spark, export)


@pytest.mark.parametrize(
    ("parameters", "message"),
    [
        ({"spread": 0, "clusters": 2}, "at least 1"),
        ({"spread": 2**31, "clusters": 2}, "32 bits"),
        ({"clusters": 3}, "multiple"),
        ({"clusters": 0}, "multiple"),
    ],
)
def test_job_rejects_invalid_parameters(parameters, message):
    with pytest.raises(ValueError, match=message):
        ClusteringJob(TWO_LANGUAGES, **parameters)


def test_strict_vectors_fail_on_unlisted_tags(spark, awkward_dir):
    with pytest.raises(InputError, match="null or unlisted tag"):
        queries.question_vectors(spark, awkward_dir, strict=True)


def test_seed_samples_are_input_points_numbered_by_question_id(spark, data_dir):
    points = collect_sorted_rows(queries.question_vectors(spark, data_dir))
    global_sample = collect_sorted_rows(queries.seed_sample_global(spark, data_dir))
    sampled_points = sorted({row[1:] for row in global_sample} & set(points))
    assert global_sample == [
        (row_number, *point) for row_number, point in enumerate(sampled_points, start=1)
    ]
    assert len(global_sample) == min(45, len(points))

    stratified_sample = collect_sorted_rows(
        queries.seed_sample_per_language(spark, data_dir)
    )
    for index, name in enumerate(DEFAULT_NAMES):
        language_points = {point for point in points if point[1] == index * 50_000}
        rows = [row[1:] for row in stratified_sample if row[0] == name]
        sampled_points = sorted({row[1:] for row in rows} & language_points)
        assert rows == [
            (row_number, *point)
            for row_number, point in enumerate(sampled_points, start=1)
        ]
        assert len(rows) == min(3, len(language_points))


@pytest.mark.parametrize(
    "draw", [seeds.draw_overall, lambda df: seeds.sample_per_language(df, AXIS)]
)
def test_sampling_is_unbiased_and_ignores_order_and_duplicates(spark, sample_dir, draw):
    postings_df = read_table(spark, sample_dir, "postings")
    points_df = build_question_points(postings_df, AXIS)
    shuffled_df = postings_df.union(postings_df.where("score > 0")).repartition(5)
    sampled_ids = collect_sorted_rows(draw(points_df), "question_id")
    assert sampled_ids == collect_sorted_rows(
        draw(build_question_points(shuffled_df, AXIS)), "question_id"
    )
    percentile_ranks = (
        points_df.toPandas().set_index("question_id", drop=False).rank(pct=True)
    )
    mean_ranks = percentile_ranks.loc[
        [question_id for (question_id,) in sampled_ids]
    ].mean()
    assert 0.3 < mean_ranks["question_id"] < 0.7 and 0.3 < mean_ranks["y"] < 0.7


def test_spread_out_seeds_cover_all_languages_and_score_tail(spark, data_dir):
    vectors = collect_sorted_rows(queries.question_vectors(spark, data_dir))
    points = np.array([row[1:] for row in vectors])
    actual = collect_sorted_rows(queries.seed_sample_spread_out(spark, data_dir))
    centers = [row[2:4] for row in actual]
    assert {row[1:4] for row in actual} <= set(vectors)
    assert centers == sorted(set(centers)) and len(centers) == min(
        45, len(np.unique(points, axis=0))
    )
    assert {x for x, _ in centers} == set(points[:, 0])

    labels, distances = brute_force.assign(points, np.array(centers))
    assert [(row[0], *row[4:]) for row in actual] == [
        (i, (labels == i).sum(), distances[labels == i].sum())
        for i in range(len(centers))
    ]
    scores_per_language = [points[points[:, 0] == x, 1] for x in set(points[:, 0])]
    assert (
        distances.sum()
        <= sum(scores.var() * len(scores) for scores in scores_per_language) / 2
    )
