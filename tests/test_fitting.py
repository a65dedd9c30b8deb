"""Tests for k-means and k-medians on aggregated locations against brute force on all points."""

import logging

import numpy as np
import pytest

from tallyard import InputError
from tallyard.operators.small import create_local_table
from tallyard.plans.clusters import fitting, queries
from tallyard.plans.clusters.centers import (
    MANHATTAN,
    SQUARED_EUCLIDEAN,
    Center,
    NearestCenterSearch,
    create_indexed_centers,
    read_center_sets,
    read_centers,
    assign_nearest_center,
)
from tallyard.plans.clusters.fitting import StoppingCriteria
from tallyard.plans.clusters.history import FitHistory
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows


def locations(spark, rows):
    return create_local_table(spark, rows, "x int, y int, questions bigint")


def summarize_kmeans_fit(points, initial_centers):
    """Return the iteration count, cost and number of non-empty clusters of a k-means fit."""
    history = brute_force.compute_center_history(points, initial_centers)
    labels, distances = brute_force.assign(points, history[-1])
    return len(history) - 1, float(distances.sum()), len(set(labels))


def expected_center_rows(points, initial_centers, use_medians):
    history = brute_force.compute_center_history(points, initial_centers, use_medians)
    labels, _ = brute_force.assign(points, history[-1], 1 if use_medians else 2)
    return [
        (center.center_index, *history[-1][i], (labels == i).sum(), len(history) - 1)
        for i, center in enumerate(initial_centers)
    ]


def test_kmeans_fit(spark, data_dir):
    expected = expected_center_rows(
        brute_force.table_points(data_dir),
        read_centers(spark, data_dir, "start_1"),
        False,
    )
    assert collect_sorted_rows(queries.kmeans_fit(spark, data_dir)) == [
        (*row, True) for row in expected
    ]


def test_kmedians_fit(spark, data_dir):
    expected = expected_center_rows(
        brute_force.table_points(data_dir),
        read_centers(spark, data_dir, "start_3"),
        True,
    )
    assert collect_sorted_rows(queries.kmedians_fit(spark, data_dir)) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_fits_distributed_across_many_tasks(spark, awkward_dir):
    test_kmeans_fit(spark, awkward_dir)
    test_kmedians_fit(spark, awkward_dir)


def test_selects_lowest_cost_initialization(spark, data_dir, tmp_path):
    points = brute_force.table_points(data_dir)
    center_sets = read_center_sets(spark, data_dir, queries.START_SETS)
    fit_summaries = {
        name: summarize_kmeans_fit(points, centers)
        for name, centers in center_sets.items()
    }
    best_name = min(fit_summaries, key=lambda name: (fit_summaries[name][1], name))
    result_df = queries.kmeans_best_of_starts(spark, data_dir, f"{tmp_path}/best")
    assert collect_sorted_rows(result_df) == [
        (name, *fit_summaries[name], name == best_name) for name in center_sets
    ]
    stored_centers = [
        list(row[1:])
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/best"))
    ]
    assert (
        stored_centers
        == brute_force.compute_center_history(points, center_sets[best_name])[
            -1
        ].tolist()
    )


def test_cluster_count_sweep(spark, data_dir):
    points = brute_force.table_points(data_dir)
    center_sets = (
        [(x * 50_000, 4**j) for x in range(15) for j in range(m)] for m in range(1, 7)
    )
    expected = [
        (len(centers), *summarize_kmeans_fit(points, centers))
        for centers in center_sets
    ]
    assert (
        collect_sorted_rows(queries.kmeans_cluster_count_sweep(spark, data_dir))
        == expected
    )


def test_resumed_trace_matches_uninterrupted_trace(spark, data_dir):
    initial_centers = read_centers(spark, data_dir, "start_2")
    history = brute_force.compute_center_history(
        brute_force.table_points(data_dir), initial_centers
    )
    expected = []
    for iteration, (old_centers, new_centers) in enumerate(
        zip(history, history[1:]), start=1
    ):
        shifts = ((new_centers - old_centers) ** 2).sum(axis=1)
        for i, center in enumerate(initial_centers):
            expected.append(
                (
                    iteration,
                    center.center_index,
                    *old_centers[i],
                    *new_centers[i],
                    shifts[i],
                    shifts.sum(),
                )
            )
    assert_same_rows(
        collect_sorted_rows(queries.kmeans_trace_with_restart(spark, data_dir)),
        expected,
    )


def test_resume_recomputes_only_partially_written_iteration(spark, tmp_path, caplog):
    slow_converging_df = locations(spark, [(0, y * y, 1) for y in range(60)])
    initial_centers = create_indexed_centers([(0, 0), (0, 1), (0, 2)])
    FitHistory(spark, str(tmp_path)).resume(
        slow_converging_df, initial_centers, StoppingCriteria(max_rounds=3)
    )
    # Truncate the third checkpoint to simulate a crash during the write.
    [third_checkpoint] = tmp_path.glob("0003-*.json")
    third_checkpoint.rename(tmp_path / "0003-torn.json").write_text(
        '{"round_no": 3, "mov'
    )

    history = FitHistory(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "tallyard"):
        last_iteration = history.resume(
            slow_converging_df, initial_centers, StoppingCriteria(max_rounds=5)
        )
        assert (
            history.resume(
                slow_converging_df, initial_centers, StoppingCriteria(max_rounds=5)
            )
            == last_iteration
        )
    assert [message.split(":")[0][-1] for message in caplog.messages] == ["3", "4", "5"]
    assert last_iteration == fitting.fit(
        slow_converging_df, initial_centers, stop=StoppingCriteria(max_rounds=5)
    )
    assert collect_sorted_rows(history.table().groupBy("round_no").count()) == [
        (n, 3) for n in range(1, 6)
    ]
    with pytest.raises(InputError, match="other centers"):
        history.resume(slow_converging_df, initial_centers[:2])


def test_fit_is_unaffected_by_cache_eviction(spark):
    locations_df = locations(spark, [(0, y * y, 1) for y in range(20)])
    initial_centers = create_indexed_centers([(0, 0), (0, 1)])
    uncached_fit = fitting.fit(
        locations_df, initial_centers, after_round=lambda _: spark.catalog.clearCache()
    )
    assert uncached_fit.number > 1 and uncached_fit == fitting.fit(
        locations_df, initial_centers
    )


def test_iteration_truncates_toward_zero_and_keeps_empty_cluster_centers(spark):
    locations_df = locations(
        spark, [(-3, 3, 1), (-4, 4, 1), (700_000, 2**31 - 1, 10**15)]
    )
    initial_centers = [Center(0, 0, 0), Center(1, 0, 0), Center(2, 700_000, 2**30)]
    last_iteration = fitting.fit(
        locations_df, initial_centers, stop=StoppingCriteria(max_rounds=1)
    )
    assert last_iteration.new == [
        Center(0, -3, 3),
        Center(1, 0, 0),
        Center(2, 700_000, 2**31 - 1),
    ]
    assert not StoppingCriteria().converged(last_iteration)


def test_convergence_threshold_applies_to_sum_of_squared_shifts():
    old_centers = create_indexed_centers([(0, 0), (9, 0)])
    assert StoppingCriteria().converged(
        fitting.FitIteration(1, old_centers, create_indexed_centers([(0, 3), (10, 3)]))
    )
    assert not StoppingCriteria().converged(
        fitting.FitIteration(1, old_centers, create_indexed_centers([(0, 4), (9, 2)]))
    )


@pytest.mark.parametrize("power", [MANHATTAN, SQUARED_EUCLIDEAN])
def test_pruning_candidate_centers_preserves_assignments(spark, power):
    rng = np.random.default_rng(3)
    points = np.unique(rng.integers(0, 12, (300, 2)) * [3, 1], axis=0)
    center_coords = rng.integers(-2, 16, (25, 2)) * [2, 1]
    centers = [
        Center(index, *coords) for index, coords in enumerate(center_coords.tolist())
    ]
    expected = sorted(zip(*points.T, *brute_force.assign(points, center_coords, power)))
    locations_df = locations(spark, [(x, y, 1) for x, y in points])
    columns = "x", "y", "center_index", "distance"
    search = NearestCenterSearch(locations_df, power)
    assert (
        collect_sorted_rows(
            assign_nearest_center(locations_df, centers, power), *columns
        )
        == expected
    )
    assert (
        collect_sorted_rows(search.assign(locations_df, {"only": centers}), *columns)
        == expected
    )
    assert search.comparisons([centers]) < len(points) * len(centers)


def test_unknown_center_set_raises(spark, awkward_dir):
    with pytest.raises(InputError, match="no center set named absent"):
        read_centers(spark, awkward_dir, "absent")
