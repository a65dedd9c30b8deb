"""Tests for the skew-safe operators, using plain Python references and skewed keys."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyard import InputError
from tallyard.operators import blocks, joins, positions, quantiles, ranking, small
from tallyard.operators.small import create_local_table
from tallyard.operators.versions import latest_per_key
from tallyard.session import settings
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins so Spark does not mitigate skew itself."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_salted_join_spreads_hot_key_across_partitions(spark, payload):
    df = spark.range(2_000_000, numPartitions=64)
    skewed_df = df.selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", f"{payload} AS payload"
    )
    lookup_df = spark.range(1000).toDF("key")
    joined = joins.salted_join(skewed_df, lookup_df, ["key"])
    assert joined.count() == 2_000_000
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert largest_partition_fraction(joined) < 0.25


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 40 + [2] * 9 + [3, 4, 5] + [None] * 10
    skewed_df = create_local_table(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key int, a int"
    )
    lookup_df = create_local_table(
        spark, [(1, 0), (1, 1), (3, 2), (9, 3), (None, 4)], "key int, b int"
    )
    joined = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "salt" in get_physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert joins.find_hot_keys(spark.range(500_000), ["id"]) is None


def test_fits_broadcast_accounts_for_string_size(spark, monkeypatch):
    df = create_local_table(spark, [(1, "x" * 1000), (2, None)], "id int, name string")
    monkeypatch.setattr(small, "BROADCAST_BYTES", 2000)
    assert small.fits_broadcast(df)
    monkeypatch.setattr(small, "BROADCAST_BYTES", 1000)
    assert not small.fits_broadcast(df)


def test_collect_parameter_rows_enforces_row_limit(spark):
    assert len(small.collect_parameter_rows(spark.range(5), 5, "the list")) == 5
    with pytest.raises(InputError, match="the list has more than 5 rows"):
        small.collect_parameter_rows(spark.range(6), 5, "the list")


def test_top_per_group_limits_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top = ranking.top_per_group(df, ["side"], [F.desc("id")], 2)
    assert collect_sorted_rows(top) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top)


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(10_000)
    sample = collect_sorted_rows(ranking.draw(df, 400, seed=1))
    assert sample == collect_sorted_rows(ranking.draw(df.repartition(5), 400, seed=1))
    assert sample != collect_sorted_rows(ranking.draw(df, 400, seed=2))
    quartile_counts = Counter(value // 2500 for (value,) in set(sample))
    assert sum(quartile_counts.values()) == 400 and min(quartile_counts.values()) > 70


def test_is_sampled_approximates_requested_fraction(spark):
    assert (
        9_600
        < spark.range(100_000).filter(ranking.is_sampled("id", 0.1, seed=3)).count()
        < 10_400
    )
    with pytest.raises(ValueError, match="chance"):
        ranking.is_sampled("id", 0, seed=3)


@pytest.mark.parametrize("summed", [(), ("seen",)])
def test_latest_per_key_returns_latest_row_including_nulls(spark, summed):
    versions = [
        (1, None, "base", 1),
        (1, 2, None, 1),
        (1, 1, "old", 1),
        (2, None, "only", 1),
    ]
    df = create_local_table(
        spark, versions, "id int, version int, value string, seen int"
    )
    latest = latest_per_key(df, ["id"], ["version"], summed)
    assert collect_sorted_rows(latest) == [
        (1, 2, None, 3 if summed else 1),
        (2, None, "only", 1),
    ]


@pytest.mark.parametrize(
    "bounds", [[], [3], [-5, 0, 1, 7, 8], range(-8, 8), range(-9, 12, 2)]
)
def test_get_range_index_counts_bounds_below_value(spark, bounds):
    result = spark.range(-10, 10).select(
        "id", positions.get_range_index(F.col("id"), bounds)
    )
    assert collect_sorted_rows(result) == [
        (v, sum(bound < v for bound in bounds)) for v in range(-10, 10)
    ]


def test_ranges_are_balanced_for_skewed_values(spark):
    df = spark.range(200_000).selectExpr("id * id * id AS value")
    bounds = positions.compute_range_bounds(df, "value", 10)
    sizes = df.groupBy(positions.get_range_index(F.col("value"), bounds)).count()
    assert max(size for _, size in collect_sorted_rows(sizes)) < 28_000


def test_with_positions_by_range_matches_with_positions(spark):
    df = spark.range(300).selectExpr(
        "least(id % 5, 2) AS key", "id", "1 + id % 3 AS weight"
    )
    ranged_df = df.withColumn(
        "range", positions.get_range_index(F.col("id"), [-1, 20, 21, 170])
    )
    args = ["key"], "id", F.col("weight")
    columns = "id", "position", "group_size"
    assert collect_sorted_rows(
        positions.with_positions_by_range(ranged_df, *args), *columns
    ) == collect_sorted_rows(positions.with_positions(df, *args), *columns)


def test_copies_are_expanded_across_blocks(spark):
    schema = "key int, item string, position bigint, copies bigint, group_size bigint"
    df = create_local_table(
        spark, [(1, "a", 0, 2, 10), (1, "b", 2, 7, 10), (1, "c", 9, 1, 10)], schema
    )
    packed = blocks.pack_blocks(
        blocks.expand_copies(df, ["key"], 4), ["key"], F.col("item"), "items"
    )
    expected = [(0, list("aabb")), (1, list("bbbb")), (2, list("bc"))]
    assert collect_sorted_rows(packed, "block_no", "items") == expected


def test_exact_median(spark):
    rng = random.Random(5)
    groups = {
        "one": [4],
        "far apart": [-(10**12), 10**12 + 1],
        "ties": [0] * 50 + [1] * 50,
        "odd": [rng.randrange(10**9) for _ in range(501)],
        "even": [rng.randrange(40) for _ in range(300)],
    }
    values = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ]
    medians = quantiles.exact_median(
        create_local_table(spark, values, "name string, v bigint"), ["name"], "v"
    )
    expected = [
        (name, float(statistics.median(group))) for name, group in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(medians), expected)


def test_histogram_percentiles_do_not_interpolate(spark):
    histogram = create_local_table(
        spark, [(0, -3, 25), (0, 5, 74), (0, 90, 1)], "key int, v int, n bigint"
    )
    result = quantiles.histogram_percentiles(
        histogram, ["key"], "v", "n", [25, 26, 99, 100]
    )
    assert collect_sorted_rows(result, "percentile", "v") == [
        (25, -3),
        (26, 5),
        (99, 5),
        (100, 90),
    ]
