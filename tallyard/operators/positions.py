"""Ordered row positions within groups that are too large to sort in a single task.

Values are range-partitioned into ranges with roughly equal row counts, and each task sorts one
range of one group. Range offsets are derived from the range sizes, only a few numbers per group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal
from tallyard.operators.joins import get_shuffle_partitions

ROWS_PER_RANGE = 2_000_000
_SAMPLE_ROWS_PER_RANGE = 200
_LINEAR_SEARCH_THRESHOLD = 8


def compute_range_bounds(
    df: DataFrame, value: Column | str, num_ranges: int | None = None
) -> list[int]:
    """Return ascending integer bounds that split ``value`` into ranges of similar row count.

    Defaults to one range per shuffle partition, or more if ranges would exceed ``ROWS_PER_RANGE``.
    The bounds are approximate, which affects load balancing but never the results.
    """
    row_count = df.count()
    num_ranges = num_ranges or max(
        get_shuffle_partitions(df), math.ceil(row_count / ROWS_PER_RANGE)
    )
    if row_count == 0 or num_ranges == 1:
        return []
    sample = df.sample(
        fraction=min(1.0, num_ranges * _SAMPLE_ROWS_PER_RANGE / row_count), seed=0
    )
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    [(bounds,)] = sample.agg(
        F.approx_percentile(value, quantiles, 20 * num_ranges)
    ).collect()
    return sorted(set(bounds or []))


def get_range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ``bounds`` below ``value``, using binary search unless the list is short."""
    if len(bounds) <= _LINEAR_SEARCH_THRESHOLD:
        return sum(
            (F.when(value > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
        )
    bounds_array = nested_literal(list(bounds), "array<bigint>")
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    range_index = F.aggregate(
        nested_literal(steps, "array<int>"),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
    # Make the result non-nullable so a join on it does not add a filter that repeats the search.
    return F.coalesce(range_index, F.lit(0))


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight: Column
) -> DataFrame:
    """Add ``position`` (weight of preceding rows) and ``group_size`` (total weight) per group.

    Each group is sorted in a single task, so use this for bounded groups such as histograms.
    """
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.sum(weight).over(running_window) - weight,
            "group_size": F.sum(weight).over(full_window),
        }
    )


def compute_range_offsets(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``range_start``, ``range_size`` and ``group_size`` per group and ``range``."""
    range_sizes = df.groupBy(*group_cols, "range").agg(
        F.sum(weight).alias("range_size")
    )
    offsets = with_positions(range_sizes, group_cols, "range", F.col("range_size"))
    return offsets.withColumnRenamed("position", "range_start")


def with_positions_by_range(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight: Column
) -> DataFrame:
    """Add the same columns as ``with_positions``, for groups of any size.

    ``df`` must have a ``range`` column holding the range index of ``order_col``.
    """
    with_offsets = df.join(
        compute_range_offsets(df, group_cols, weight), [*group_cols, "range"]
    )
    positioned = with_offsets.withColumn(
        "position", position_from_range_start(group_cols, order_col, weight)
    )
    return positioned.drop("range", "range_start", "range_size")


def position_from_range_start(
    group_cols: Sequence[str], order_col: str, weight: Column
) -> Column:
    """Compute a row's position within its group from its ``range`` and ``range_start`` columns."""
    window = Window.partitionBy(*group_cols, "range").orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.col("range_start") + F.sum(weight).over(running_window) - weight
