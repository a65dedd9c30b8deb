"""Exact quantiles computed without shuffling all of a group's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import integer_divide
from tallyard.operators.joins import lookup_join
from tallyard.operators.positions import (
    position_from_range_start,
    compute_range_bounds,
    get_range_index,
    compute_range_offsets,
    with_positions,
)
from tallyard.workspace import materialize


def histogram_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the lowest value whose cumulative weight reaches each ``percentile``, per group.

    ``histogram`` must have one row per group and value. The result also includes ``group_size``.
    """
    positioned = with_positions(histogram, group_cols, value_col, F.col(weight_col))
    exploded = positioned.withColumn("percentile", F.explode(F.lit(list(percentiles))))
    target = integer_divide(F.col("group_size") * F.col("percentile") - 1, F.lit(100))
    percentile_rows = exploded.filter(
        _contains_position(F.col("position"), F.col(weight_col), target)
    )
    return percentile_rows.select(*group_cols, "percentile", value_col, "group_size")


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group of a potentially high-cardinality integer column.

    Row counts per value range identify the one or two ranges containing each group's median, and
    only those are sorted. ``df`` is scanned several times, so it should be materialized.
    """
    non_null = df.select(*group_cols, value_col).dropna()
    with_range = non_null.withColumn(
        "range",
        get_range_index(F.col(value_col), compute_range_bounds(non_null, value_col)),
    )
    offsets = compute_range_offsets(with_range, group_cols, F.lit(1))
    median_ranges = offsets.filter(
        _contains_median(F.col("range_start"), F.col("range_size"))
    )
    candidates = lookup_join(
        with_range, materialize(median_ranges, "middle-ranges"), [*group_cols, "range"]
    )
    value_counts = candidates.groupBy(
        *group_cols, "range", "range_start", "group_size", value_col
    ).count()
    positioned = value_counts.withColumn(
        "position", position_from_range_start(group_cols, value_col, F.col("count"))
    )
    median_rows = positioned.filter(_contains_median(F.col("position"), F.col("count")))
    return median_rows.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def _contains_position(start: Column, size: Column, target: Column) -> Column:
    return (start <= target) & (target < start + size)


def _contains_median(start: Column, size: Column) -> Column:
    lower = F.shiftright(F.col("group_size") - 1, 1)
    upper = F.shiftright(F.col("group_size"), 1)
    return _contains_position(start, size, lower) | _contains_position(
        start, size, upper
    )
