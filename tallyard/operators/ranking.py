"""Ranking, top-k selection and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place(order_cols: Sequence[Column | str], within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number. Intended for small, already aggregated results."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_cols))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``place``.

    Spark also applies the limit in each task before the shuffle, so even a very large group
    shuffles only a few rows per task.
    """
    return df.withColumn("place", place(order_cols, group_cols)).filter(
        F.col("place") <= limit
    )


def draw(
    df: DataFrame, sample_size: int, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows, overall or per group. Input rows must be distinct.

    The sample depends only on the row values and the seed, not on row order or partitioning.
    """
    order_cols = [F.xxhash64(F.lit(seed), *df.columns), *df.columns]
    if per:
        return top_per_group(df, per, order_cols, sample_size).drop("place")
    return df.orderBy(*order_cols).limit(sample_size)


def is_sampled(id_col: Column | str, fraction: float, seed: int) -> Column:
    """Return a hash-based sampling predicate that keeps or drops all rows with the same ID."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the chance must be above 0 and at most 1, not {fraction}")
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) < fraction * 2**53
