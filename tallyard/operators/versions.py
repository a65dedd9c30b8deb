"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import quoted
from tallyard.operators.ranking import top_per_group


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version: Sequence[str],
    summed: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as the lowest.

    Columns in ``summed`` and ``max_cols`` instead hold the sum and maximum across all versions.
    Each task reduces its rows before the shuffle, so a hot key with many versions costs no more
    than any other key.
    """
    if not summed and not max_cols:
        order_cols = [F.desc_nulls_last(name) for name in version]
        return top_per_group(df, key_cols, order_cols, 1).drop("place")
    value_cols = [
        name for name in df.columns if name not in (*key_cols, *summed, *max_cols)
    ]
    aggregated = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version)).alias("latest"),
        *(F.sum(name).alias(name) for name in summed),
        *(F.max(name).alias(name) for name in max_cols),
    )
    return aggregated.select("*", "latest.*").selectExpr(*map(quoted, df.columns))
