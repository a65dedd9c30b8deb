"""Skew-aware joins that use salting to spread hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.small import fits_broadcast, create_local_table

MAX_HOT_KEYS = 100_000
HOT_KEY_ROWS = 50_000
ROWS_PER_SALT = 2_000
PROFILE_FRACTION = 0.002


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], max_rows: float = math.inf
) -> DataFrame | None:
    """Return the keys with too many rows for one task, each with its salt count in ``salts``.

    Row counts are estimated from a sample and only affect partitioning. The result is capped at
    ``MAX_HOT_KEYS`` so it is safe to broadcast; any key beyond the cap has less than
    ``1 / MAX_HOT_KEYS`` of the rows. Returns ``None`` if there are no hot keys. Callers that handle
    hot keys cheaply can lower the threshold with ``max_rows``.
    """
    keys_df = df.select(*key_cols).dropna()
    sample_df = keys_df.sample(fraction=PROFILE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(*key_cols).agg(
        (F.count("*") / PROFILE_FRACTION).alias("key_rows")
    )
    hot_keys_df = counts_df.filter(F.col("key_rows") > min(HOT_KEY_ROWS, max_rows))
    top_keys = hot_keys_df.orderBy(F.desc("key_rows")).take(MAX_HOT_KEYS)
    if not top_keys:
        return None
    max_salts = 8 * get_shuffle_partitions(df)
    salt_counts = [
        (*key, min(math.ceil(count / ROWS_PER_SALT), max_salts))
        for *key, count in top_keys
    ]
    return F.broadcast(
        create_local_table(
            df.sparkSession, salt_counts, f"{keys_df.schema.toDDL()}, salts int"
        )
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``skewed_df``.

    Rows with a hot key are distributed across salt values, and matching rows in ``other_df`` are
    replicated for each salt. Other keys join as usual. If given, ``profile`` is sampled for hot
    keys instead; it should be cheaper to compute and have a similar key distribution.
    """
    hot_keys_df = find_hot_keys(skewed_df if profile is None else profile, join_keys)
    if hot_keys_df is None:
        return skewed_df.join(other_df, list(join_keys), how)
    num_salts = F.coalesce("salts", F.lit(1))
    # The partition ID spreads out exact duplicates and, unlike a random salt, is stable on retry.
    integer_cols = [
        name for name, dtype in skewed_df.dtypes if dtype in ("int", "bigint")
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *integer_cols), num_salts)
    salted_df = skewed_df.join(hot_keys_df, list(join_keys), "left").select(
        *skewed_df.columns, salt.alias("salt")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    replicated_df = other_df.join(hot_keys_df, list(join_keys), "left").select(
        *other_df.columns, exploded_salts
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def two_sided_salted_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join that handles key skew on either side.

    Keys that are hot in ``right_df`` are joined separately, with the sides swapped.
    """
    hot_keys_df = find_hot_keys(right_df, join_keys)
    if hot_keys_df is None:
        return salted_join(left_df, right_df, join_keys)
    remaining_dfs = (
        df.join(hot_keys_df, list(join_keys), "left_anti") for df in (left_df, right_df)
    )
    swapped_hot_dfs = (
        df.join(hot_keys_df, list(join_keys), "left_semi") for df in (right_df, left_df)
    )
    return salted_join(*remaining_dfs, join_keys).unionByName(
        salted_join(*swapped_hot_dfs, join_keys)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized lookup table, or use a salted join if it is too large."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)
