"""Deduplicated row counts that avoid shuffling the many rows with no duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter table, which keeps it safe to broadcast.
FILTER_WORDS = 2**21


def with_suspect_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``suspect_id``: the value of ``id_col`` if it may be a duplicate, otherwise null.

    Duplicates are detected using only the ID column and recorded in a Bloom filter. A false
    positive shuffles an extra row in ``count_deduplicated`` but does not affect the counts.
    """
    id_hash = F.xxhash64(id_col)
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(FILTER_WORDS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    duplicates_df = df.groupBy(id_col).count().filter(F.col("count") > 1)
    bloom_filter_df = duplicates_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("filter_word"), "left"
    )
    suspect_id = F.when(F.col("filter_bits").bitwiseAND(bitmask) != 0, F.col(id_col))
    return joined_df.select(*df.columns, suspect_id.alias("suspect_id"))


def count_deduplicated(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count rows per group as ``output_col``, counting each non-null ``suspect_id`` once."""
    counts_df = df.groupBy(*group_cols, "suspect_id").count()
    distinct_count = F.when(F.col("suspect_id").isNull(), F.col("count")).otherwise(1)
    return counts_df.groupBy(*group_cols).agg(F.sum(distinct_count).alias(output_col))
