"""Store long sorted lists as blocks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import evaluate_once
from tallyard.functions.numbers import integer_divide
from tallyard.operators.joins import get_shuffle_partitions
from tallyard.operators.positions import compute_range_offsets

BLOCK_SIZE = 1000


def get_block_number(position: Column, block_size: int) -> Column:
    """Return the zero-based number of the block that contains ``position``."""
    if block_size < 1:
        raise ValueError(f"the block size must be at least 1, not {block_size}")
    return integer_divide(position, F.lit(block_size)).cast("int")


def expand_copies(
    df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Explode rows with a ``position`` and a ``copies`` count into one row per copy.

    Adds ``block_no`` to each row. Rows are exploded after repartitioning by block, so even a row
    with billions of copies is expanded in parallel.
    """
    start, size = F.col("position"), F.col("copies")
    blocks_df = df.withColumn(
        "block_no", _explode_block_numbers(start, size, block_size)
    )
    partitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df), *group_cols, "block_no"
    )
    _, overlap_size = _block_overlap(start, size, block_size)
    exploded_copies = F.explode(F.array_repeat(F.lit(1), overlap_size))
    return partitioned_df.withColumn("copy", exploded_copies).drop("copy", "copies")


def pack_blocks(
    df: DataFrame, group_cols: Sequence[str], entry: Column, output_col: str
) -> DataFrame:
    """Collect the entries of each group and ``block_no`` into a sorted array in ``output_col``."""
    entries = F.sort_array(F.collect_list(entry)).alias(output_col)
    return df.groupBy(*group_cols, "block_no", "group_size").agg(entries)


def split_runs_into_blocks(
    runs_df: DataFrame, group_cols: Sequence[str], array_col: str, block_size: int
) -> DataFrame:
    """Split one sorted ``array_col`` per group and ``range`` into blocks, as in ``pack_blocks``.

    Arrays are sliced at block boundaries and shuffled as slices rather than individual entries.
    """
    with_offsets_df = runs_df.join(
        compute_range_offsets(runs_df, group_cols, F.size(array_col)),
        [*group_cols, "range"],
    )
    start = F.col("range_start")
    size = F.col("range_size")
    blocks_df = with_offsets_df.withColumn(
        "block_no", _explode_block_numbers(start, size, block_size)
    )
    offset, overlap_size = _block_overlap(start, size, block_size)
    slices_df = blocks_df.withColumn(
        array_col, evaluate_once(F.slice(array_col, offset + 1, overlap_size))
    )
    entries = F.flatten(F.sort_array(F.collect_list(array_col))).alias(array_col)
    return slices_df.groupBy(*group_cols, "block_no", "group_size").agg(entries)


def _explode_block_numbers(start: Column, size: Column, block_size: int) -> Column:
    """Generate the number of each block that overlaps the range ``[start, start + size)``."""
    first_block = get_block_number(start, block_size)
    last_block = get_block_number(start + size - 1, block_size)
    return F.explode(F.sequence(first_block, last_block))


def _block_overlap(
    start: Column, size: Column, block_size: int
) -> tuple[Column, Column]:
    """Return the offset from ``start`` and the length of a range's overlap with the row's block."""
    block_start = F.col("block_no").cast("bigint") * block_size
    overlap_start = F.greatest(start, block_start)
    overlap_end = F.least(start + size, block_start + block_size)
    return (overlap_start - start).cast("int"), (overlap_end - overlap_start).cast(
        "int"
    )
