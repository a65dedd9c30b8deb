"""Similarity self-join that connects all fingerprints within a given Hamming radius.

Fingerprints with the same value in a bit partition form a bucket, which is stored as blocks of
bounded size. Each block probes the buckets within its threshold, and the candidate block pairs are
repartitioned across all tasks for verification. This splits a skewed bucket into many small units
of work. Each task emits a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.bits import BITS, bit_flip_masks, bit_mask
from tallyard.llm.components import EDGE_SCHEMA, reduce_edges
from tallyard.llm.pigeonhole import SearchPlan, choose_partition_count, plan_search
from tallyard.operators.joins import salted_join, get_shuffle_partitions
from tallyard.operators.small import create_local_table
from tallyard.workers import bounded_slices, list_offsets, distribute_library
from tallyard.workspace import materialize

BLOCK_SIZE = 256
_PAIRS_PER_STEP = 500_000
_BUCKET_COLUMNS = ["part", "key", "threshold"]
_BUCKET_SCHEMA = "part bigint, key bigint, threshold bigint"


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, partitions: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect fingerprints within Hamming distance ``radius``.

    The edges yield the same connected components as the full set of matching pairs.
    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values.
    ``partitions`` is the number of bit partitions. It affects only performance, and by default is
    chosen from the row count.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"cannot search a radius of {radius} bits")
    partitions = partitions or choose_partition_count(fingerprints.count(), radius)
    if not (radius + 1) / 3 <= partitions <= BITS:
        raise ValueError(
            f"cannot search a radius of {radius} bits in {partitions} partitions"
        )
    distribute_library(fingerprints.sparkSession)
    plan = plan_search(fingerprints, radius, partitions)
    pairs_df = _build_block_pairs(_blocks(fingerprints, plan), plan)
    repartitioned_df = pairs_df.repartition(
        get_shuffle_partitions(pairs_df), "members", "others"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: reduce_edges(_verify_candidates(batches, radius)), EDGE_SCHEMA
    )


def _blocks(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    bucketed_df = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _assign_buckets(batches, plan),
        f"{_BUCKET_SCHEMA}, fingerprint bigint",
    )
    # Include the fingerprint in the range partitioning key to spread skewed buckets across tasks.
    sort_columns = [*_BUCKET_COLUMNS, "fingerprint"]
    sorted_df = bucketed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    schema = f"{_BUCKET_SCHEMA}, members array<bigint>, in_all bigint, in_any bigint"
    return materialize(
        sorted_df.mapInArrow(_split_into_blocks, schema), "fingerprint-blocks"
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for partition_idx, thresholds in enumerate(plan.thresholds(values)):
            keys = values & bit_mask(plan.partitions[partition_idx].bits)
            columns = [np.full(len(values), partition_idx), keys, thresholds, values]
            yield pa.record_batch(columns, [*_BUCKET_COLUMNS, "fingerprint"])


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        buckets = np.stack([batch[name] for name in _BUCKET_COLUMNS])
        is_block_start = np.arange(len(values)) % BLOCK_SIZE == 0
        is_block_start[1:] |= (buckets[:, 1:] != buckets[:, :-1]).any(axis=0)
        starts = np.flatnonzero(is_block_start)
        members = pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        )
        masks = [
            np.bitwise_and.reduceat(values, starts),
            np.bitwise_or.reduceat(values, starts),
        ]
        column_names = [*_BUCKET_COLUMNS, "members", "in_all", "in_any"]
        yield pa.record_batch(
            [*buckets[:, starts].copy(), members, *masks], column_names
        )


def _build_block_pairs(blocks: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the candidate block pairs (``members``, ``others``) that may contain a match."""
    flip_rows = [
        (partition_idx, threshold, flip_mask)
        for partition_idx, partition in enumerate(plan.partitions)
        for threshold in range(plan.highest_threshold + 1)
        for flip_mask in bit_flip_masks(partition.bits, threshold)
    ]
    flips_df = create_local_table(
        blocks.sparkSession, flip_rows, "part bigint, threshold bigint, flip bigint"
    )
    expanded_df = blocks.join(F.broadcast(flips_df), ["part", "threshold"])
    probes_df = expanded_df.selectExpr(
        "part", "key ^ flip AS key", "members", "in_all", "in_any"
    )
    index_df = blocks.select(
        "part", "key", F.struct("members", "in_all", "in_any").alias("other")
    )
    # Every fingerprint finds all its neighbours, so it only needs to check the larger ones. Bits
    # that are constant within each block but differ between the two bound the distance from below.
    candidates_df = salted_join(probes_df, index_df, ["part", "key"]).filter(
        "members[0] < element_at(other.members, -1) "
        f"AND bit_count((in_all & ~other.in_any) | (other.in_all & ~in_any)) <= {plan.radius}"
    )
    return candidates_df.select("members", F.col("other.members").alias("others"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        members, others = (
            batch[name].flatten().to_numpy() for name in ("members", "others")
        )
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(list_offsets(batch["members"]))
        )
        offsets = list_offsets(batch["others"])
        candidate_starts = offsets[row_indices]
        candidate_counts = np.diff(offsets)[row_indices]
        for chunk in bounded_slices(candidate_counts, _PAIRS_PER_STEP):
            counts = candidate_counts[chunk]
            a = np.repeat(members[chunk], counts)
            shifts = np.repeat(
                candidate_starts[chunk] - (np.cumsum(counts) - counts), counts
            )
            b = others[np.arange(len(a)) + shifts]
            is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= radius)
            yield np.stack([a[is_match], b[is_match]])
