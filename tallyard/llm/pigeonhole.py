"""Plan a Hamming distance search over 64-bit fingerprints by the generalized pigeonhole principle.

Split the bits into partitions and give partition i a threshold t(i) >= -1 such that all t(i) + 1
sum to radius + 1. Two fingerprints within the radius then differ by at most t(i) bits in some
partition. Any such allocation is correct, so each fingerprint uses its cheapest one. Grouping
correlated bits maximizes the cost differences between partitions.
See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.bits import BITS, bit_flip_masks, bit_mask

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 50
_HISTOGRAM_BITS = 11
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint ``bits`` and the distribution of their values.

    ``histograms`` holds value counts for each chunk of the bits. ``crowding`` holds bucket counts
    for a hash of all the partition's bits.
    """

    bits: tuple[int, ...]
    histograms: np.ndarray
    crowding: np.ndarray

    def costs(self, fingerprints: np.ndarray, max_threshold: int) -> np.ndarray:
        """Estimate probe + candidate cost per fingerprint at thresholds -1 to ``max_threshold``."""
        n_fingerprints = self.crowding.sum()
        distance_counts = np.zeros((len(fingerprints), max_threshold + 1))
        distance_counts[:, 0] = n_fingerprints
        # Assume the chunks are independent and convolve their distance distributions.
        for chunk, histogram in zip(
            _chunk_bits(self.bits), self.histograms, strict=True
        ):
            values = _gather_bits(fingerprints, chunk)
            previous_counts = distance_counts
            distance_counts = np.zeros_like(previous_counts)
            for mask in bit_flip_masks(range(len(chunk)), max_threshold):
                fraction = histogram[values ^ mask, None] / n_fingerprints
                distance = mask.bit_count()
                distance_counts[:, distance:] += (
                    fraction * previous_counts[:, : max_threshold + 1 - distance]
                )
        # Near-duplicate clusters break that assumption and show up as oversized hash buckets.
        excess = (
            self.crowding[_hash_bits(fingerprints, self.bits)]
            - 2 * self.crowding.mean()
        )
        distance_counts[:, 0] = np.maximum(distance_counts[:, 0], excess)
        probes = np.array(
            [math.comb(len(self.bits), n_flips) for n_flips in range(max_threshold + 1)]
        )
        return np.pad(
            np.cumsum(distance_counts + PROBE_COST * probes, axis=1), [(0, 0), (1, 0)]
        )


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions used to find fingerprints within Hamming distance ``radius``."""

    radius: int
    partitions: tuple[BitPartition, ...]

    @property
    def highest_threshold(self) -> int:
        """The threshold cap: one above an even allocation, as higher ones need too many probes."""
        return min(self.radius, math.ceil((self.radius + 1) / len(self.partitions)))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds by partition (rows) and fingerprint (columns)."""
        costs = [
            partition.costs(fingerprints, self.highest_threshold)
            for partition in self.partitions
        ]
        return find_min_cost_allocation(costs, self.radius + 1) - 1


def choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Choose the number of bit partitions for searching ``n_fingerprints`` fingerprints.

    The count is capped where thresholds of about 1 suffice. Fewer, wider partitions need more
    probes, but keep buckets nearly empty even with billions of fingerprints.
    """

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        allocations = ((radius + 1 + i) // partitions for i in range(partitions))
        probes = sum(
            math.comb(width, n_flips)
            for units in allocations
            for n_flips in range(units)
        )
        return probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(math.ceil((radius + 1) / 3), radius // 2 + 2), key=estimate_cost)


def plan_search(fingerprints: DataFrame, radius: int, partitions: int) -> SearchPlan:
    """Build a search plan from a few thousand counts aggregated over all ``fingerprint`` values."""
    groups = group_correlated_bits(
        _sum_batch_counts(fingerprints, _bit_pair_counts), partitions
    )
    chunks = [chunk for bits in groups for chunk in _chunk_bits(bits)]

    def build_histograms(values: np.ndarray) -> np.ndarray:
        buckets = [_gather_bits(values, chunk) for chunk in chunks] + [
            _hash_bits(values, bits) for bits in groups
        ]
        return np.stack(
            [np.bincount(row, minlength=2**_HISTOGRAM_BITS) for row in buckets]
        )

    counts = _sum_batch_counts(fingerprints, build_histograms)
    bit_partitions = (
        BitPartition(
            bits,
            counts[[chunks.index(chunk) for chunk in _chunk_bits(bits)]],
            hash_counts,
        )
        for bits, hash_counts in zip(groups, counts[len(chunks) :], strict=True)
    )
    return SearchPlan(radius, tuple(bit_partitions))


def group_correlated_bits(
    pair_counts: np.ndarray, partitions: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    ``pair_counts`` is the co-occurrence matrix of set bits, with an extra last bit always set.
    """
    joint_prob = pair_counts / max(1, pair_counts[-1, -1])
    covariance = (joint_prob - np.outer(joint_prob[-1], joint_prob[-1]))[:BITS, :BITS]
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining in range(partitions, 0, -1):
        size = math.ceil(len(unassigned) / remaining)
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def find_min_cost_allocation(costs: Sequence[np.ndarray], units: int) -> np.ndarray:
    """Allocate ``units`` at minimum cost by dynamic programming, vectorized over cases.

    ``costs[i][case, n]`` is the cost of allocating n units to i. The result has one row per i.
    """
    cases = np.arange(len(costs[0]))
    min_cost = np.full((len(cases), units + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((cost.shape[1], *min_cost.shape), np.inf)
        for allocated, option in enumerate(options):
            option[:, allocated:] = (
                min_cost[:, : units + 1 - allocated] + cost[:, allocated, None]
            )
        min_cost = options.min(axis=0)
        choices.append(options.argmin(axis=0))
    remaining = np.full(len(cases), units)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[cases, remaining])
        remaining = remaining - allocations[-1]
    return np.stack(allocations[::-1])


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of ``count_fn`` over all batches. It must return a fixed-shape array."""
    zeros = count_fn(np.empty(0, np.int64))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), zeros
        ).ravel()
        yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_batches, "cell bigint, count bigint"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    total = zeros.copy()
    total.flat[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return total


def _bit_pair_counts(fingerprints: np.ndarray) -> np.ndarray:
    bits = np.ones((len(fingerprints), BITS + 1))
    bits[:, :BITS] = fingerprints[:, None] >> np.arange(BITS) & 1
    return (bits.T @ bits).astype(np.int64)


def _chunk_bits(bits: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return itertools.batched(bits, _HISTOGRAM_BITS)


def _gather_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into a small integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _hash_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Map the given bits of each fingerprint to a histogram bucket by multiplicative hashing."""
    mixed = (fingerprints & bit_mask(bits)).view(np.uint64) * _GOLDEN_RATIO_MULTIPLIER
    return (mixed >> (BITS - _HISTOGRAM_BITS)).view(np.int64)
