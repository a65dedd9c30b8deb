"""Packing of documents into training sequences with little padding and no unnecessary splits.

Each task packs a group of pieces using best-fit decreasing. Nearly full bins are finalized.
Underfull bins become the items of another best-fit round at the next level of a merge tree, which
combines several groups. Packing uses only lengths; token ids are shuffled once, when the sequences
are assembled.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import select_texts_with_id, materialize_text_scan
from tallyard.llm.tokenizing import DocumentEncoder, ids_to_bytes
from tallyard.workers import list_offsets, distribute_library, iter_text_chunks
from tallyard.workspace import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
# A sequence id encodes the tree level, group and bin, from most to least significant bits.
_LEVEL_SHIFT, _GROUP_SHIFT = 56, 24


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each task packs about ``group_size`` items, and ``fan_in`` groups are merged at the next level.
    A bin is finalized once its fill ratio reaches ``nearly_full``.
    """

    capacity: int = 4096
    group_size: int = 50_000
    fan_in: int = 16
    nearly_full: float = 0.99

    def __post_init__(self):
        fits_id_bits = 0 < 2 * self.group_size < 2**_GROUP_SHIFT
        if self.capacity < 1 or self.fan_in < 2 or not fits_id_bits:
            raise ValueError(f"cannot pack with {self}")

    def cut(self, documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
        """Tokenize documents, splitting those over ``capacity`` into full pieces and a remainder.

        Each row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
        ``length``, its token ``ids`` as little-endian uint32 values, and their ``ids_crc32``.
        A null or empty text yields only the end token. Rows with a null ``doc_id`` are dropped.
        """
        distribute_library(documents.sparkSession)
        pieces_df = select_texts_with_id(documents).mapInArrow(
            lambda batches: _encode_and_split_batches(batches, encoder, self.capacity),
            "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        )
        return pieces_df.withColumn("ids_crc32", F.crc32("ids"))

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, dropping ``ids``.

        Pieces are deduplicated first. Ties in length are broken by document order, so the result
        does not depend on the order or partitioning of the input.
        """
        distribute_library(pieces.sparkSession)
        items_df = materialize_text_scan(
            pieces.select(*_PIECE_COLUMNS).distinct(), "pieces"
        )
        num_groups = self._groups_for(items_df)
        levels = [self._pack_level(items_df, num_groups, level=0)]
        while num_groups > 1:
            num_groups = math.ceil(num_groups / self.fan_in)
            items_df = materialize(self._underfull_bins(levels[-1]), "underfull-bins")
            # If many bins remain underfull, this level needs more groups than the fan-in implies.
            required_groups = max(num_groups, self._groups_for(items_df))
            levels.append(self._pack_level(items_df, required_groups, len(levels)))
        placements_df = levels.pop()
        while levels:
            placements_df = _resolve_placements(levels.pop(), placements_df)
        return placements_df

    def sequences(self, documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
        """Return a row per sequence: ``sequence_id``, ``length``, ordered ``pieces``, ``ids``."""
        pieces_df = materialize_text_scan(
            self.cut(documents, encoder), "encoded-pieces"
        )
        placements_df = pieces_df.dropDuplicates(_PIECE_COLUMNS).join(
            self.place(pieces_df), _PIECE_COLUMNS
        )
        piece_struct = F.struct("offset", "doc_id", "piece", "length", "ids")
        sequences_df = placements_df.groupBy("sequence_id").agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        )
        return sequences_df.withColumns(
            {
                "pieces": F.transform("pieces", lambda piece: piece.dropFields("ids")),
                "ids": F.aggregate(
                    "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ),
            }
        )

    def _groups_for(self, items: DataFrame) -> int:
        return max(1, math.ceil(items.count() / self.group_size))

    def _pack_level(self, items: DataFrame, num_groups: int, level: int) -> DataFrame:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in items.columns),
        ]

        def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            group = group.drop_columns("group").sort_by(sort_keys)
            bin_ids, offsets = pack_best_fit(group["length"].to_pylist(), self.capacity)
            base_id = level << _LEVEL_SHIFT | key[0].as_py() << _GROUP_SHIFT
            placements = group.append_column(
                "sequence_id", pa.array(base_id + np.array(bin_ids))
            )
            return placements.append_column("offset", pa.array(offsets, pa.int64()))

        grouped_df = items.withColumn(
            "group", F.pmod(F.xxhash64(*items.columns), F.lit(num_groups))
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in items.dtypes)
        placements_df = grouped_df.groupBy("group").applyInArrow(
            pack_group, f"{schema}, sequence_id bigint, offset bigint"
        )
        return materialize(placements_df, "placements")

    def _underfull_bins(self, placements: DataFrame) -> DataFrame:
        grouped_by_bin = placements.groupBy(F.col("sequence_id").alias("bin"))
        bins_df = grouped_by_bin.agg(F.sum("length").alias("length"))
        return bins_df.filter(F.col("length") < self.nearly_full * self.capacity)


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return bin ids and offsets."""
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths:
        idx = bisect.bisect_left(free_capacities, length)
        if idx == len(free_capacities):
            bin_id = num_bins
            free_capacity = capacity
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[idx]
        if not bins_by_free_capacity[free_capacity - length]:
            bisect.insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_capacity)
    return bin_ids, offsets


def _resolve_placements(placements: DataFrame, bin_placements: DataFrame) -> DataFrame:
    """Resolve each item's final sequence and offset from its bin's placement at the next level."""
    mapping_df = bin_placements.selectExpr(
        "bin AS sequence_id", "sequence_id AS target", "offset AS shift"
    )
    resolved_df = placements.join(mapping_df, "sequence_id", "left").withColumns(
        {
            "sequence_id": F.coalesce("target", "sequence_id"),
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
        }
    )
    return resolved_df.select(*placements.columns)


def _encode_and_split_batches(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            yield _split_into_pieces(
                batch["doc_id"].slice(row_offset, len(texts)),
                encoder.encode(texts),
                capacity,
            )
            row_offset += len(texts)
            # Workers are reused across tasks and would otherwise hold encoding buffers forever.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    offsets = list_offsets(token_ids)
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, offsets[-1]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": ids_to_bytes(
                pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), token_ids.flatten()
                )
            ),
        }
    )
