"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.bits import BITS
from tallyard.llm.components import with_connected_components
from tallyard.llm.corpus import (
    select_texts_with_id,
    materialize_text_scan,
    filter_to_ids,
    exclude_ids,
)
from tallyard.llm.hamming_join import find_spanning_edges
from tallyard.operators.joins import salted_join
from tallyard.workers import distribute_library
from tallyard.workspace import materialize

HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text: the bitwise majority of shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = (
        itertools.islice(words, idx, None)
        for idx in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. The search is exact and runs on
    deduplicated fingerprints. Null, empty and blank texts have fingerprint 0, so they share a
    group. Rows with a null id are dropped; duplicate rows are preserved. ``partitions`` tunes the
    search; see ``find_spanning_edges``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    distribute_library(documents.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    hashed_df = select_texts_with_id(documents).select(
        "doc_id", simhash_udf("text").alias("fingerprint")
    )
    fingerprints_df = materialize_text_scan(hashed_df, "simhashes")
    min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df = materialize(min_ids_df, "distinct-simhashes")
    edges_df = find_spanning_edges(distinct_df, max_distance, partitions)
    components_df = materialize(
        with_connected_components(distinct_df, "fingerprint", edges_df), "components"
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = salted_join(components_df, component_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, groups_df, ["fingerprint"]).select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. If several rows share a retained id, one row with the maximum
    ``text`` value is kept.
    """
    groups_df = near_duplicate_groups(
        documents, shingle_words, max_distance, partitions
    )
    flags_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        (F.count("*") > 1).alias("repeats"),
    )
    duplicates_df = materialize(flags_df.filter("repeats OR NOT stays"), "duplicates")
    unique_df = exclude_ids(documents, duplicates_df)
    repeated_ids_df = duplicates_df.filter("stays")
    if repeated_ids_df.isEmpty():
        return unique_df
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_df.union(
        filter_to_ids(documents, repeated_ids_df)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
