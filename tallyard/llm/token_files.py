"""Parquet storage for a tokenized corpus, with support for random access.

``documents/`` contains one file per shard, sorted by ``doc_id``, with token IDs in an array column.
Small row groups and pages with statistics and page indexes let filters on ``doc_id`` or token
position skip irrelevant pages. Document lengths can be read without scanning the token IDs.
``shards/`` contains one row per shard with its global token offset, and is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.llm.corpus import select_texts_with_id
from tallyard.llm.tokenizing import DocumentEncoder
from tallyard.operators.joins import lookup_join
from tallyard.workers import list_offsets, distribute_library, iter_text_chunks

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, shard_end bigint, ids array<int>"
)
_SHARDS_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, "
    "shard_start bigint"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, compression, row group and page settings for token files.

    ``dictionary`` encoding stores each token ID in as few bits as the row group's vocabulary needs.
    ``delta`` works well when consecutive IDs are close in value; the other columns always use it.
    """

    encoding: str = "dictionary"
    compression: str = "zstd"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return these settings as Spark Parquet writer options."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the tokenized corpus stored in ``folder``."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return each shard's ``doc_id`` range, size and global token offset ``shard_start``."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._positioned(_read_documents(self.spark, self.folder))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``documents()`` filtered and trimmed to the token range ``[start, stop)``."""
        shard_start = F.col("shard_start")
        overlapping_df = self.shards().filter(
            (shard_start < stop) & (shard_start + F.col("tokens") > start)
        )
        shard_info = F.struct("shard", "shard_start")
        [(first, last)] = overlapping_df.agg(
            F.min(shard_info), F.max(shard_info)
        ).collect()
        if first is None or start >= stop:
            return self.documents().filter(F.lit(False))
        shard_id = F.col("shard")
        documents_df = _read_documents(self.spark, self.folder).filter(
            shard_id.between(first.shard, last.shard)
            & (
                (shard_id > first.shard)
                | (F.col("shard_end") > start - first.shard_start)
            )
            & (
                (shard_id < last.shard)
                | (F.col("shard_offset") < stop - last.shard_start)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        untrimmed_df = self._positioned(documents_df)
        return untrimmed_df.withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _positioned(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self.shards().select("shard", "shard_start"), ["shard"]
        ).select(
            "doc_id",
            (F.col("shard_start") + F.col("shard_offset")).alias("start"),
            (F.col("shard_end") - F.col("shard_offset")).alias("n_tokens"),
            "ids",
        )


def write_token_files(
    documents_df: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize documents and write them to a new ``folder``, shuffling and encoding each text once.

    Null or empty text is stored as just the end token ID. Rows with a null ``doc_id`` are dropped.
    Rows with duplicate IDs are all written, ordered by text.
    """
    spark = documents_df.sparkSession
    distribute_library(spark)
    partitioned_df = select_texts_with_id(documents_df).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    sharded_df = sorted_df.withColumn("shard", F.spark_partition_id())
    encoded_df = sharded_df.mapInArrow(
        lambda batches: _encode_shard(batches, encoder), _DOCUMENTS_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{folder}/documents")
    _summarize_shards(_read_documents(spark, folder)).write.parquet(f"{folder}/shards")
    return TokenFiles(spark, folder)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            ids = encoder.encode(texts)
            offsets = token_offset + list_offsets(ids).astype(np.int64)
            keys = batch.slice(row_offset, len(texts))
            yield pa.record_batch(
                [keys["doc_id"], keys["shard"], offsets[:-1], offsets[1:], ids],
                ["doc_id", "shard", "shard_offset", "shard_end", "ids"],
            )
            row_offset = row_offset + len(texts)
            token_offset = offsets[-1]


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")


def _summarize_shards(documents_df: DataFrame) -> DataFrame:
    shards_df = documents_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.max("shard_end").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shards_df.withColumn("shard_start", cumulative_tokens - F.col("tokens"))
