"""Read and write WARC archives with payload deduplication.

A **capture** is a row of ``page_id``, ``url``, ``date`` (ISO 8601 string in UTC), ``http_head`` and
``payload`` (both binary). Duplicate detection and revisit resolution both join record headers on
the payload digest.
"""

import gzip
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard import files
from tallyard.errors import report_skipped_input
from tallyard.llm.warc_format import RESPONSE, REVISIT, decode_records, encode_record
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.workers import bounded_slices, distribute_library
from tallyard.workspace import materialize

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_BATCH_BYTES = 8 * 2**20
_HEADER_BYTES = 500
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADERS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "payload_digest string, payload_bytes bigint"
)


def pages_to_captures(pages_df: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Convert pages with ``page_id``, ``url`` and ``html`` to UTF-8 captures dated ``date``."""
    return pages_df.select(
        "page_id",
        "url",
        F.lit(date).alias("date"),
        F.lit(None).cast("binary").alias("http_head"),
        F.col("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per capture, with new headers, to ``.warc.gz`` files in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first capture by date and
    ``page_id`` becomes a response and the rest become revisits. A null payload defaults to empty,
    a null ``http_head`` to HTML response headers, and a null URL or date to a placeholder. Rows
    with a null ``page_id`` are dropped. Duplicate rows are all written, as identical records.
    """
    spark = captures_df.sparkSession
    distribute_library(spark)
    filled_df = _fill_capture_defaults(captures_df)
    candidates_df = filled_df.where(F.length("payload") >= min_revisit_bytes)
    headers_df = materialize(
        candidates_df.select("page_id", "url", "date", "payload_digest"), "warc-headers"
    )
    revisits_df = materialize(_find_revisits(headers_df), "revisits")
    records_df = lookup_join(filled_df, revisits_df, headers_df.columns, "left")
    # Spark's text writer commits safely on any file system and writes bytes unchanged. The line
    # separator it appends to each row supplies the trailing zero byte of the gzip member.
    members_df = records_df.mapInArrow(_compress_batches, "member binary")
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    for name in files.list_names(spark, folder):
        files.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from ``path``. Each archive is read by a single task.

    Returns ``record_id``, ``record_type``, ``page_id`` (null in third-party archives), ``url``,
    ``date``, ``payload_digest`` (with its algorithm prefix) and ``payload_bytes``. If ``payloads``
    is true, also returns ``http_head`` and ``payload``. Revisits have a null payload and payload
    size until resolved.
    """
    distribute_library(spark)
    content_ddl = ", http_head binary, payload binary" if payloads else ""
    schema = StructType.fromDDL(_HEADERS_SCHEMA + content_ddl)
    arrow_schema = to_arrow_schema(schema)
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(
        lambda batches: _parse_batches(batches, arrow_schema), schema
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Resolve each revisit to the earliest response with the same payload digest.

    Copies the response's ``payload_bytes`` and ``payload`` (if loaded), and adds its IDs as
    ``refers_to`` and ``refers_to_record``. These columns are null if the response is missing from
    ``records_df``. The two ID columns are always null for responses.
    """
    records_df = materialize(records_df, "warc-records")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    responses_df = records_df.where(F.col("record_type") == RESPONSE)
    revisits_df = records_df.where(F.col("record_type") == REVISIT).drop(*payload_cols)
    revisit_digests_df = materialize(
        revisits_df.select("payload_digest").distinct(), "revisited"
    )
    id_cols = [
        F.col("page_id").alias("refers_to"),
        F.col("record_id").alias("refers_to_record"),
    ]
    first_response = F.min_by(
        F.struct(*payload_cols, *id_cols), F.struct("date", "page_id", "record_id")
    )
    referenced_df = lookup_join(
        responses_df, revisit_digests_df, ["payload_digest"], "left_semi"
    )
    originals_df = referenced_df.groupBy("payload_digest").agg(
        first_response.alias("first")
    )
    resolved_df = salted_join(
        revisits_df,
        originals_df.select("payload_digest", "first.*"),
        ["payload_digest"],
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = True
) -> None:
    """Rewrite the archives at ``input_path``, deduplicating payloads across any number of crawls.

    Revisits with no matching response raise an error if ``strict``, and are otherwise reported and
    dropped.
    """
    records_df = resolve_revisits(read_archives(spark, input_path))
    is_orphan = F.col("payload_bytes").isNull()
    report_skipped_input(
        records_df.where(is_orphan).count(), "revisits without a response", strict
    )
    page_id = F.coalesce("page_id", F.xxhash64("record_id"))
    write_archives(
        records_df.where(~is_orphan).withColumn("page_id", page_id), output_dir
    )


def _fill_capture_defaults(captures_df: DataFrame) -> DataFrame:
    payload = F.coalesce("payload", F.lit(b""))
    default_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload)).cast(
        "binary"
    )
    return captures_df.where(F.col("page_id").isNotNull()).select(
        "page_id",
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce("date", F.lit(UNKNOWN_DATE)).alias("date"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        F.coalesce("http_head", default_header).alias("http_head"),
        payload.alias("payload"),
    )


def _find_revisits(headers_df: DataFrame) -> DataFrame:
    """Return the headers of captures with duplicate payloads, each with its ``original``."""
    capture = F.struct("date", "page_id", "url")
    digests_df = headers_df.groupBy("payload_digest").agg(
        F.min(capture).alias("original"), F.count("*").alias("captures")
    )
    duplicates_df = digests_df.where(F.col("captures") > 1).drop("captures")
    joined_df = salted_join(headers_df, duplicates_df, ["payload_digest"])
    return joined_df.where(capture != F.col("original")).distinct()


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch["payload"]).to_numpy(), _BATCH_BYTES
        ):
            members = [
                _gzip_without_last_byte(encode_record(row))
                for row in batch[chunk].to_pylist()
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Compress ``record`` with gzip and strip the trailing zero byte."""
    member = gzip.compress(record, compresslevel=4, mtime=0)
    # A gzip member ends with the high byte of its uncompressed size. At 16 MiB or more that byte
    # is nonzero, so append an empty member to get a trailing zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for record in decode_records(content.as_py(), path.as_py()):
                rows.append(record)
                buffered_bytes += _HEADER_BYTES + (record["payload_bytes"] or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
