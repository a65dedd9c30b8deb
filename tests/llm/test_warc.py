"""Round-trip and byte-level tests for WARC archives, using synthetic pages and corruption."""

import gzip
import hashlib
import re
import zlib

import pytest

from tallyard import InputError
from tallyard.llm import queries, warc
from tallyard.llm.corpus import SCHEMAS
from tallyard.llm.warc_format import decode_records
from tallyard.operators.small import create_local_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" + "\u00e9" * 40
EDGE_CASE_PAGES = [
    (5, "http://a/\r\nWARC-Type: revisit", WARC_LIKE_TEXT),
    (-3, None, WARC_LIKE_TEXT),
    *((page_id, f"http://copy/{page_id}", "x" * 100) for page_id in range(100, 160)),
    *((page_id, "http://short", "x" * 99) for page_id in (7, 8)),
    (9, "", None),
    (10, "http://\u00e4/", ""),
    (11, "http://http", "HTTP/1.1 200 OK\r\n\r\nbody"),
]


def pages(spark, rows):
    return create_local_table(spark, rows, SCHEMAS["pages"])


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def make_external_record(
    record_type: str, number: int, block: bytes, digest: str = "sha1:MADEUP"
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 202{number}-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n http://site/{number}\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_archived_sample_pages_match_sql(spark, sample_dir):
    archived_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(archived_df, queries.ARCHIVED_PAGES_SQL, sample_dir)


def test_edge_case_pages_and_skewed_payloads_match_sql(spark, tmp_path, as_if_huge):
    pages(spark, EDGE_CASE_PAGES).toPandas().to_parquet(tmp_path / "pages.parquet")
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(archived_df, queries.ARCHIVED_PAGES_SQL, str(tmp_path))


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    page_rows = [*EDGE_CASE_PAGES, *EDGE_CASE_PAGES[:2]]
    pages_df = with_conflicting_columns(
        pages(spark, [*page_rows, (None, "http://no-id", "x")])
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df), f"{tmp_path}/out", records_per_file=5
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    expected = sorted(
        (page_id, (html or "").encode()) for page_id, _, html in page_rows
    )
    assert collect_sorted_rows(records_df, "page_id", "payload") == expected

    archives = [
        split_gzip_members(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert sum(map(len, archives)) == len(page_rows) and max(map(len, archives)) == 5
    headers = []
    for member in (member for archive in archives for member in archive):
        raw_header, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.S
        ).groups()
        headers.append(
            dict(line.split(": ") for line in raw_header.decode().split("\r\n"))
        )
        assert headers[-1]["Content-Length"] == str(len(block))
        assert (
            headers[-1]["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    page_id_by_record_id = {
        header["WARC-Record-ID"]: header["WARC-Page-ID"] for header in headers
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert {page_id_by_record_id[header["WARC-Refers-To"]] for header in revisits} == {
        "-3",
        "100",
    }


def test_supports_records_larger_than_16_mib(spark, tmp_path):
    pages_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id",
        "'http://big' AS url",
        "repeat('x', int(17e6 * (1 - id))) AS html",
    )
    warc.write_archives(warc.pages_to_captures(pages_df), f"{tmp_path}/out")
    headers_df = warc.read_archives(spark, f"{tmp_path}/out", payloads=False)
    assert collect_sorted_rows(headers_df, "page_id", "payload_bytes") == [
        (0, 17_000_000),
        (1, 0),
    ]


def test_deduplicates_external_archives(spark, tmp_path):
    http_head = b"HTTP/1.0 200 OK\r\nContent-Type: image/png\r\n\r\n"
    image = bytes(range(256))
    archive_a = make_external_record("warcinfo", 0, b"about") + make_external_record(
        "response", 2, http_head + image
    )
    archive_b = make_external_record("revisit", 3, http_head) + make_external_record(
        "response", 1, http_head + image
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        archive_a + make_external_record("revisit", 4, b"", "sha1:LOST")
    )
    (tmp_path / "in/b.warc.gz").write_bytes(gzip.compress(archive_b))
    with pytest.raises(InputError, match="1 revisits without a response"):
        warc.deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    warc.deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=False)
    deduplicated_df = warc.read_archives(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(
        deduplicated_df, "url", "record_type", "http_head", "payload"
    ) == [
        ("http://site/1", "response", http_head, image),
        ("http://site/2", "revisit", http_head, None),
        ("http://site/3", "revisit", http_head, None),
    ]


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-9], lambda data: gzip.compress(data)[:-9], bytes.lower],
)
def test_corrupt_archive_raises(damage):
    with pytest.raises(InputError, match="a.warc is not a whole WARC archive"):
        list(
            decode_records(
                damage(make_external_record("response", 1, b"0123456789")), "a.warc"
            )
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
