"""Test encoding against the reference tokenizer, and token file round trips and metadata."""

import itertools
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm import queries
from tallyard.llm.token_files import TokenFileLayout, write_token_files
from tallyard.llm.tokenizing import DocumentEncoder, tokenizer_path
from tallyard.llm.word_cache import WordCache
from tallyard.session import settings as session_settings
from tallyard.workers import iter_text_chunks
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
    with_conflicting_columns,
)

fragments = st.one_of(
    st.sampled_from(
        [" ", "'s", "'T", "<|endoftext|>", "\u0301", "\u030c", "Ab", ".", "\n"]
    ),
    st.characters(max_codepoint=0x17F),
    st.characters(codec="utf-8"),
)


@pytest.fixture
def several_shards(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_encodes_full_texts_when_tokens_contain_spaces():
    path = tokenizer_path("byte_bpe_50k.json")
    texts = list(EDGE_CASE_TEXTS[1:])
    expected = [
        [*encoding.ids, 7] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert (
        DocumentEncoder.from_file(path, 7).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_full_cache_evicts_words_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr("tallyard.llm.word_cache.CACHE_BYTES", 30)
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)), pa.int32()
    )
    for words in (["a", "bb", "a"], ["bb", "ccc", "dddd"], ["a", "ccc"]):
        assert cache.values_of(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "a"]


def test_chunks_cover_all_texts_in_order(monkeypatch):
    monkeypatch.setattr("tallyard.workers.TEXT_SLICE_BYTES", 4)
    chunks = iter_text_chunks(pa.array(["ab", None, "cdefghijk", "l", "mnop"]))
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", "", "cdefghijk"],
        ["l"],
        ["mnop"],
    ]


def test_sample_round_trips_with_correct_offsets_and_checksums(
    spark, sample_dir, library_ids, several_shards
):
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = library_ids(text)
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == expected


def test_reads_back_edge_case_rows_and_token_ranges(
    spark, tmp_path, encoder, library_ids, several_shards
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(30_000, seed=1),
        "b",
        "a",
        "a",
        "no id",
    ]
    ids = [*range(0, -len(texts) + 4, -1), 2**62, 2**62, 2**62, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    token_files = write_token_files(docs_df, encoder, str(tmp_path))
    expected = [
        library_ids(text) for _, text in sorted(zip(ids[:-1], texts[:-1], strict=True))
    ]
    assert [
        row.ids for row in token_files.documents().orderBy("start").collect()
    ] == expected
    token_stream = list(itertools.chain(*expected))
    for start, stop in (
        (0, 1),
        (5, len(token_stream) - 3),
        (len(token_stream) - 1, 10**12),
        (9, 9),
    ):
        chunks = collect_sorted_rows(
            token_files.token_range(start, stop), "start", "ids"
        )
        assert [token for _, chunk in chunks for token in chunk] == token_stream[
            start:stop
        ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(shard_end,5)" in get_physical_plan(
            token_files.token_range(5, 9)
        )
        assert "ids" not in get_physical_plan(
            token_files.documents().select("doc_id", "start", "n_tokens")
        )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_use_configured_layout_and_are_sorted_by_doc_id(
    spark, tmp_path, encoder, several_shards, encoding, stored_as
):
    docs_df = documents(
        spark,
        [generate_random_text(60, seed % 9) for seed in range(2_000)],
        range(2_000, 0, -1),
    )
    layout = TokenFileLayout(encoding, "none", row_group_bytes=20_000, page_bytes=4_000)
    write_token_files(docs_df, encoder, str(tmp_path), layout)
    shards = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    doc_ids = [
        doc_id for shard in shards for doc_id in shard.read()["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(1, 2_001))
    assert len(shards) > 1 and shards[0].num_row_groups > 1
    ids_column = shards[0].metadata.row_group(0).column(4)
    assert (
        stored_as in ids_column.encodings
        and ids_column.has_offset_index
        and ids_column.has_column_index
    )


def test_handles_empty_corpus(spark, tmp_path, encoder):
    token_files = write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert (
        token_files.documents().collect()
        == token_files.token_range(0, 5).collect()
        == []
    )
