"""Tests for winnowing against a reference implementation with a word-level rolling hash."""

import random

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tallyard.llm.winnowing import Winnower, format_fingerprint, jaccard_similarity
from tallyard.operators.small import create_local_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def reference_fingerprints(text: str | None, k: int, w: int) -> list[tuple[int, int]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    rolling_hash, gram_hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], k) if i >= k else 0)
        )
        if i >= min(k, len(word_hashes)) - 1:
            gram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    fingerprints = {}
    for end in range(max(1, min(w, len(gram_hashes))), len(gram_hashes) + 1):
        position = min(
            reversed(range(max(0, end - w), end)), key=gram_hashes.__getitem__
        )
        fingerprints[position] = gram_hashes[position]
    return list(fingerprints.items())


@pytest.mark.parametrize(
    "winnower", [Winnower(), Winnower(2, 3), Winnower(1, 1)], ids=str
)
def test_fingerprints_match_reference_on_edge_case_and_repetitive_texts(
    spark, winnower
):
    rng = random.Random(1)
    repetitive_texts = [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "la " * 30,
        "la " * 30,
        generate_random_text(30_000, seed=1),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts))
    )
    result_df = winnower.with_fingerprints(documents_df)
    assert [row.fingerprint for row in result_df.collect()] == [
        reference_fingerprints(text, winnower.gram_words, winnower.window)
        for text in texts
    ]
    assert not regex.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_locates_all_shared_passages_of_guaranteed_length(spark):
    winnower = Winnower()
    sources = [generate_random_text(40, seed).split() for seed in range(50)]
    quotes = [" ".join(words[9 : 9 + winnower.guaranteed_words]) for words in sources]
    texts = [
        f"{generate_random_text(n, 100 + n)} {quote} {generate_random_text(20, 200 + n)}"
        for n, quote in enumerate(quotes)
    ]
    passages_df = documents(spark, map(" ".join, sources)).withColumnRenamed(
        "doc_id", "passage_id"
    )
    matches = collect_sorted_rows(
        winnower.locate(passages_df, documents(spark, [*texts, None]))
    )
    assert [row[:2] for row in matches] == [(n, n) for n in range(50)]
    assert all(
        n <= start < end <= n + winnower.guaranteed_words
        for n, _, _, start, end in matches
    )


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    pairs = [("a b c d", "c d e"), ("a", "A!"), ("", None), ("a", "")]
    left, right = (Winnower(1, 1).fingerprint(F.col(name)) for name in "xy")
    pairs_df = create_local_table(spark, pairs, "x string, y string")
    actual = pairs_df.select(
        jaccard_similarity(left, right), format_fingerprint(right)
    ).collect()
    assert [similarity for similarity, _ in actual] == [0.4, 1.0, 1.0, 0.0]
    assert [text for _, text in actual[1:]] == [
        f"0:{xxhash.xxh64_intdigest(b'A', 42):X}",
        "",
        "",
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert Winnower().with_fingerprints(documents(spark, [])).collect() == []
