"""Test PII detection and redaction. All addresses, numbers and handles here are synthetic."""

import hashlib
import re
import sys
from collections import defaultdict
from unittest.mock import Mock

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import identifiers, queries
from tallyard.llm.identifiers import (
    find_base_spans,
    fillers,
    get_lookup_word,
    mentions,
    find_phrases,
)
from tallyard.llm.personal_data import BootstrapConfig, find_personal_data
from tallyard.operators.small import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def redact_texts(spark, texts, **options) -> list[str]:
    redacted_df = find_personal_data(documents(spark, texts), **options).redacted()
    return [text for _, text in collect_sorted_rows(redacted_df)]


PII_FRAGMENTS = [
    *"a_@.+-( )09é",
    "1.2.3.4",
    "256",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555 010 0199",
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_base_spans(text)) == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    runs = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        "0" * 9_000 + "1.2.3.4",
        "+1" + "(" * 500_000,
    ]
    assert [mention.kind for mention in mentions(" x ".join(runs))].count("ip") == 1


def test_skips_regex_search_on_ordinary_text(monkeypatch):
    token_spy = Mock(wraps=identifiers._TOKEN)
    email_spy = Mock(wraps=identifiers._EMAIL)
    monkeypatch.setattr(identifiers, "_TOKEN", token_spy)
    monkeypatch.setattr(identifiers, "_EMAIL", email_spy)
    [mention] = mentions("Ask ann, or ask zoé. " * 1_000 + "\nmail a@b.c")
    assert mention == ("email", 21_006, 21_011, "a@b.c", ["mail _"])
    assert (
        sum(
            len(call.args[0])
            for call in [*token_spy.method_calls, *email_spy.method_calls]
        )
        < 100
    )


def test_only_first_words_of_indexed_patterns_trigger_lookups():
    lookups = []

    class RecordingSet(set):
        def __contains__(self, pattern):
            lookups.append(pattern)
            return super().__contains__(pattern)

    pattern_index = {"ask": RecordingSet({("ask", "_", "now")})}
    matches = fillers(
        "one of many words " * 1_000 + "ask Ann O'Neil now", pattern_index
    )
    assert list(matches) == [(("ask", "_", "now"), "ann o neil")]
    assert len(lookups) == 4


def test_letters_are_token_characters_and_lowercasing_preserves_token_boundaries():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    word_chars = regex.sub(r"\W+", "", all_chars)
    non_word_chars = regex.sub(r"\w+", "", all_chars)
    assert not any(map(str.isalpha, non_word_chars))
    assert non_word_chars.lower() == non_word_chars and not regex.search(
        r"\W", word_chars.lower()
    )


TEXT_FRAGMENTS = [
    *"aA_.,!'-/()7éΣİ中\U0001f600\n\t\u00a0  ",
    ", ",
    ". ",
    "the ",
    "Ann ",
    "AB12 ",
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_tokens_match_full_text_regex_scan(text):
    tokens = regex.finditer(r"[\w@+][\w.@+/-]*(?<![./-])", text)
    actual = [
        (mention.start, mention.end, mention.value)
        for mention in find_phrases(text, [1], set)
    ]
    assert actual == [(*token.span(), token[0].lower()) for token in tokens]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, *PII_FRAGMENTS]), max_size=30).map(
        "".join
    )
)
def test_indexed_pattern_lookup_matches_full_enumeration(text):
    all_fillers = sorted(fillers(text))
    pattern_index = defaultdict(set)
    for pattern, _ in all_fillers[::3]:
        pattern_index[get_lookup_word(pattern)].add(pattern)
    selected = set().union(*pattern_index.values())
    assert sorted(fillers(text, pattern_index)) == [
        row for row in all_fillers if row[0] in selected
    ]


def test_learns_patterns_among_edge_case_rows_without_crossing_lines(spark):
    redactions = {f"é contact u{n}@example.com": "é contact [EMAIL]" for n in range(6)}
    redactions["\U0001f600\ncontact zed"] = "\U0001f600\ncontact [IDENTIFIER]"
    texts = [
        None,
        "contact",
        "contact\nann",
        "",
        ", . ",
        "+1 555\n010 0199",
        *redactions,
        *redactions,
    ]
    ids = [None, 1, 1, 2, None, *[3] * (len(texts) - 5)]
    result = find_personal_data(documents(spark, texts, ids).coalesce(1))
    expected_df = documents(spark, [redactions.get(text, text) for text in texts], ids)
    assert collect_sorted_rows(result.redacted()) == collect_sorted_rows(expected_df)


def test_sample_report_matches_reference_spans(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    report_df = queries.personal_data_report(spark, sample_dir)
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", reported_spans) == expected
        )


def test_confidence_propagates_from_seeds_across_two_patterns(spark):
    seed_texts = [f"reach me at user{n}@example.com" for n in range(40)]
    first_hop = [f"Reach me at: @handle_{n}" for n in range(6)]
    second_hop = [f"my login is @HANDLE_{n}." for n in range(6)]
    unrelated = [f"order number X{n}00421" for n in range(20)] + [
        "order number 10.0.0.1"
    ] * 50
    texts = [
        *seed_texts,
        *first_hop,
        *second_hop,
        *unrelated,
        "my login is zed-4711",
        "ask zed-4711",
    ]
    redacted = dict(zip(texts, redact_texts(spark, texts), strict=True))
    assert redacted[first_hop[0]] == "Reach me at: [IDENTIFIER]"
    assert redacted[second_hop[0]] == "my login is [IDENTIFIER]."
    assert redacted["ask zed-4711"] == "ask [IDENTIFIER]"
    assert redacted[unrelated[0]] == unrelated[0]
    assert (
        redact_texts(spark, texts, bootstrap=BootstrapConfig(rounds=1))[-1]
        == "ask zed-4711"
    )


def test_uses_known_values_as_seeds(spark):
    known_df = create_local_table(
        spark, [(f"ab-100{n}",) for n in range(4)] + [(None,)], "value string"
    )
    texts = [f"patient AB-100{n}" for n in range(5)]
    assert (
        redact_texts(spark, texts, known_values=known_df)
        == ["patient [IDENTIFIER]"] * 5
    )


@pytest.mark.parametrize("setting", [None, "MAX_SHIPPED_KEYS", "HELD_FILLERS"])
def test_patterns_count_all_fillers_regardless_of_format(spark, monkeypatch, setting):
    if setting:
        monkeypatch.setattr(f"tallyard.llm.personal_data.{setting}", 0)
    values = [
        "john.smith",
        "ab123",
        "06 12 34 56 78",
        "+1 (826) 555",
        "zed",
        "Ann O'Neil",
    ]
    redactions = {f"contact u{n}@example.com": "contact [EMAIL]" for n in range(24)}
    redactions |= {
        f"contact {value}, please": "contact [IDENTIFIER], please" for value in values
    }
    redactions |= {
        f"ask {value.lower()} now": "ask [IDENTIFIER] now" for value in values
    }
    redactions |= {f"the 10.0.0.{n}": "the [IP]" for n in range(5)}
    redactions["contact us"] = "contact [IDENTIFIER]"
    non_pii = [
        "the cat",
        "the dog",
        "the end",
        "the X100421",
        "join us",
        "tell us more",
    ]
    result = find_personal_data(documents(spark, [*redactions, *non_pii]).coalesce(1))
    assert [text for _, text in collect_sorted_rows(result.redacted())] == [
        *redactions.values(),
        *non_pii,
    ]
    learned_confidence_sum = 6 * 24 / 32
    assert sorted(collect_sorted_rows(result.patterns)) == [
        ("ask _ now", 6, learned_confidence_sum / 7),
        ("contact _", 30, (24 + learned_confidence_sum) / 32),
        ("contact _ please", 6, learned_confidence_sum / 7),
    ]


def test_redacts_known_values_regardless_of_format(spark):
    values = ["john.smith", "ab123", "06 12 34 56 78", "ann van der zed"]
    known_df = create_local_table(
        spark, [(value,) for value in [*values, ""]], "value string"
    )
    texts = [*(f"({value.upper()})" for value in values), "ann van ab1234"]
    assert redact_texts(spark, texts, known_values=known_df) == [
        *["([IDENTIFIER])"] * 4,
        texts[-1],
    ]


def test_fully_redacts_phone_number_adjacent_to_ip_address(spark):
    assert redact_texts(spark, ["a +1 (555) 555-0199 192.168.100.200"]) == [
        "a [IDENTIFIER] [IP]"
    ]


def test_redacts_edge_cases_without_dropping_rows(spark, as_if_huge):
    redactions = {
        "\U0001f600 a@b.c": "\U0001f600 [EMAIL]",
        "1.2.3.4@b.c, +1 10.20.30.40 55": "[EMAIL], [PHONE]",
        "x 1.2.3.4 " * 5_000: "x [IP] " * 5_000,
    }
    texts = [*redactions, *redactions, *EDGE_CASE_TEXTS]
    ids = [None, 1, 1, None, 1, 2, *range(6, len(texts))]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    result = find_personal_data(docs_df)
    expected_df = documents(spark, [redactions.get(text, text) for text in texts], ids)
    assert collect_sorted_rows(result.redacted()) == collect_sorted_rows(
        with_conflicting_columns(expected_df)
    )
    spans = [
        spans
        for _, spans in collect_sorted_rows(result.per_document())
        if len(spans) < 9
    ]
    assert spans[:2] == [[("email", 2, 7, 1.0)]] * 2
    assert [span.kind for span in spans[2]] == ["email", "ip", "phone", "ip"]
    assert spans[4:] == [[]] * len(EDGE_CASE_TEXTS)


def test_handles_empty_corpus(spark):
    assert redact_texts(spark, []) == []
