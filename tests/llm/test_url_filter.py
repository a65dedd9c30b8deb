"""Test the glob automaton against regexes, and the filter rules on synthetic edge-case URLs."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import queries
from tallyard.llm.glob_automaton import GlobAutomaton, escape
from tallyard.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from tallyard.operators.small import create_local_table
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.samples import with_conflicting_columns

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}

URL_FILTER_CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net?x=/", "a.net", "", None, ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
    ("http://a.org/b.net/", "a.org", "/b.net/", None, ALLOW),
    ("x://W.Example.NET/en/A#/b?c", "w.example.net", "/en/A", "example.net/en/", ALLOW),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://\u00c4.org/fr/\n\u00e9", "\u00c4.org", "/fr/\n\u00e9", "org/fr/", ALLOW),
    ("a?b://example.com/de/?c://d", "example.com", "/de/", "example.com/de/", BLOCK),
    ("http://a.net/" + "x" * 20_000, "a.net", "/" + "x" * 20_000, "net/", BLOCK),
]


def pages(spark, urls):
    return create_local_table(
        spark, [(1, url) for url in urls], "page_id bigint, url string"
    )


def first_match(globs: list[str], text: str) -> int:
    for index, glob in enumerate(globs):
        tokens = re.findall(r"\\.|\*\*|.", glob)
        pattern = "".join(
            WILDCARDS.get(token, re.escape(token[-1])) for token in tokens
        )
        if re.fullmatch(pattern, text):
            return index
    return -1


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab/é*?\\", max_size=7), max_size=40),
    st.lists(st.text("ab/éè*", max_size=8), max_size=20),
)
def test_automaton_matches_regex_reference(globs, texts):
    match_indices = GlobAutomaton(globs).first_matches(
        [text.encode() for text in texts]
    )
    assert match_indices.tolist() == [first_match(globs, text) for text in texts]


def test_matches_patterns_spanning_multiple_state_words():
    literals = [f"{i}*?" + "x" * (i % 150) for i in range(600)]
    automaton = GlobAutomaton([f"**/{escape(literal)}" for literal in literals])
    match_indices = automaton.first_matches(
        [f"a/b/{literal}".encode() for literal in literals]
    )
    assert match_indices.tolist() == list(range(600))


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, sample_dir)
    plan = get_physical_plan(verdicts_df)
    assert (
        "Exchange" not in plan and "html" not in plan and plan.count("first_rule") == 1
    )


def test_handles_edge_case_and_duplicate_urls(spark):
    pages_df = with_conflicting_columns(
        pages(spark, [url for url, *_ in URL_FILTER_CASES * 2])
    )
    verdicts_df = apply_url_rules(pages_df, build_site_rules(queries.SITE_VERDICTS))
    assert (
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
        == URL_FILTER_CASES * 2
    )


def test_block_rule_wins_ties_and_unmatched_urls_use_default(spark):
    pages_df = pages(spark, ["http://a.b/cd"])
    assert (
        apply_url_rules(pages_df, build_site_rules({"A.b/": ALLOW, "b/cd": BLOCK}))
        .first()
        .rule
        == "b/cd"
    )
    assert apply_url_rules(pages_df, [], default=BLOCK).first().verdict == BLOCK
    assert apply_url_rules(pages(spark, []), [UrlRule(BLOCK, "**")]).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "**")
