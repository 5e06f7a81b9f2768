"""Tests for URL filter rules and the underlying glob automaton."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inningscast.llm import queries, queries_sql
from inningscast.llm.kernels.shift_and import GlobAutomaton
from inningscast.llm.url_filter import UrlRule, apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "\\*": r"\*",
    "?": "[^/]",
    "a*": "a[^/]*",
    "/**": "/.*",
}


def test_url_verdicts_match_reference_sql(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries_sql.URL_VERDICTS)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5), max_size=60),
    st.lists(st.text("aé/*", max_size=6), min_size=1, max_size=30),
)
def test_automaton_agrees_with_regex(patterns, texts):
    regexes = [
        "".join(GLOB_TO_REGEX[token] for token in pattern) for pattern in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(pattern) for pattern in patterns])
    assert (
        automaton.first_matches([text.encode() for text in texts]).tolist() == expected
    )


def test_patterns_can_span_multiple_bitmask_words():
    hosts = [f"{'x' * (n % 150)}{n}.test" for n in range(400)]
    automaton = GlobAutomaton([f"*.{host}/**" for host in hosts])
    urls = [f"a.b.{host}/c".encode() for host in hosts]
    assert automaton.first_matches([*urls, b"a/.0.test/"]).tolist() == [*range(400), -1]


def test_longest_rule_takes_precedence_and_ties_resolve_to_block(spark):
    rules = [
        UrlRule("allow", "a.test"),
        UrlRule("block", "?.TEST"),
        UrlRule("allow", "ads*.b.test", "/*/ok"),
        UrlRule("allow", "test", "/**.pdf"),
    ]
    expected = {
        "http://a.test": ("?.TEST", "block"),
        "http://x.ads7.b.test/1/okay": ("ads*.b.test/*/ok", "allow"),
        "http://x.ads7.b.test/1/2/ok": ("?.TEST", "block"),
        "http://a.test/1/2.pdf?x": ("test/**.pdf", "allow"),
        "http://a.test.other/": (None, "block"),
        None: (None, "block"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in expected] * 2, "url string"), "verdict"
    )
    rows = apply_url_rules(pages_df, rules, default="block").collect()
    assert (
        len(rows) == 12
        and {row.url: (row.rule, row.verdict) for row in rows} == expected
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_rule_list_uses_default_verdict(spark):
    [row] = apply_url_rules(
        make_df(spark, [("http://a/b",)], "url string"), []
    ).collect()
    assert tuple(row) == ("http://a/b", "a", "/b", None, "allow")


@pytest.mark.parametrize(
    "fields", [("drop", "a"), ("block", ""), ("block", "a/b"), ("block", "a", "b")]
)
def test_rejects_malformed_rules(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)
