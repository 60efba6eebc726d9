"""Tests for URL allowlists and blocklists against explicit cases, a linear scan and a SQL reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_query_matches_sql,
    to_multiset,
    table,
    with_clashing_columns,
)
from tillproof.llm.recipe import ALLOWED_URLS, BLOCKED_URLS
from tillproof.llm.url_filter import build_tries, classify_urls, find_longest_match

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/".__add__)
ENTRIES = st.lists(st.tuples(HOSTS, PATHS), max_size=30)


@settings(max_examples=400)
@given(ENTRIES, ENTRIES, HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(allowlist, blocklist, host, path):
    matches = [
        (len(domain), len(path_prefix), verdict, domain + path_prefix)
        for verdict, entries in {"allow": allowlist, "block": blocklist}.items()
        for domain, path_prefix in entries
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    (trie,) = build_tries(map("".join, allowlist), map("".join, blocklist))
    assert find_longest_match(trie, host, path) == max(matches, default=None)


@pytest.mark.parametrize("max_trie_nodes", [8, 1000])
def test_parses_and_classifies_urls(spark, max_trie_nodes):
    long_host = "a." * 50_000 + "com"
    long_path = "/de" * 50_000
    cases = [
        (
            "http://WWW.Example.ORG/es/1?x=/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.com/fr/\n://a.com/de/",
            "É.com",
            "/fr/\n://a.com/de/",
            "com/fr/",
            "allow",
        ),
        (f"ftp://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(table(spark, "url string", cases))
    classified_df = classify_urls(
        pages, ALLOWED_URLS, BLOCKED_URLS, max_trie_nodes=max_trie_nodes
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)


def test_allowlist_works_without_blocklist(spark):
    pages = table(spark, "link string", [("http://a.test",), ("http://b.test",)])
    classified_df = classify_urls(pages, ["A.test"], [], url="link", default="block")
    assert to_multiset(classified_df.select("rule", "verdict")) == to_multiset(
        [("a.test", "allow"), (None, "block")]
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, "url string", []), [], []).collect() == []


def test_long_lists_are_split_into_tries_of_bounded_size():
    tries = build_tries([], (f"site{n}.test" for n in range(1000)), max_nodes=100)
    assert [len(trie["test"]) for trie in tries] == [25] * 40


def test_rejects_entry_without_host():
    with pytest.raises(ValueError, match="no host"):
        next(build_tries(["/path"], []))


def test_sample_pages_match_sql_reference(spark, medium_data):
    assert_query_matches_sql(spark, "url_verdicts", medium_data, "pages")
