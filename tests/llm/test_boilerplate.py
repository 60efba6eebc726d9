"""Test boilerplate removal by per-site line frequency against fixed cases and reference SQL."""

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_query_matches_sql,
    to_multiset,
    table,
    with_clashing_columns,
)
from tillproof.llm.boilerplate import drop_boilerplate
from tillproof.llm.url_filter import extract_host

SITES_SCHEMA = "site string, text string"


def run_drop_boilerplate(spark, rows, **options):
    pages = with_clashing_columns(table(spark, SITES_SCHEMA, rows))
    result = drop_boilerplate(pages, F.col("site"), **options)
    assert set(result.columns) == {*pages.columns, "n_dropped"}
    return to_multiset(result.select("site", "text", "n_lines", "n_dropped"))


def test_line_frequency_is_computed_per_host(spark, scattered):
    rows = [("small", "menu\nx"), ("small", "y\nmenu"), ("small", "z")]
    rows += [
        ("large", "menu\n1"),
        ("large", "menu\n2"),
        ("large", "3"),
        ("large", None),
    ]
    # Two of four pages equals max_ratio without exceeding it, so the line is kept.
    assert run_drop_boilerplate(spark, rows, max_ratio=0.5, min_pages=2) == to_multiset(
        [
            ("small", "x", 2, 1),
            ("small", "y", 2, 1),
            ("small", "z", 1, 0),
            ("large", "menu\n1", 2, 0),
            ("large", "menu\n2", 2, 0),
            ("large", "3", 1, 0),
            ("large", None, 0, 0),
        ]
    )


def test_counts_lines_once_per_page_and_requires_min_pages(spark):
    rows = [("a", "la\nla\nla"), ("a", "la"), ("only", "one page")]
    assert run_drop_boilerplate(spark, rows) == to_multiset(
        (*row, row[1].count("\n") + 1, 0) for row in rows
    )


def test_ignores_surrounding_whitespace_and_keeps_blank_lines(spark):
    rows = [
        (None, "menu\r\n\n a \n"),
        (None, "\tmenu \n\nb\nmenu"),
        (None, "menu"),
        (None, ""),
    ]
    assert run_drop_boilerplate(spark, rows) == to_multiset(
        [
            (None, "\n a \n", 4, 1),
            (None, "\nb", 4, 2),
            (None, "", 1, 1),
            (None, "", 1, 0),
        ]
    )


def test_long_duplicate_rows_count_as_separate_pages(spark):
    shared_text = "\n".join(f"line {n}" for n in range(100_000))
    rows = [("a", shared_text), ("a", shared_text), ("a", f"{shared_text}\nthe end")]
    empty_page = ("a", "", 100_000, 100_000)
    assert run_drop_boilerplate(spark, rows) == to_multiset(
        [empty_page, empty_page, ("a", "the end", 100_001, 100_000)]
    )


def test_groups_by_host_extracted_from_url(spark):
    rows = [
        (f"https://{host}/{n}", f"{n}\nfooter")
        for n, host in enumerate(["a", "A", "a", "b"])
    ]
    pages = table(spark, "url string, body string", rows)
    result = drop_boilerplate(pages, extract_host(F.col("url")), text="body")
    assert sorted(row.body for row in result.collect()) == ["0", "1", "2", "3\nfooter"]


def test_empty_input_returns_no_rows(spark):
    assert not run_drop_boilerplate(spark, [])


def test_sample_documents_match_reference_sql(spark, medium_data):
    assert_query_matches_sql(
        spark, "documents_without_boilerplate", medium_data, "documents"
    )
