"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices.

Line frequency is computed per host, so a sentence that is common on the web but rare on a site is
kept, while a small site's footer is removed even though it is rare in the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import let, powers_of_two, temp_column_name
from tillproof.operators.joins import splittable_join
from tillproof.sources.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate from each row's ``text``, adding ``n_lines`` (original) and ``n_dropped``.

    A line is boilerplate if it appears in more than ``max_ratio`` of its host's pages and in at least
    ``min_pages``; without that minimum, a host with few pages would lose all its text. Lines are split
    on line feeds and compared by a 64-bit hash after trimming spaces, tabs and carriage returns.
    Blank lines are kept, and each line is counted once per page.

    Every row counts as a page, including duplicates and rows with no text. Null text stays null and
    has zero lines, and a page containing only boilerplate becomes an empty string. Pages with a null
    host are grouped as one site. Empty input returns no rows.
    """
    host_col = temp_column_name("host")
    keys_col = temp_column_name("keys")
    content_col = temp_column_name("kept")
    # A host's key array is shorter than its mean lines per page / max_ratio, regardless of page count.
    host_keys_df = (
        find_boilerplate_lines(pages, host, text, max_ratio, min_pages)
        .groupBy(F.col("host").alias(host_col))
        .agg(F.sort_array(F.collect_list("line_key")).alias(keys_col))
    )
    # Materialize the keys so Spark knows whether it can broadcast them and avoid shuffling the pages.
    joined_df = splittable_join(
        pages.withColumn(host_col, host),
        materialize(host_keys_df, "lines"),
        host_col,
        "left",
        match_nulls=True,
    )
    lines = F.split(text, "\n")
    return (
        joined_df.withColumn(content_col, _exclude_lines_by_key(lines, F.col(keys_col)))
        .withColumns(
            {
                "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
                "n_dropped": F.coalesce(
                    F.array_size(lines) - F.array_size(content_col), F.lit(0)
                ),
                text: F.array_join(content_col, "\n"),
            }
        )
        .drop(host_col, keys_col, content_col)
    )


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``host``, ``line_key``, ``pages`` and ``host_pages`` for each boilerplate line.

    Lines are shuffled only as hashes, after map-side partial aggregation.
    """
    page_lines_df = pages.select(host.alias("host"), F.split(text, "\n").alias("lines"))
    line_keys = F.array_distinct(F.transform("lines", _line_key))
    repeated_lines_df = (
        page_lines_df.select("host", F.explode(line_keys).alias("line_key"))
        .filter("line_key IS NOT NULL")
        .groupBy("host", "line_key")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals_df = page_lines_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_counts_df = splittable_join(
        repeated_lines_df, host_totals_df, "host", match_nulls=True
    )
    return line_counts_df.filter(F.col("pages") / F.col("host_pages") > max_ratio)


def _line_key(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(" \t\r")),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _exclude_lines_by_key(lines: Column, sorted_keys: Column) -> Column:
    """Filter out lines whose key is in ``sorted_keys``, using binary search to stay fast on long pages."""

    def contains_key(key: Column, strides: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_keys, index + stride) <= key, index + stride
            ).otherwise(index)

        return F.get(sorted_keys, F.aggregate(strides, F.lit(0), advance)).eqNullSafe(
            key
        )

    def filter_lines(strides: Column) -> Column:
        return F.filter(
            lines,
            lambda line: ~let(_line_key(line), lambda k: contains_key(k, strides)),
        )

    filtered_lines = let(F.reverse(powers_of_two(F.size(sorted_keys))), filter_lines)
    return F.when(sorted_keys.isNull(), lines).otherwise(filtered_lines)
