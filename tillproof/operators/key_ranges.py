"""Key range filters for data skipping on large history tables."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import sql_string_literal

MAX_RANGES = 16
_MAX_CELLS = 4096


def filter_by_key_ranges(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few ranges that cover every non-null ``key`` in ``lookup_df``.

    IDs and codes are issued roughly in sequence and stored roughly in arrival order. Unlike a join,
    range predicates are pushed down to the scan, which can then skip whole files. Using several
    ranges keeps one late or unknown key from pulling in every row between it and the other keys.
    """
    ranges = _compute_covering_ranges(lookup_df, key)
    predicates = (
        f"{key} >= {_sql_literal(low)} AND {key} <= {_sql_literal(high)}"
        for low, high in ranges
    )
    return df.filter(" OR ".join(predicates) or "false")


def _compute_covering_ranges(lookup_df: DataFrame, key: str) -> list[tuple]:
    """Group keys by common prefix and return the ``(min, max)`` range of each group."""
    keys_df = lookup_df.select(key).dropna()
    suffix_len = 2
    while True:
        prefix = F.expr(f"left(string({key}), length(string({key})) - {suffix_len})")
        buckets = (
            keys_df.groupBy(prefix).agg(F.min(key), F.max(key)).take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
        suffix_len *= 2
    buckets.sort()
    for prefix_len in range(
        max((len(bucket[0]) for bucket in buckets), default=0), -1, -1
    ):
        groups = [
            list(group)
            for _, group in groupby(buckets, lambda bucket: bucket[0][:prefix_len])
        ]
        if len(groups) <= MAX_RANGES:
            break
    return [
        (min(bucket[1] for bucket in group), max(bucket[2] for bucket in group))
        for group in groups
    ]


def _sql_literal(value: int | str) -> str:
    return sql_string_literal(value) if isinstance(value, str) else f"{value:d}"
