"""Separate processing of hot keys, so that other keys avoid the cost of skew handling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.operators.joins import count_copies, splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.scratch import materialize

_MIN_SAMPLE_HITS = 5

Transform = Callable[..., DataFrame]


class HotKeys:
    """The values of ``key``, including null, that occur about ``min_rows`` times or more in ``rows``.

    Hot keys are detected from a sample of the key column. Sampling only affects how the work is
    split: both ways of handling a key give the same result.
    """

    def __init__(self, rows: DataFrame, key: str, min_rows: int = 500):
        grouped_sample = (
            rows.select(key)
            .sample(min(1.0, _MIN_SAMPLE_HITS / min_rows), seed=0)
            .groupBy(key)
        )
        hot_keys_df = (
            grouped_sample.count()
            .filter(F.col("count") >= _MIN_SAMPLE_HITS)
            .select(key)
        )
        self._key = key
        self._hot = (
            None if hot_keys_df.isEmpty() else materialize(hot_keys_df, "hot-keys")
        )

    def divide(
        self, default_fn: Transform, hot_fn: Transform, *dfs: DataFrame
    ) -> DataFrame:
        """Apply ``hot_fn`` to hot-key rows and ``default_fn`` to the rest, and union the results."""
        if self._hot is None:
            return default_fn(*dfs)

        def filter_inputs(how: str) -> list[DataFrame]:
            return [
                splittable_join(df, self._hot, self._key, how, match_nulls=True)
                for df in dfs
            ]

        return union_by_name(
            default_fn(*filter_inputs("left_anti")), hot_fn(*filter_inputs("left_semi"))
        )

    def weigh(self, rows: DataFrame) -> DataFrame:
        """Add ``copies`` like :func:`count_copies`, but shuffle and deduplicate only hot-key rows."""
        return self.divide(
            lambda df: df.selectExpr("*", "1L AS copies"), count_copies, rows
        )

    def left_join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join without losing parallelism when ``right`` is skewed on these keys.

        Only an inner join can split its right side, and non-null hot keys are known to match.
        """

        def join_regular_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            return splittable_join(left_df, right_df, self._key, "left")

        def join_hot_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            return union_by_name(
                splittable_join(left_df, right_df, self._key),
                left_df.filter(F.isnull(self._key)),
            )

        return self.divide(join_regular_keys, join_hot_keys, left, right)
