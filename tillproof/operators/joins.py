"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come straight from a shuffle and the next
    step does not reuse the join's partitioning. Joining to a table that was just aggregated by
    the same key breaks the first condition, and a distinct count of the key after the join breaks
    the second. This function therefore joins on a hash of the keys, which no adjacent step is
    partitioned by, and compares the keys themselves afterwards. A 64-bit hash also sorts much
    faster than strings with a common prefix. Null keys match each other if ``match_nulls`` is set,
    and never match otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can split
    its right side, so reduce ``right`` to a few rows per key for the others. No broadcast hint is
    applied; Spark automatically broadcasts a side below its size threshold.
    """
    keys, left_types = [keys] if isinstance(keys, str) else keys, dict(left.dtypes)
    right_aliases = {key: f"_partner_{key}" for key in keys}
    right_keys = (
        f"CAST({alias} AS {left_types[key]})" for key, alias in right_aliases.items()
    )
    # Avoid "=", which would make Spark treat these columns as join keys too.
    equality_template = "{0} >= {1} AND {0} <= {1}" + (
        " OR {0} IS NULL AND {1} IS NULL" if match_nulls else ""
    )
    predicates = [
        f"xxhash64('{how}', {', '.join(keys)}) = xxhash64('{how}', {', '.join(right_keys)})",
        *(
            f"({equality_template.format(key, alias)})"
            for key, alias in right_aliases.items()
        ),
        f"({condition})",
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined_df.drop(*right_aliases.values())


def shuffled_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Run :func:`splittable_join` as a sort-merge join, for when both sides can grow large.

    Spark estimates a side's size from its compressed files. Ten megabytes of repetitive Parquet
    can hold millions of rows, which take hundreds of megabytes on the driver and on every executor
    when broadcast. A sort-merge join holds one partition at a time and can spill to disk.
    """
    return splittable_join(left, right.hint("merge"), keys, how, condition, match_nulls)


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as ``copies``.

    Weighting sums by ``copies`` after a join gives the same totals as joining the duplicates,
    without the row explosion.
    """
    return rows.groupBy(*rows.columns).agg(F.expr("count(*) AS copies"))
