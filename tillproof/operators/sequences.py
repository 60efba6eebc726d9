"""Order-dependent operators that never sort a whole table, or a whole hot key, in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.scratch import materialize

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_total(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``grand_total`` and ``running_total``, the overall and cumulative sums of ``value_col``.

    ``order_col`` must be unique. The rows are range-partitioned by it, and each partition is summed
    independently, then offset by the total of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(order_col).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    # Range bounds are sampled, so materialize to keep the partitions stable across both reads.
    partitioned_df = materialize(partitioned_df, "ranges")
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *named_exprs(subtotal=f"coalesce(sum({value_col}), 0)")
    )
    # Safe to collect: there is one subtotal per shuffle partition, regardless of row count.
    subtotals = dict(subtotals_df.collect())
    ordered_subtotals = (
        subtotals.get(i, 0) for i in range(max(subtotals, default=0) + 1)
    )
    offsets_csv = ",".join(map(str, accumulate(ordered_subtotals, initial=0)))
    offsets_sql = f"CAST(split('{offsets_csv}', ',') AS array<{dict(subtotals_df.dtypes)['subtotal']}>)"
    partition_sum_sql = f"sum({value_col}) OVER (PARTITION BY _range ORDER BY {order_col} {CUMULATIVE_FRAME})"
    return partitioned_df.selectExpr(
        "* EXCEPT (_range)",
        f"element_at({offsets_sql}, -1) AS grand_total",
        f"get({offsets_sql}, _range) + {partition_sum_sql} AS running_total",
    )


def as_of_join(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Join each row of ``df`` to the latest event with the same key at or before its time.

    ``output_col`` is a struct of the event's time and other columns, or null if no event matches.
    Ties on time go to the event with the smallest other columns. Each key's timeline is bucketed
    by hour, and each bucket is searched independently with the last earlier event carried forward.
    """
    event_fields = ", ".join(
        [
            time_col,
            *(column for column in events_df.columns if column not in (key, time_col)),
        ]
    )
    timeline_df = (
        union_by_name(
            events_df.selectExpr(key, time_col, f"struct({event_fields}) AS event"),
            df.select(key, time_col),
        )
        .filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL")
        .groupBy(key, time_col)
        .agg(*named_exprs(event="min(event)"))
        .selectExpr(
            "*", f"unix_date(CAST({time_col} AS date)) * 24L + hour({time_col}) AS slot"
        )
    )
    carried_forward_df = (
        timeline_df.groupBy(key, "slot")
        .agg(*named_exprs(event="max(event)"))
        .selectExpr(
            key,
            "slot",
            f"max(event) OVER (PARTITION BY {key} ORDER BY slot {PRECEDING_FRAME}) AS event",
        )
    )
    slot_window = (
        f"PARTITION BY {key}, slot ORDER BY {time_col} NULLS FIRST {CUMULATIVE_FRAME}"
    )
    latest_events_df = union_by_name(timeline_df, carried_forward_df).selectExpr(
        key, time_col, f"max(event) OVER ({slot_window}) AS {output_col}"
    )
    return splittable_join(df, latest_events_df, [key, time_col], "left")


def count_daily_distinct(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    item_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute ``items``, ``new_items`` and the sums of ``measures`` per key and day.

    ``items`` counts the distinct non-null values of ``item_col``, and ``new_items`` those not seen
    earlier in the month. Distinct counts are not additive, but ``new_items`` is: its running sum is
    the month-to-date distinct count.
    """
    daily_items_df = df.groupBy(*keys, item_col, date_col).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    partition_by = ", ".join([*keys, item_col, f"trunc({date_col}, 'month')"])
    return (
        daily_items_df.selectExpr(
            "*", f"min({date_col}) OVER (PARTITION BY {partition_by}) AS _first_day"
        )
        .groupBy(*keys, date_col)
        .agg(
            *named_exprs(
                items=f"count({item_col})",
                new_items=f"count({item_col}) FILTER (WHERE {date_col} = _first_day)",
                **{name: f"sum({name})" for name in measures},
            )
        )
    )


def with_lower_median(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the lower median of ``value_col`` per key. Intended for one row per key and day."""
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {key} ORDER BY {value_col})"
        f" = (count(*) OVER (PARTITION BY {key}) + 1) div 2 AS _middle",
    )
    median_sql = (
        f"max(CASE WHEN _middle THEN {value_col} END) OVER (PARTITION BY {key})"
    )
    return ranked_df.selectExpr("*", f"{median_sql} AS {output_col}").drop("_middle")
