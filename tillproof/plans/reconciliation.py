"""Reconcile a consolidated table against its source feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time, month_label
from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import MONEY_TYPE, TOTAL_TYPE
from tillproof.operators.layouts import Schema, union_by_name
from tillproof.plans.cost_feeds import CHECKINS, REJECTIONS, FeedDataFrames

RECONCILED_FEEDS = (REJECTIONS, CHECKINS)

MONTHLY_COMPARISON_SCHEMA: Schema = {
    "periodo": "string",
    "fuente": "string",
    "venta_creada": TOTAL_TYPE,
    "trx_creada": "bigint",
    "venta_original": TOTAL_TYPE,
    "trx_original": "bigint",
    "diferencia_venta": TOTAL_TYPE,
    "diferencia_trx": "bigint",
}

# Only count mismatches raise an alert; amounts may differ through rounding alone.
IS_MISMATCH = "diferencia_trx <> 0"


def compare_monthly_totals(
    consolidated: DataFrame, source_feeds: FeedDataFrames, since: date
) -> DataFrame:
    """Compare sales and counts per month and source; differences are source minus consolidated.

    Supports both streaming and batch DataFrames.
    """
    totals = _aggregate_both_sides(
        consolidated, source_feeds, since, "trunc(CAST(moment AS date), 'month')"
    )
    return totals.select(
        month_label("period").alias("periodo"),
        "fuente",
        *_build_measures("round(original)", TOTAL_TYPE),
    )


def find_mismatched_months(
    consolidated: DataFrame, source_feeds: FeedDataFrames, since: date
) -> DataFrame:
    """Return the rows of :func:`compare_monthly_totals` whose counts differ."""
    return compare_monthly_totals(consolidated, source_feeds, since).filter(IS_MISMATCH)


def find_mismatched_days(
    consolidated: DataFrame, source_feeds: FeedDataFrames, since: date
) -> DataFrame:
    """Find days that are missing from one side, differ in count, or differ in amount by 1 or more."""
    mismatch_type_expr = """CASE WHEN NOT is_booked THEN 'only_original'
                   WHEN unit IS NULL THEN 'only_consolidated'
                   WHEN trx_original <> trx_creada THEN 'count'
                   WHEN abs(original - venta_creada) >= 1 THEN 'amount' END"""
    return (
        _aggregate_both_sides(consolidated, source_feeds, since, "CAST(moment AS date)")
        .select(
            *named_exprs(fecha="period", fuente="fuente", kind=mismatch_type_expr),
            *_build_measures("original", "decimal(28,5)"),
        )
        .filter("kind IS NOT NULL")
    )


def rebuild_daily_totals(source_feeds: FeedDataFrames, since: date) -> DataFrame:
    """Recompute the expected consolidated rows from the source feeds, one per source and day."""
    return union_by_name(
        *(
            feed.since(df, since)
            .groupBy(
                *named_exprs(
                    fecha_tx=f"CAST(CAST({feed.time} AS date) AS timestamp_ntz)"
                )
            )
            .agg(
                *named_exprs(fuente=f"'{feed.source}'", cant_trx="count(tx_codigo)"),
                *cast_columns(
                    MONEY_TYPE,
                    monto_venta=f"round(sum({feed.amount}) / {feed.amount_unit}, 2)",
                ),
            )
            for feed, df in source_feeds.items()
        )
    )


def filter_by_months(
    consolidated: DataFrame, months: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows matching the given ``periodo`` and ``fuente``, or exclude them with ``left_anti``."""
    month_keys = months.selectExpr("periodo", "fuente AS wanted_source")
    same_month = month_label("fecha_tx") == F.col("periodo")
    return consolidated.join(
        month_keys, same_month & F.expr("fuente <=> wanted_source"), how
    )


def _aggregate_both_sides(
    consolidated: DataFrame, source_feeds: FeedDataFrames, since: date, period_expr: str
) -> DataFrame:
    """Union and aggregate both sides, aligning them like a full outer join in a single shuffle."""
    consolidated_rows = consolidated.filter(
        F.col("fecha_tx") >= local_time(since)
    ).selectExpr("fuente", "fecha_tx AS moment", "monto_venta", "cant_trx")
    source_rows = (
        feed.since(df, since).select(
            F.lit(feed.source).alias("fuente"),
            F.col(feed.time).alias("moment"),
            F.col(feed.amount).alias("amount"),
            F.lit(feed.amount_unit).alias("unit"),
            F.col(feed.code).alias("tx_codigo"),
        )
        for feed, df in source_feeds.items()
    )
    return (
        union_by_name(consolidated_rows, *source_rows)
        .groupBy(*named_exprs(period=period_expr), "fuente")
        .agg(
            *sums_or_zero(TOTAL_TYPE, "amount", venta_creada="monto_venta"),
            *sums_or_zero("bigint", trx_creada="cant_trx"),
            *named_exprs(
                trx_original="count(tx_codigo)",
                unit="max(unit)",
                is_booked="bool_or(unit IS NULL)",
            ),
        )
        .selectExpr("*", "amount / coalesce(unit, 1) AS original")
    )


def _build_measures(source_amount_expr: str, amount_type: str) -> list[Column | str]:
    return [
        "venta_creada",
        "trx_creada",
        *cast_columns(amount_type, venta_original=source_amount_expr),
        "trx_original",
        *cast_columns(
            amount_type, diferencia_venta=f"{source_amount_expr} - venta_creada"
        ),
        *named_exprs(diferencia_trx="trx_original - trx_creada"),
    ]
