"""Row-level ledger of brand costs in unscaled currency units, and its accounting reports."""

from pyspark.sql import DataFrame

from tillproof.functions.dates import billing_sunday, cutoff_billing_sunday, month_label
from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import MONEY_TYPE, TOTAL_TYPE
from tillproof.operators.layouts import Schema, create_single_row_df, union_by_name
from tillproof.operators.sequences import CUMULATIVE_FRAME
from tillproof.plans.cost_feeds import CHECKINS, REJECTIONS, SALES, FeedDataFrames

LEDGER_SCHEMA: Schema = {
    "fuente": "string",
    "tx_codigo": "string",
    "brand": "string",
    "tarjeta_presente": "string",
    "tx_time": "timestamp_ntz",
    "amount": MONEY_TYPE,
    "total_cost": TOTAL_TYPE,
    "fecha_carga": "timestamp_ntz",
    "billing_date": "date",
    "billing_date_2": "date",
}


def build_ledger(feeds: FeedDataFrames, *extra_cols: str) -> DataFrame:
    """Build one ledger row per feed row with a transaction time, passing through ``extra_cols``."""
    ledger_dfs = (
        df.filter(f"{feed.time} IS NOT NULL").selectExpr(
            f"'{feed.source}' AS fuente",
            "tx_codigo",
            f"{feed.brand} AS brand",
            "tarjeta_presente",
            f"{feed.time} AS tx_time",
            f"{feed.amount} AS amount",
            f"CAST({feed.total_cost} AS {TOTAL_TYPE}) AS total_cost",
            "fecha_carga",
            *extra_cols,
        )
        for feed, df in feeds.items()
    )
    return union_by_name(*ledger_dfs).withColumns(
        {
            "billing_date": billing_sunday("tx_time"),
            "billing_date_2": cutoff_billing_sunday("tx_time"),
        }
    )


def find_undated_rows(feeds: FeedDataFrames) -> DataFrame:
    """Return the undated feed rows excluded from the ledger, adding their source and the reason."""
    return union_by_name(
        *(
            df.filter(f"{feed.time} IS NULL").selectExpr(
                f"'{feed.source}' AS fuente", "'no_transaction_time' AS reason", "*"
            )
            for feed, df in feeds.items()
        )
    )


def compute_weekly_billing(ledger_df: DataFrame) -> DataFrame:
    """Compute each brand's expected Sunday bill and week-over-week change under both calendars."""
    prev_week_window = """PARTITION BY calendar, brand ORDER BY unix_date(bill_date)
                     RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"""
    return (
        ledger_df.groupBy("fuente", "brand", "billing_date", "billing_date_2")
        .agg(
            *named_exprs(cost_rows="count(*)"), *sums_or_zero(TOTAL_TYPE, "total_cost")
        )
        .selectExpr(
            "*",
            "stack(2, 'sunday', billing_date, 'thursday_cutoff', billing_date_2)"
            " AS (calendar, bill_date)",
        )
        .groupBy("calendar", "brand", "bill_date")
        .agg(
            *sums_or_zero("bigint", "cost_rows"),
            *sums_or_zero(
                TOTAL_TYPE, sales_cost="total_cost", where=f"fuente = '{SALES.source}'"
            ),
            *sums_or_zero(
                TOTAL_TYPE,
                rejection_cost="total_cost",
                where=f"fuente = '{REJECTIONS.source}'",
            ),
            *sums_or_zero(
                TOTAL_TYPE,
                checkin_cost="total_cost",
                where=f"fuente = '{CHECKINS.source}'",
            ),
            *sums_or_zero(TOTAL_TYPE, "total_cost"),
        )
        .select(
            "*",
            *cast_columns(
                TOTAL_TYPE,
                weekly_change=f"total_cost - max(total_cost) OVER ({prev_week_window})",
            ),
        )
    )


def compute_month_end_accruals(ledger_df: DataFrame) -> DataFrame:
    """Compute incurred, billed and month-end accrued costs per source, brand and month."""
    cumulative_window = (
        f"PARTITION BY fuente, brand ORDER BY periodo {CUMULATIVE_FRAME}"
    )
    return (
        ledger_df.groupBy(
            "fuente",
            "brand",
            "billing_date_2",
            *named_exprs(day="CAST(tx_time AS date)"),
        )
        .agg(*sums_or_zero(TOTAL_TYPE, cost="total_cost"))
        .selectExpr(
            "fuente",
            "brand",
            "stack(2, day, cost, NULL, billing_date_2, NULL, cost) AS (day, incurred, billed)",
        )
        .groupBy("fuente", "brand", month_label("day").alias("periodo"))
        .agg(*sums_or_zero(TOTAL_TYPE, "incurred", "billed"))
        .select(
            "*",
            *cast_columns(
                TOTAL_TYPE, accrued=f"sum(incurred - billed) OVER ({cumulative_window})"
            ),
        )
    )


def compute_subtotals(ledger_df: DataFrame) -> DataFrame:
    """Cube costs by source, brand, card presence and month, always including the grand total.

    ``subtotal_code`` has a bit set for each rolled-up column, distinguishing subtotals from nulls.
    """
    dimensions = ("fuente", "brand", "tarjeta_presente", "periodo")
    sum_exprs = sums_or_zero(TOTAL_TYPE, "amount", "total_cost")
    # The cube expands its input sixteen times, so pre-aggregate to the finest grain first.
    preaggregated_df = (
        ledger_df.groupBy(
            *dimensions[:3], *named_exprs(month="trunc(CAST(tx_time AS date), 'month')")
        )
        .agg(
            *named_exprs(cost_rows="count(*)", cant_trx="count(tx_codigo)"), *sum_exprs
        )
        .withColumn("periodo", month_label("month"))
    )
    return (
        union_by_name(
            preaggregated_df, create_single_row_df(ledger_df.sparkSession, cost_rows=0)
        )
        .cube(*dimensions)
        .agg(
            *cast_columns("int", subtotal_code="grouping_id()"),
            *sums_or_zero("bigint", "cost_rows", "cant_trx"),
            *sum_exprs,
        )
        .filter(f"cost_rows > 0 OR subtotal_code = {2 ** len(dimensions) - 1}")
        .select("subtotal_code", *dimensions, "cant_trx", "amount", "total_cost")
    )


def profile_load_lag(ledger_df: DataFrame) -> DataFrame:
    """Summarize load lag and the rows and costs loaded after billing, per source and billing Sunday.

    Lags are whole days, so their histogram is small and gives exact quantiles.
    """
    week_window = "PARTITION BY fuente, billing_date"
    histogram_df = (
        ledger_df.selectExpr(
            "*",
            "datediff(CAST(fecha_carga AS date), CAST(tx_time AS date)) AS lag",
            "CAST(fecha_carga AS date) > billing_date AS is_late",
        )
        .groupBy("fuente", "billing_date", "lag")
        .agg(
            *named_exprs(cost_rows="count(*)", late_rows="count_if(is_late)"),
            *sums_or_zero(TOTAL_TYPE, late_cost="total_cost", where="is_late"),
        )
        .selectExpr(
            "*",
            f"100 * sum(cost_rows) OVER ({week_window} ORDER BY lag {CUMULATIVE_FRAME})"
            f" div sum(cost_rows) OVER ({week_window}) AS percent_within",
        )
    )
    return histogram_df.groupBy("fuente", "billing_date").agg(
        *sums_or_zero("bigint", "cost_rows", "late_rows"),
        *sums_or_zero(TOTAL_TYPE, "late_cost"),
        *named_exprs(
            median_lag="min(lag) FILTER (WHERE percent_within >= 50)",
            p99_lag="min(lag) FILTER (WHERE percent_within >= 99)",
            max_lag="max(lag)",
        ),
    )
