"""Estimate card brands' per-transaction fees and forecast billable transaction volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.plans.cost_feeds import SALES

# When fitting the trend, daily volume is capped at this multiple of the weekday's typical volume.
BURST_LIMIT = 1.5
# Weights decay exponentially with a half-life of one quarter, so that years of zero volume after
# a single misdated row cannot flatten the trend.
HALF_LIFE_DAYS = 91


def fit_tariffs(brand_costs: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a fixed fee and a variable rate by least squares, per brand and card presence."""
    return (
        brand_costs.filter("monto_total IS NOT NULL")
        .selectExpr(
            "*", "double(abs(monto_total)) AS x", f"double({SALES.total_cost}) AS y"
        )
        .groupBy("marca", "tarjeta_presente")
        .agg(
            *named_exprs(
                cost_rows="count(*)",
                flat_cost="regr_intercept(y, x)",
                cost_rate="regr_slope(y, x)",
                r_squared="IF(min(y) < max(y), regr_r2(y, x), NULL)",
                amounts_vary="min(x) < max(x)",
            )
        )
        .filter(f"cost_rows >= {min_rows:d} AND amounts_vary")
        .drop("amounts_vary")
    )


def forecast_volume(ledger: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Forecast daily row counts per source from ``start_date``, using only earlier data.

    The model is a linear trend times a day-of-week factor, fitted to the full history with recent
    days weighted more heavily. Outages cause spikes in rejections that have no predictive value,
    so an initial fit is used to detect and cap them.
    """
    start = f"DATE '{start_date}'"
    end = f"DATE '{start_date + timedelta(days=days - 1)}'"
    source_window = "OVER (PARTITION BY fuente)"
    weekday_window = "OVER (PARTITION BY fuente, weekday(fecha))"

    def weighted_ratio(
        numerator: str, denominator: str, window: str = source_window
    ) -> str:
        return f"try_divide(sum(weight * {numerator}) {window}, sum(weight * {denominator}) {window})"

    def linear_trend(volume_col: str) -> str:
        slope = f"coalesce({weighted_ratio(f'centred * {volume_col}', 'centred * centred')}, 0)"
        return f"greatest({weighted_ratio(volume_col, '1')} + {slope} * centred, 0)"

    # Fill date gaps with zeros to get one row per source and calendar day.
    gap_end = f"coalesce(lead(day) OVER (PARTITION BY fuente ORDER BY day) - 1, {end})"
    daily = (
        ledger.groupBy("fuente", *named_exprs(day="CAST(tx_time AS date)"))
        .agg(*sums_or_zero("bigint", volume="1"))
        .filter(f"day <= {end}")
        .selectExpr("*", f"{gap_end} AS gap_end")
        .selectExpr("*", "explode(sequence(day, gap_end)) AS fecha")
        .selectExpr("fuente", "fecha", "IF(fecha = day, volume, 0) AS actual_rows")
        .selectExpr("*", f"datediff(fecha, {start}) AS t")
        .selectExpr("*", "IF(t < 0, actual_rows, NULL) AS known")
        .selectExpr("*", f"avg(known) {source_window} AS baseline_rows")
        .selectExpr(
            "*", f"IF(t < 0, pow(2, (t + 1) / {HALF_LIFE_DAYS}), NULL) AS weight"
        )
        .selectExpr("*", f"t - {weighted_ratio('t', '1')} AS centred")
    )
    typical_volume = f"rough * median(try_divide(known, rough)) {weekday_window}"
    return (
        daily.selectExpr("*", f"{linear_trend('known')} AS rough")
        .selectExpr("*", f"{BURST_LIMIT} * greatest({typical_volume}, rough) AS cap")
        .selectExpr("*", "IF(known > cap, cap, known) AS calm")
        .selectExpr("*", f"{linear_trend('calm')} AS level")
        .selectExpr(
            "fuente",
            "fecha",
            "actual_rows",
            "baseline_rows",
            f"level * coalesce({weighted_ratio('calm', 'level', weekday_window)}, 1) AS forecast_rows",
        )
        .filter(f"fecha >= {start} AND baseline_rows IS NOT NULL")
    )
