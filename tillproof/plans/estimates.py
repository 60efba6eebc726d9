"""Approximate control totals from sketches, in one pass with bounded memory per group."""

import math

from pyspark.sql import DataFrame

from tillproof.functions.dates import month_label
from tillproof.functions.measures import named_exprs
from tillproof.operators.layouts import Schema

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# Top-k merchant counts have an error of at most 3.5/10000 of the row count.
MERCHANTS_TRACKED = 10_000

FEE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
ROLLING_WEEKS = (1, 4, 12, 24)

WEEKLY_SKETCHES_SCHEMA: Schema = {
    "card_brand": "string",
    "week_start": "date",
    "settlement_rows": "bigint",
    "merchants": "binary",
}


def estimate_distinct_activity(settlements: DataFrame) -> DataFrame:
    """Estimate distinct transactions, merchants and stores per settlement month and brand."""
    id_columns = {
        "transactions": "transaction_code",
        "merchants": "merchant_id",
        "stores": "store_id",
    }
    estimates = {
        name: f"hll_sketch_estimate({_hll_sketch_expr(column)})"
        for name, column in id_columns.items()
    }
    return _aggregate_by_month(
        settlements, "card_brand", settlement_rows="count(*)", **estimates
    )


def estimate_fee_quantiles(settlements: DataFrame) -> DataFrame:
    """Estimate quantiles of the commission percentage per month, brand and product."""
    keys = ("card_brand", "product_category")
    fee_percent_expr = "double(100 * commission_amount) / double(gross_amount)"
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in FEE_QUANTILES.values())
    return _aggregate_by_month(
        settlements.filter("gross_amount > 0 AND commission_amount IS NOT NULL"),
        *keys,
        settlement_rows="count(*)",
        fees=f"approx_percentile({fee_percent_expr}, array({quantiles_sql}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (fees)",
        *(f"fees[{index}] AS {name}" for index, name in enumerate(FEE_QUANTILES)),
    )


def find_heavy_hitter_merchants(
    settlements: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find all merchants with at least ``share`` of a month's rows.

    The result may include false positives, but none below 80% of ``share``.
    """
    threshold = 0.9 * share
    top_k = math.ceil(1 / (0.8 * share))
    max_items_tracked = max(MERCHANTS_TRACKED, 80 * top_k)
    return (
        _aggregate_by_month(
            settlements.filter("merchant_id IS NOT NULL"),
            month_rows="count(*)",
            frequent=f"approx_top_k(merchant_id, {top_k}, {max_items_tracked})",
        )
        .selectExpr(
            "periodo", "month_rows", "inline(frequent) AS (merchant_id, estimated_rows)"
        )
        .filter(f"estimated_rows >= {threshold!r}D * month_rows")
        .select("periodo", "merchant_id", "month_rows", "estimated_rows")
    )


def build_weekly_sketches(settlements: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of merchants per brand and Monday-to-Sunday week."""
    week_start_expr = "trunc(CAST(transaction_date AS date), 'week')"
    return (
        settlements.dropna(subset=["transaction_date", "merchant_id"])
        .groupBy("card_brand", *named_exprs(week_start=week_start_expr))
        .agg(
            *named_exprs(
                settlement_rows="count(*)", merchants=_hll_sketch_expr("merchant_id")
            )
        )
    )


def estimate_rolling_active_merchants(sketches: DataFrame) -> DataFrame:
    """Estimate rolling distinct merchant counts using only :func:`build_weekly_sketches` output."""

    def build_rolling_count_expr(weeks: int) -> str:
        window_spec = f"""PARTITION BY card_brand ORDER BY unix_date(week_start)
                     RANGE BETWEEN {7 * (weeks - 1)} PRECEDING AND CURRENT ROW"""
        return f"hll_sketch_estimate(hll_union_agg(merchants) OVER ({window_spec})) AS active_{weeks}"

    return sketches.selectExpr(
        "* EXCEPT (merchants)", *map(build_rolling_count_expr, ROLLING_WEEKS)
    )


def _aggregate_by_month(
    settlements: DataFrame, *keys: str, **aggregates: str
) -> DataFrame:
    return (
        settlements.filter("settlement_date IS NOT NULL")
        .groupBy(
            *named_exprs(periodo="trunc(CAST(settlement_date AS date), 'month')"), *keys
        )
        .agg(*named_exprs(**aggregates))
        .withColumn("periodo", month_label("periodo"))
    )


def _hll_sketch_expr(column: str) -> str:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )
