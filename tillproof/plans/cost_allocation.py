"""Allocation of brand costs to cost centres: direct if the merchant is known, otherwise pro rata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import month_label
from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import TOTAL_TYPE
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.plans.cost_feeds import SALES, FeedDataFrames
from tillproof.plans.cost_ledger import build_ledger
from tillproof.plans.settlement_controls import current_versions


def allocate_costs(
    feeds: FeedDataFrames, settlements_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Compute direct, shared and total costs per month, brand and cost centre.

    A sales cost is direct if its settlement's merchant has a cost centre; the smallest is used if
    there are several. All other costs are allocated in proportion to direct row counts. Cents left
    after rounding down are assigned by the largest remainder method, so the allocations reconcile
    exactly with the ledger. A month and brand with no direct rows is booked to a null cost centre.
    """
    cost_centres_df = segments_df.groupBy(*named_exprs(merchant_id="rut_comercio")).agg(
        *named_exprs(ceco_final="min(ceco_final)")
    )
    centre_lookup_df = splittable_join(
        current_versions(settlements_df, "merchant_id"), cost_centres_df, "merchant_id"
    )
    ledger_dfs = (
        (
            splittable_join(
                build_ledger({feed: df}, "id"), centre_lookup_df, "id", "left"
            )
            if feed is SALES
            else build_ledger({feed: df})
        )
        for feed, df in feeds.items()
    )
    # The windows run over one row per month, brand and centre; the null centre holds shared costs.
    pool_window = "PARTITION BY periodo, brand"
    rank_sql = f"row_number() OVER ({pool_window} ORDER BY remainder DESC, ceco_final)"
    return (
        union_by_name(*ledger_dfs)
        .groupBy(
            *named_exprs(periodo="trunc(CAST(tx_time AS date), 'month')"),
            "brand",
            "ceco_final",
        )
        .agg(
            *named_exprs(direct_rows="count(ceco_final)"),
            *sums_or_zero(
                TOTAL_TYPE, direct_cost="total_cost", where="ceco_final IS NOT NULL"
            ),
            *sums_or_zero(
                "decimal(24,0)", unowned="100 * total_cost", where="ceco_final IS NULL"
            ),
        )
        .selectExpr(
            "*", f"CAST(sum(unowned) OVER ({pool_window}) AS decimal(24,0)) AS cents"
        )
        .selectExpr("*", f"sum(direct_rows) OVER ({pool_window}) AS all_rows")
        .filter("direct_rows > 0 OR all_rows = 0")
        .withColumn(
            "claim", F.expr("cents * CAST(greatest(direct_rows, 1) AS decimal(13,0))")
        )
        .selectExpr("*", "pmod(claim, greatest(all_rows, 1)) AS remainder")
        .selectExpr("*", "(claim - remainder) div greatest(all_rows, 1) AS whole")
        .selectExpr(
            "*",
            f"whole + int({rank_sql} <= cents - sum(whole) OVER ({pool_window})) AS share",
        )
        .select(
            month_label("periodo").alias("periodo"),
            "brand",
            "ceco_final",
            "direct_rows",
            "direct_cost",
            *cast_columns(
                TOTAL_TYPE,
                shared_cost="share * 0.01",
                total_cost="direct_cost + share * 0.01",
            ),
        )
    )
