"""Follow-up analyses for the fee audit: coverage gaps, merchant refunds and error root causes."""

from itertools import combinations

from pyspark.sql import DataFrame

from tillproof.functions.dates import month_label
from tillproof.functions.measures import (
    named_exprs,
    nullable_sums,
    sums_or_zero,
    cast_columns,
)
from tillproof.functions.money import TOTAL_TYPE, UNROUNDED_TYPE, percent_of
from tillproof.operators.joins import shuffled_join, splittable_join
from tillproof.operators.sequences import CUMULATIVE_FRAME
from tillproof.plans.fee_audit import CONTRACTED_FEE
from tillproof.plans.fee_charges import IS_SALE, charged_sales
from tillproof.plans.rate_cards import build_rate_intervals
from tillproof.sources.scratch import materialize

HOTSPOT_ATTRIBUTES = (
    "merchant_id",
    "mcc_code_corrected",
    "card_brand",
    "category",
    "card_present_flag",
    "transaction_type",
)


def compute_audit_coverage(groups: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum volume per merchant and status: one matching rate, several, or the reason for none."""
    in_interval = (
        "(from_date <= trx_date) IS NOT FALSE AND (trx_date <= to_date) IS NOT FALSE"
    )
    joined = shuffled_join(
        groups,
        build_rate_intervals(rates),
        "join_key",
        "left",
        f"trx_date IS NOT NULL AND {in_interval}",
    )
    status_expr = """CASE WHEN join_key IS NULL THEN 'no_key'
                     WHEN trx_date IS NULL THEN 'no_date'
                     WHEN rates IS NULL THEN 'unknown_key'
                     WHEN rates = 0 THEN 'no_period'
                     WHEN rates > 1 THEN 'overlap'
                     ELSE 'audited' END"""
    return joined.groupBy("merchant_id", *named_exprs(status=status_expr)).agg(
        *named_exprs(fee_groups="count(*)"),
        *sums_or_zero("bigint", "trx_count"),
        *sums_or_zero(TOTAL_TYPE, "sales_volume"),
    )


def rank_overcharged_merchants(details: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's most overcharged merchants. Undercharges are reported but not netted."""
    monthly_totals = details.groupBy(
        month_label("trx_date").alias("periodo"), "merchant_id"
    ).agg(
        *sums_or_zero(
            UNROUNDED_TYPE, overcharged="quantified_error", where="quantified_error > 0"
        ),
        *sums_or_zero(
            UNROUNDED_TYPE,
            undercharged="quantified_error",
            where="quantified_error < 0",
        ),
        *sums_or_zero("bigint", affected_transactions="trx_count"),
    )
    ranked = monthly_totals.filter("overcharged > 0").selectExpr(
        "periodo",
        "row_number() OVER (PARTITION BY periodo ORDER BY overcharged DESC, merchant_id)"
        " AS sort_position",
        "* EXCEPT (periodo)",
    )
    # Spark applies this limit in every task before the shuffle, avoiding a full sort of each month.
    return ranked.filter(f"sort_position <= {top_n:d}")


def refund_statements(details: DataFrame) -> DataFrame:
    """Compute monthly overcharge refunds, net of undercharges carried over from earlier months.

    Refunds are never reversed, so the cumulative refund is the running maximum of the merchant's
    error balance, and the carryover is the balance minus that maximum.
    """
    window_spec = "PARTITION BY merchant_id ORDER BY periodo"
    return (
        details.groupBy("merchant_id", month_label("trx_date").alias("periodo"))
        .agg(*sums_or_zero(TOTAL_TYPE, net_error="quantified_error"))
        .selectExpr(
            "*", f"sum(net_error) OVER ({window_spec} {CUMULATIVE_FRAME}) AS balance"
        )
        .selectExpr(
            "*",
            f"greatest(max(balance) OVER ({window_spec} {CUMULATIVE_FRAME}), 0) AS refunded",
        )
        .select(
            "merchant_id",
            "periodo",
            "net_error",
            *cast_columns(
                TOTAL_TYPE,
                carried_in=f"lag(balance - refunded, 1, 0) OVER ({window_spec})",
                refund=f"refunded - lag(refunded, 1, 0) OVER ({window_spec})",
                carried_out="balance - refunded",
            ),
        )
    )


def find_error_streaks(details: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which a merchant had errors of the same class."""
    keys = ("merchant_id", "error_classification")
    daily_totals = details.groupBy(*keys, "trx_date").agg(
        *sums_or_zero("bigint", "trx_count"),
        *sums_or_zero(UNROUNDED_TYPE, "quantified_error"),
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY trx_date)"
    )
    return (
        daily_totals.selectExpr(
            "*", f"unix_date(trx_date) - {row_number_expr} AS streak"
        )
        .groupBy(*keys, "streak")
        .agg(
            *named_exprs(first_day="min(trx_date)", last_day="max(trx_date)"),
            *cast_columns("int", day_count="count(*)"),
            *sums_or_zero("bigint", affected_transactions="trx_count"),
            *sums_or_zero(UNROUNDED_TYPE, total_quantified_error="quantified_error"),
        )
        .filter(f"day_count >= {min_days:d}")
        .drop("streak")
    )


def count_mismatches(comparisons: DataFrame, *by: str) -> DataFrame:
    """Count total and failed comparisons in ``compare_folded`` output, weighted by ``copies``."""
    return comparisons.groupBy(*by).agg(
        *sums_or_zero(
            "bigint", compared="copies", mismatched="IF(fee_comparison, 0, copies)"
        )
    )


def find_mismatch_hotspots(
    comparisons: DataFrame, min_mismatches: int = 10, min_lift: int = 2
) -> DataFrame:
    """Find attribute value pairs with at least ``min_lift`` times the overall mismatch rate."""
    profiles = materialize(
        count_mismatches(comparisons, *HOTSPOT_ATTRIBUTES), "mismatch-profiles"
    )
    totals = profiles.agg(*sums_or_zero("bigint", "compared", "mismatched")).first()
    pairs = [f"'{a}', {a}, '{b}', {b}" for a, b in combinations(HOTSPOT_ATTRIBUTES, 2)]
    keys = ("attribute_1", "value_1", "attribute_2", "value_2")
    observed = f"mismatched * {totals.compared}BD"
    expected = f"compared * {totals.mismatched}BD"
    # Nearly all distinct pairs include a merchant, so repartition by merchant to limit each task's
    # aggregation state to its own merchants.
    return (
        profiles.repartition("merchant_id")
        .selectExpr(
            "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(keys)})"
        )
        .filter("value_1 IS NOT NULL AND value_2 IS NOT NULL")
        .groupBy(*keys)
        .agg(*sums_or_zero("bigint", "compared", "mismatched"))
        .filter(
            f"mismatched >= {min_mismatches:d} AND {observed} >= {min_lift:d} * {expected}"
        )
        .selectExpr("*", f"try_divide(double({observed}), double({expected})) AS lift")
    )


def find_prevailing_fee_changes(groups: DataFrame) -> DataFrame:
    """Find the dates on which the most frequent sales fee changed, per rate key and channel."""
    sales = groups.filter(f"{IS_SALE} AND card_present_flag IN ('Si', 'No')").dropna(
        subset=["join_key", "trx_date", "applied_var_fee"]
    )
    keys = ("join_key", "card_present_flag", "trx_date")
    window_spec = "PARTITION BY join_key, card_present_flag ORDER BY trx_date"
    return (
        sales.groupBy(*keys, "applied_var_fee")
        .agg(*sums_or_zero("bigint", "trx_count"))
        .groupBy(*keys)
        .agg(
            *named_exprs(
                new_fee="min(struct(-trx_count, applied_var_fee)).applied_var_fee"
            )
        )
        .selectExpr(
            *keys,
            f"lag(trx_date) OVER ({window_spec}) AS previous_date",
            f"lag(new_fee) OVER ({window_spec}) AS previous_fee",
            "new_fee",
        )
        .filter("new_fee <> previous_fee")
    )


def draft_missing_rates(charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Draft a rate for review for each key that has sales but is missing from the rate card.

    Each channel's draft rate is its most frequently charged fee; ties go to the lowest fee.
    """
    sales = charges.filter(f"{IS_SALE} AND join_key IS NOT NULL")
    unmatched_sales = shuffled_join(
        sales, rates.select("join_key").distinct(), "join_key", "left_anti"
    )
    fee_mode_template = """(min(struct(-sale_rows, applied_var_fee))
        FILTER (WHERE card_present_flag = '{}' AND applied_var_fee IS NOT NULL)).applied_var_fee"""
    return (
        unmatched_sales.withColumn("sales_volume", charged_sales())
        .groupBy("join_key", "card_present_flag", "applied_var_fee")
        .agg(
            *named_exprs(start_date="min(trx_date)", sale_rows="sum(copies)"),
            *sums_or_zero(TOTAL_TYPE, "sales_volume"),
        )
        .groupBy("join_key")
        .agg(
            *named_exprs(
                start_date="min(start_date)",
                fee_card_present=fee_mode_template.format("Si"),
                fee_card_not_present=fee_mode_template.format("No"),
                sale_rows="sum(sale_rows)",
            ),
            *sums_or_zero(TOTAL_TYPE, "sales_volume"),
        )
    )


def reprice(charges: DataFrame, proposed_rates: DataFrame) -> DataFrame:
    """Compute fee income per merchant at both the charged and the proposed rates.

    The measures are additive, so they are summed directly from charges without building fee groups.
    """
    return (
        splittable_join(charges, proposed_rates, "join_key")
        .withColumn("sales_volume", charged_sales())
        .withColumns(
            {
                "charged_fee": percent_of("applied_var_fee", "sales_volume"),
                "proposed_fee": percent_of(CONTRACTED_FEE, "sales_volume"),
                "fee_change": percent_of(
                    f"{CONTRACTED_FEE} - applied_var_fee", "sales_volume"
                ),
            }
        )
        .filter("fee_change IS NOT NULL")
        .groupBy("merchant_id")
        .agg(
            *nullable_sums(TOTAL_TYPE, "sales_volume"),
            *nullable_sums(UNROUNDED_TYPE, "charged_fee", "proposed_fee", "fee_change"),
        )
    )
