"""Compute a credit or debit for each mischarged settlement whose correct fee is unambiguous."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, cast_columns
from tillproof.functions.money import (
    MONEY_TYPE,
    PERCENT_TYPE,
    TAX_FACTOR,
    TOTAL_TYPE,
    percent_of,
)
from tillproof.operators.hot_keys import HotKeys
from tillproof.operators.layouts import Schema
from tillproof.plans import fee_audit, fee_charges
from tillproof.plans.settlement_controls import current_versions

_SETTLEMENT_SCHEMA: Schema = {
    "id": "bigint",
    "merchant_id": "string",
    "transaction_code": "string",
    "gross_amount": MONEY_TYPE,
}

CORRECTIONS_SCHEMA: Schema = _SETTLEMENT_SCHEMA | {
    "status": "string",
    "fee_difference": PERCENT_TYPE,
    "net_correction": TOTAL_TYPE,
    "taxed_correction": TOTAL_TYPE,
}

_REVIEW_REASON_EXPR = """CASE WHEN gross_amount IS NULL THEN 'no_amount'
                  WHEN any(fee_comparison) THEN 'right_by_another_rate_or_fact'
                  WHEN any((card_present_flag IN ('Si', 'No')) IS NOT TRUE) THEN 'unknown_channel'
                  WHEN any(fee_difference IS NULL) THEN 'unknown_fee'
                  WHEN min(fee_difference) < max(fee_difference) THEN 'conflicting_fees' END"""


def compute_corrections(
    settlements: DataFrame,
    facts: DataFrame,
    rates: DataFrame,
    tax_factor: Decimal = TAX_FACTOR,
) -> DataFrame:
    """Return a :data:`CORRECTIONS_SCHEMA` row for each settlement that fails a fee comparison.

    The current version of a settlement is compared using each of its facts and each rate in effect.
    If all comparisons agree on the difference it is ``posted``, and a positive amount is owed to
    the merchant. Otherwise it is flagged for ``review``, with a ``reason`` instead of amounts.
    """
    terms = fee_charges.build_fact_terms(facts)
    charges = fee_charges.build_charges(
        _deduplicate_settlements(settlements), terms, "inner"
    )
    # Cast to a narrower decimal so multiplying by the tax factor loses no precision before rounding.
    taxed_expr = f"CAST(exact AS decimal(31,10)) * {Decimal(tax_factor):f}BD"
    return (
        fee_audit.compare_folded(charges, rates, measures=())
        # Most settlements are correct; drop them first to keep them out of the hash aggregation.
        .selectExpr("*", "every(fee_comparison) OVER (PARTITION BY id) AS is_right")
        .filter("NOT is_right")
        .groupBy(*_SETTLEMENT_SCHEMA)
        .agg(*named_exprs(reason=_REVIEW_REASON_EXPR, agreed="min(fee_difference)"))
        .selectExpr("*", "IF(reason IS NULL, agreed, NULL) AS fee_difference")
        .withColumn("exact", percent_of("fee_difference", "gross_amount"))
        .select(
            *_SETTLEMENT_SCHEMA,
            *named_exprs(status="IF(reason IS NULL, 'posted', 'review')"),
            "fee_difference",
            *cast_columns(
                TOTAL_TYPE, net_correction="exact", taxed_correction=taxed_expr
            ),
            "reason",
        )
    )


def _deduplicate_settlements(settlements: DataFrame) -> DataFrame:
    """Apply :func:`current_versions`, sorting shuffle partitions rather than whole input splits.

    Deduplicating before the shuffle is only worthwhile for hot keys.
    """
    return HotKeys(settlements, "id").divide(
        lambda df: current_versions(df.repartition("id")), current_versions, settlements
    )
