"""Margin target validation: every eligible transaction should have a target of at least 1."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time, month_bounds, month_label
from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import TOTAL_TYPE
from tillproof.operators.joins import shuffled_join
from tillproof.operators.key_ranges import filter_by_key_ranges
from tillproof.operators.layouts import Schema

# Cancellations, reversals and chargebacks return funds, so they are not expected to earn a margin.
EXCLUDED_TYPES = (
    "ANULACION_TIPO_A",
    "ANULACION_TIPO_B",
    "REVERSA_TIPO_C",
    "CONTRACARGO_TIPO_A",
    "CONTRACARGO_TIPO_B",
)
LOWEST_VALID_TARGET = Decimal(1)

CAUSES = ("no_target", "null_target", "negative_target", "low_target")

VIOLATIONS_SCHEMA: Schema = {
    "id_comercio": "string",
    "periodo": "string",
    "objetivo": TOTAL_TYPE,
    "cantidad_tx": "bigint",
    "violation": "string",
}


def filter_eligible_transactions(
    settlements: DataFrame,
    excluded_types: Collection[str] = EXCLUDED_TYPES,
    merchants: Collection[str] | None = None,
) -> DataFrame:
    """Return settlements that require a target and have a merchant ID and transaction date.

    A non-empty ``excluded_types`` also drops null types. ``merchants=None`` includes all merchants.
    """
    eligible = settlements.filter(
        "merchant_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    if excluded_types:
        eligible = eligible.filter(~F.col("transaction_type").isin(*excluded_types))
    if merchants is not None:
        eligible = eligible.filter(F.col("merchant_id").isin(*merchants))
    return eligible.selectExpr(
        "id",
        "merchant_id AS id_comercio",
        "CAST(transaction_date AS date) AS trx_date",
        "transaction_code IS NOT NULL AS has_code",
    )


def with_targets(
    transactions: DataFrame,
    targets: DataFrame,
    min_target: Decimal = LOWEST_VALID_TARGET,
) -> DataFrame:
    """Add the number of transaction-target ``pairs`` and violation counts by cause to each row.

    A transaction without a target counts as one pair. Targets are pre-aggregated by ID to avoid
    join fan-out when both sides have duplicate keys.
    """
    below_minimum = f"objetivo < {Decimal(min_target):f}"
    target_stats = targets.groupBy("id").agg(
        *named_exprs(
            pairs="count(*)",
            null_target="count_if(objetivo IS NULL)",
            negative_target=f"count_if({below_minimum} AND objetivo < 0)",
            low_target=f"count_if({below_minimum} AND objetivo >= 0)",
            faulty_sum=f"sum(objetivo) FILTER (WHERE {below_minimum})",
        )
    )
    return shuffled_join(transactions, target_stats, "id", "left").selectExpr(
        *transactions.columns,
        "coalesce(pairs, 1) AS pairs",
        "IF(pairs IS NULL, 1, 0) AS no_target",
        *(f"coalesce({cause}, 0) AS {cause}" for cause in CAUSES[1:]),
        "faulty_sum",
    )


def aggregate_daily_violations(transaction_targets: DataFrame) -> DataFrame:
    """Aggregate target violations into additive measures per merchant and day."""
    return (
        transaction_targets.selectExpr("*", f"{' + '.join(CAUSES)} AS faults")
        .filter("faults > 0")
        .groupBy("id_comercio", "trx_date")
        .agg(
            *sums_or_zero(
                "bigint", "faults", valued_faults="negative_target + low_target"
            ),
            *sums_or_zero("bigint", cantidad_tx="faults", where="has_code"),
            *sums_or_zero(TOTAL_TYPE, "faulty_sum"),
        )
    )


def with_violation(daily_violations: DataFrame) -> DataFrame:
    """Add the remaining :data:`VIOLATIONS_SCHEMA` columns.

    A day is labelled ``'NULL'`` if all its violations are missing or null targets.
    """
    return daily_violations.selectExpr(
        "*",
        "CAST(trx_date AS string) AS periodo",
        "IF(valued_faults > 0, faulty_sum, NULL) AS objetivo",
        "IF(valued_faults > 0, 'BELOW', 'NULL') AS violation",
    )


def find_invalid_targets(
    settlements: DataFrame,
    targets: DataFrame,
    month: date,
    as_of: date,
    excluded_types: Collection[str] = EXCLUDED_TYPES,
    merchants: Collection[str] | None = None,
    min_target: Decimal = LOWEST_VALID_TARGET,
) -> DataFrame:
    """Return the merchant-days in ``month`` with a missing or below-minimum target."""
    start, end = map(local_time, month_bounds(month, as_of))
    transaction_ts = F.col("transaction_date")
    month_settlements = settlements.filter(
        (transaction_ts >= start) & (transaction_ts < end)
    )
    eligible = filter_eligible_transactions(
        month_settlements, excluded_types, merchants
    )
    joined = with_targets(
        eligible, filter_by_key_ranges(targets, eligible, "id"), min_target
    )
    return with_violation(aggregate_daily_violations(joined)).selectExpr(
        *VIOLATIONS_SCHEMA
    )


def summarize_violation_causes(settlements: DataFrame, targets: DataFrame) -> DataFrame:
    """Summarize pairs checked, violations by cause and violation rate per merchant and month."""
    return (
        with_targets(filter_eligible_transactions(settlements), targets)
        .groupBy("id_comercio", *named_exprs(periodo="trunc(trx_date, 'month')"))
        .agg(*sums_or_zero("bigint", checked="pairs"), *sums_or_zero("bigint", *CAUSES))
        .withColumn("periodo", month_label("periodo"))
        .selectExpr("*", f"({' + '.join(CAUSES)}) / checked AS invalid_share")
    )
