"""Build charges by joining settlements to facts and repairing values from transaction families.

A family is a sale and its cancellations. Cancellations often arrive with placeholders for the
merchant category code (MCC) and origin, and they refund the original sale's fee rather than the
current one, so these values are taken from the family.
"""

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.identifiers import rate_key, tax_id_body
from tillproof.functions.measures import named_exprs
from tillproof.functions.money import (
    INDEXED_AMOUNT_TYPE,
    PERCENT_TYPE,
    RATE_TYPE,
    TAX_FACTOR,
    TOTAL_TYPE,
    WHOLE_AMOUNT_TYPE,
    net_of_tax,
)
from tillproof.operators.hot_keys import HotKeys
from tillproof.operators.joins import count_copies, shuffled_join, splittable_join
from tillproof.operators.key_ranges import filter_by_key_ranges
from tillproof.operators.layouts import Schema, union_by_name
from tillproof.sources.schemas import SETTLEMENT_DAY_EXPR
from tillproof.sources.scratch import materialize

# SQL predicates and placeholder values for the settlement and fact feeds.
IS_SALE = "startswith(transaction_type, 'VENTA')"
IS_CANCELLATION = "startswith(transaction_type, 'ANULACION')"
UNKNOWN_MCC = "'0'"
UNKNOWN_ORIGIN = "'-'"

# The issuer name recorded in settlements for foreign AMEX cards.
FOREIGN_AMEX_ISSUER = "999999-BCO_GENERICO"

# Skew threshold: a family with about this many facts is too large to process in one task.
LARGE_FAMILY = 100_000
_FAMILY_AGGREGATES = {
    "mcc_code_fix": f"max(nullif(mcc_code, {UNKNOWN_MCC}))",
    "origin_fix": f"max(nullif(transaction_origin, {UNKNOWN_ORIGIN}))",
    "theoretical_fee_max": "max(fee_percentage)",
}

# The grouping columns that define a fee group.
FEE_TERMS_SCHEMA: Schema = {
    "card_present_flag": "string",
    "mcc_code_corrected": "string",
    "applied_exchange_rate": INDEXED_AMOUNT_TYPE,
    "merchant_id": "string",
    "trx_date": "date",
    "card_brand": "string",
    "transaction_origin": "string",
    "category": "string",
    "transaction_type": "string",
    "is_installment": "int",
    "applied_var_fee": PERCENT_TYPE,
    "applied_fixed_fee": INDEXED_AMOUNT_TYPE,
    "theoretical_fee_lookup": RATE_TYPE,
}

Scope = Mapping[str, Collection[str] | None]
"""Maps each audited merchant ID to the store IDs to include, or to None for all of its stores."""


def filter_by_scope(settlements: DataFrame, scope: Scope | None) -> DataFrame:
    """Filter settlements to ``scope``. None keeps all rows; an empty scope keeps no rows."""
    if scope is None:
        return settlements
    merchant_col = F.col("merchant_id")
    store_col = F.col("store_id")
    in_scope = merchant_col.isin(
        [merchant_id for merchant_id, store_ids in scope.items() if store_ids is None]
    )
    for merchant_id, store_ids in scope.items():
        if store_ids:
            in_scope |= (merchant_col == merchant_id) & store_col.isin(list(store_ids))
    return settlements.filter(in_scope)


def family_values(facts: DataFrame) -> DataFrame:
    """Return the maximum known MCC, origin and fee for each family."""
    return (
        facts.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(*named_exprs(**_FAMILY_AGGREGATES))
        .selectExpr(
            "transaction_id",
            f"coalesce(mcc_code_fix, {UNKNOWN_MCC}) AS mcc_code_fix",
            f"coalesce(origin_fix, {UNKNOWN_ORIGIN}) AS origin_fix",
            "theoretical_fee_max",
        )
    )


def repair_settlements(
    settlements: DataFrame,
    facts: DataFrame,
    foreign_amex_issuer: str = FOREIGN_AMEX_ISSUER,
) -> DataFrame:
    """Left join settlements to facts on transaction code and apply the repairs.

    Returns one row per settlement and matching fact, or a single row for an unmatched settlement.
    """
    joined = HotKeys(facts, "transaction_code").left_join(
        settlements, _with_family_aggregates(facts)
    )
    return _apply_repairs(joined, foreign_amex_issuer).selectExpr(
        *settlements.columns,
        "transaction_id",
        "card_present_flag",
        "mcc_code_corrected",
        "transaction_origin",
        "category",
        "theoretical_fee_lookup",
    )


def build_fact_terms(facts: DataFrame) -> DataFrame:
    """Derive the fee terms of each transaction code; each row represents ``copies`` facts."""
    return HotKeys(facts, "transaction_code").weigh(
        _with_family_aggregates(facts).drop("transaction_id")
    )


def build_fact_terms_for_settlements(
    settlements: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build only the :func:`build_fact_terms` output needed by a small subset of settlements.

    The fact scan is pruned to the key ranges covering their transaction codes. Families are looked
    up only for cancellations and unknown origins, with the same pruning on ``transaction_id``.
    """
    codes = settlements.groupBy("transaction_code").agg(
        *named_exprs(cancels=f"any({IS_CANCELLATION})")
    )
    pruned_facts = filter_by_key_ranges(facts, settlements, "transaction_code")
    matched_facts = materialize(
        shuffled_join(pruned_facts, codes, "transaction_code"), "facts"
    )
    needs_lookup = F.expr(f"(cancels OR transaction_origin = {UNKNOWN_ORIGIN}) IS TRUE")
    facts_to_enrich = matched_facts.filter(needs_lookup)
    family_facts = shuffled_join(
        filter_by_key_ranges(facts, facts_to_enrich, "transaction_id"),
        facts_to_enrich.select("transaction_id").distinct(),
        "transaction_id",
        "left_semi",
    )
    enriched_facts = shuffled_join(
        facts_to_enrich, family_values(family_facts), "transaction_id", "left"
    )
    terms = _select_fact_terms(
        union_by_name(enriched_facts, matched_facts.filter(~needs_lookup))
    )
    return count_copies(terms.drop("transaction_id"))


def build_charges(
    settlements: DataFrame,
    terms: DataFrame,
    how: str = "left",
    foreign_amex_issuer: str = FOREIGN_AMEX_ISSUER,
) -> DataFrame:
    """Add the :data:`FEE_TERMS_SCHEMA` columns and ``join_key`` to settlements.

    ``terms`` is the output of :func:`build_fact_terms`. Each result row represents ``copies`` rows
    of :func:`repair_settlements`, so a code that is a hot key in both tables costs the sum of its
    row counts rather than their product. An ``inner`` join drops settlements without facts, which
    would not match any rate anyway.
    """
    joined = shuffled_join(settlements, terms, "transaction_code", how)
    repaired = _apply_repairs(joined, foreign_amex_issuer)
    return _with_join_key(
        repaired.withColumns(
            {
                "copies": F.expr("coalesce(copies, 1)"),
                "settlement_day": F.expr(SETTLEMENT_DAY_EXPR),
                "trx_date": F.expr("CAST(transaction_date AS date)"),
                "applied_var_fee": F.expr(
                    f"CAST(variable_fee_rate * 100 AS {PERCENT_TYPE})"
                ),
                "applied_fixed_fee": F.expr("fixed_fee_rate"),
            }
        )
    )


def charged_sales() -> Column:
    """Return the sales amount of a :func:`build_charges` row, weighted by ``copies``."""
    return F.expr("gross_amount * copies")


def fee_groups(
    charges: DataFrame, by: Sequence[str] = (), tax_factor: Decimal = TAX_FACTOR
) -> DataFrame:
    """Aggregate distinct transactions, sales and net commission by ``by`` and the fee terms."""
    net_fee = net_of_tax("commission_amount", tax_factor) * F.expr("copies")
    groups = charges.groupBy(*by, *FEE_TERMS_SCHEMA).agg(
        F.expr("count(DISTINCT transaction_code) AS trx_count"),
        F.sum(charged_sales()).cast(TOTAL_TYPE).alias("sales_volume"),
        F.sum(net_fee).cast(WHOLE_AMOUNT_TYPE).alias("total_fee"),
    )
    flag, mcc, *other_terms = FEE_TERMS_SCHEMA
    return _with_join_key(
        groups.selectExpr(
            *by, flag, mcc, "trx_count", "sales_volume", "total_fee", *other_terms
        )
    )


def _with_family_aggregates(facts: DataFrame) -> DataFrame:
    """Add family aggregates with a single-shuffle window, or a group-by and join for hot keys."""

    def aggregate_with_window(rows: DataFrame) -> DataFrame:
        over_clause = "OVER (PARTITION BY transaction_id)"
        return rows.selectExpr(
            "*",
            *(
                f"{expr} {over_clause} AS {name}"
                for name, expr in _FAMILY_AGGREGATES.items()
            ),
        )

    def aggregate_with_join(rows: DataFrame) -> DataFrame:
        return splittable_join(rows, family_values(rows), "transaction_id", "left")

    hot_keys = HotKeys(facts, "transaction_id", LARGE_FAMILY)
    return _select_fact_terms(
        hot_keys.divide(aggregate_with_window, aggregate_with_join, facts)
    )


def _select_fact_terms(facts: DataFrame) -> DataFrame:
    """Select the fact terms; family-derived values are null when ``transaction_id`` is null."""
    null_if_no_family = "IF(transaction_id IS NULL, NULL, {})".format
    return facts.selectExpr(
        "transaction_code",
        "transaction_id",
        "card_present_flag",
        "mcc_code",
        f"""IF(transaction_origin = {UNKNOWN_ORIGIN},
               {null_if_no_family(f"coalesce(origin_fix, {UNKNOWN_ORIGIN})")},
               transaction_origin) AS fact_origin""",
        f"{null_if_no_family(f'coalesce(mcc_code_fix, {UNKNOWN_MCC})')} AS family_mcc",
        f"{null_if_no_family('theoretical_fee_max')} AS family_fee",
    )


def _apply_repairs(joined: DataFrame, foreign_amex_issuer: str) -> DataFrame:
    flagged = joined.withColumn(
        "foreign_issuer", F.col("issuer_name") == foreign_amex_issuer
    )
    return flagged.selectExpr(
        "* EXCEPT (foreign_issuer)",
        f"IF({IS_CANCELLATION}, family_mcc, mcc_code) AS mcc_code_corrected",
        f"IF({IS_CANCELLATION} AND variable_fee_rate <> 0, family_fee, NULL)"
        " AS theoretical_fee_lookup",
        """CASE WHEN card_brand = 'AMEX' THEN IF(foreign_issuer, 'Internacional', 'Nacional')
                ELSE fact_origin END AS transaction_origin""",
    ).selectExpr(
        "*",
        "IF(transaction_origin = 'Internacional', 'INTERNACIONAL', product_category) AS category",
    )


def _with_join_key(rows: DataFrame) -> DataFrame:
    key = rate_key(
        tax_id_body("merchant_id"), "mcc_code_corrected", "card_brand", "category"
    )
    return rows.withColumn("join_key", key)
