"""Analyze transaction families, each consisting of a sale and its cancellations."""

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import PERCENT_TYPE, TOTAL_TYPE
from tillproof.operators.graphs import connected_components
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.operators.sequences import as_of_join
from tillproof.plans.fee_charges import IS_CANCELLATION, IS_SALE
from tillproof.plans.settlement_controls import current_versions
from tillproof.sources.scratch import materialize


def match_cancellations(settlements: DataFrame, facts: DataFrame) -> DataFrame:
    """As-of join each cancellation to its family's latest sale and compute the rate difference."""
    members = materialize(
        _get_family_members(
            settlements, facts, "transaction_date", "variable_fee_rate"
        ),
        "family-members",
    )
    cancellations = members.filter(IS_CANCELLATION)
    cancelled_families = cancellations.select("transaction_id").distinct()
    sales = members.filter(IS_SALE).select(
        "transaction_id", "transaction_date", "id", "variable_fee_rate"
    )
    sales = splittable_join(sales, cancelled_families, "transaction_id", "left_semi")
    matched = as_of_join(
        cancellations, sales, "transaction_id", "transaction_date", "sale"
    )
    return matched.selectExpr(
        "id",
        "transaction_id",
        "sale.id AS sale_id",
        "datediff(CAST(transaction_date AS date), CAST(sale.transaction_date AS date))"
        " AS days_after",
        f"CAST(variable_fee_rate - sale.variable_fee_rate AS {PERCENT_TYPE}) AS rate_difference",
    )


def find_over_cancelled_families(settlements: DataFrame, facts: DataFrame) -> DataFrame:
    """Find families whose total cancelled amount exceeds their total sales."""
    return (
        _get_family_members(settlements, facts, "gross_amount")
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            *sums_or_zero(TOTAL_TYPE, sold="gross_amount", where=IS_SALE),
            *sums_or_zero(
                TOTAL_TYPE, cancelled="abs(gross_amount)", where=IS_CANCELLATION
            ),
            *named_exprs(cancellations=f"count_if({IS_CANCELLATION})"),
        )
        .select("*", *cast_columns(TOTAL_TYPE, excess="cancelled - sold"))
        .filter("cancellations > 0 AND excess > 0")
    )


def find_linked_families(facts: DataFrame) -> DataFrame:
    """Assign each family to a connected component, linking families by shared transaction codes."""
    components = connected_components(facts, "transaction_id", "transaction_code")
    return (
        union_by_name(facts.select("transaction_id").dropna(), components)
        .groupBy("transaction_id")
        .agg(
            *named_exprs(
                group_id="coalesce(max(component), transaction_id)",
                group_families="coalesce(max(component_size), 1)",
            )
        )
    )


def _get_family_members(
    settlements: DataFrame, facts: DataFrame, *columns: str
) -> DataFrame:
    """Return current sales and cancellations, each with its code's minimum ``transaction_id``."""
    current = current_versions(
        settlements, "transaction_code", "transaction_type", *columns
    )
    family_ids = facts.groupBy("transaction_code").agg(
        *named_exprs(transaction_id="min(transaction_id)")
    )
    members = current.filter(f"{IS_SALE} OR {IS_CANCELLATION}")
    return splittable_join(members, family_ids, "transaction_code", "left").drop(
        "transaction_code"
    )
