"""Compare charged fees with contracted rates, then quantify and classify the discrepancies."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.money import PERCENT_TYPE, percent_of
from tillproof.operators.joins import count_copies, shuffled_join
from tillproof.plans.fee_charges import fee_groups

# Known fee error classes. A discrepancy gets the label of the first matching condition.
ERROR_CLASSES = {
    "Error 1: MCC en 0": "mcc_code_corrected = '0'",
    "Error 2: Tarifa en 0 sin cuotas": "applied_var_fee = 0 AND is_installment = 0",
    "Error 3: Tarifa en 0 para Cuotas": "applied_var_fee = 0 AND is_installment = 1",
    "Error 4: Cuotas con tarifa modificada": "applied_var_fee = 1 AND is_installment = 1",
    "Error 5: Cuotas con tarifa internacional": "applied_var_fee > 1 AND is_installment = 1",
}
UNCLASSIFIED = "No clasificados"

RATE_TERMS = ("start_date", "end_date", "fee_card_present", "fee_card_not_present")
CONTRACTED_FEE = "IF(card_present_flag = 'Si', fee_card_present, fee_card_not_present)"

_IN_FORCE = "trx_date >= start_date AND trx_date <= end_date"
_MATCHES_CONTRACT = (
    f"(card_present_flag IN ('Si', 'No') AND applied_var_fee = {CONTRACTED_FEE})"
)
_FEE_MATCHES = (
    f"coalesce({_MATCHES_CONTRACT} OR applied_var_fee = theoretical_fee_lookup, false)"
)


@dataclass(frozen=True)
class ErrorRules:
    """Rules for classifying discrepancies and excluding accepted classes from the audit.

    ``classes`` maps each label to a SQL condition on the columns of :func:`compare_fees`.
    """

    classes: Mapping[str, str] = field(default_factory=ERROR_CLASSES.copy)
    excluded: Collection[str] = ()

    def label(self) -> Column:
        candidates = (
            F.when(F.expr(condition), label)
            for label, condition in self.classes.items()
        )
        return F.coalesce(*candidates, F.lit(UNCLASSIFIED))


STANDARD_RULES = ErrorRules()


def compare_fees(
    groups: DataFrame, rates: DataFrame, rate_by: Sequence[str] = ()
) -> DataFrame:
    """Join each fee group to every rate in effect for its key on its transaction date.

    Unmatched groups are dropped, and overlapping rates produce one row each;
    :func:`tillproof.plans.fee_findings.compute_audit_coverage` measures both. A fee is correct if
    it equals the contracted fee or, for a cancellation, the fee of its family. ``rate_by`` lists
    additional join keys.
    """
    join_keys = [*rate_by, "join_key"]
    return _compare_with_rates(groups, rates.select(*join_keys, *RATE_TERMS), join_keys)


def compare_folded(
    groups: DataFrame,
    rates: DataFrame,
    rate_by: Sequence[str] = (),
    measures: Sequence[str] = ("trx_count", "sales_volume", "total_fee"),
) -> DataFrame:
    """Compare like :func:`compare_fees` with deduplicated rates, for callers that only sum rows.

    Duplicate rates produce a single row, with the duplicate count in ``copies`` and each of
    ``measures`` multiplied by that count.
    """
    join_keys = [*rate_by, "join_key"]
    comparisons = _compare_with_rates(
        groups, count_copies(rates.select(*join_keys, *RATE_TERMS)), join_keys
    )
    return comparisons.withColumns(
        {name: F.expr(f"{name} * copies") for name in measures}
    )


def filter_mismatched_charges(
    charges: DataFrame, rates: DataFrame, rate_by: Sequence[str] = ()
) -> DataFrame:
    """Return the charges that differ from at least one rate in effect.

    The predicate uses only fee terms, so it keeps or drops whole fee groups. Most fees are correct,
    so filtering them out first avoids nearly all of the shuffle for the distinct counts.
    """
    join_keys = [*rate_by, "join_key"]
    rate_terms = rates.select(*join_keys, *RATE_TERMS).distinct()
    return shuffled_join(
        charges,
        rate_terms,
        join_keys,
        "left_semi",
        f"{_IN_FORCE} AND NOT {_FEE_MATCHES}",
    )


def compute_error_costs(
    comparisons: DataFrame, rules: ErrorRules = STANDARD_RULES
) -> DataFrame:
    """Return failed comparisons with their class and signed cost; overcharges are positive."""
    errors = comparisons.filter("NOT fee_comparison").withColumns(
        {
            "theoretical_fee": F.expr(CONTRACTED_FEE),
            "quantified_error": percent_of("fee_difference", "sales_volume"),
            "error_classification": rules.label(),
        }
    )
    if rules.excluded:
        return errors.filter(~F.col("error_classification").isin(*rules.excluded))
    return errors


def discrepancies(
    charges: DataFrame,
    rates: DataFrame,
    rate_by: Sequence[str] = (),
    rules: ErrorRules = STANDARD_RULES,
    folded: bool = False,
) -> DataFrame:
    """Return the audit detail rows for ``charges``, using :func:`compare_folded` if ``folded``."""
    compare = compare_folded if folded else compare_fees
    groups = fee_groups(filter_mismatched_charges(charges, rates, rate_by), rate_by)
    return select_error_details(
        compute_error_costs(compare(groups, rates, rate_by), rules), rate_by
    )


def select_error_details(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the ``by`` columns followed by the error detail columns delivered to analysts."""
    return errors.selectExpr(
        *by,
        "merchant_id",
        "mcc_code_corrected",
        "card_brand",
        "category",
        "transaction_origin",
        "transaction_type",
        "card_present_flag",
        "is_installment",
        "trx_date",
        "start_date",
        "end_date",
        "sales_volume",
        "trx_count",
        "total_fee",
        "applied_var_fee AS applied_fee_var",
        "applied_fixed_fee AS applied_fee_fixed",
        "fee_card_present AS theoretical_fee_cp",
        "fee_card_not_present AS theoretical_fee_cnp",
        "theoretical_fee_lookup",
        "fee_comparison",
        "fee_difference",
        "theoretical_fee",
        "quantified_error",
        "error_classification",
    )


def _compare_with_rates(
    groups: DataFrame, rates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    expected_fee = f"coalesce(IF({_MATCHES_CONTRACT}, NULL, theoretical_fee_lookup), {CONTRACTED_FEE})"
    return shuffled_join(groups, rates, join_keys, "inner", _IN_FORCE).selectExpr(
        "*",
        f"{_FEE_MATCHES} AS fee_comparison",
        f"CAST(applied_var_fee - {expected_fee} AS {PERCENT_TYPE}) AS fee_difference",
    )
