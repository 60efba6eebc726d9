"""Learn new error classification rules from discrepancies that existing rules leave unclassified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import TOTAL_TYPE, UNROUNDED_TYPE, percent_of
from tillproof.plans.fee_audit import STANDARD_RULES, UNCLASSIFIED, ErrorRules
from tillproof.sources.scratch import materialize

# Columns that a rule can test for equality with any observed value.
ATTRIBUTES = (
    "card_present_flag",
    "mcc_code_corrected",
    "card_brand",
    "category",
    "transaction_type",
    "is_installment",
    "fee_difference",
)

# Additional predicates that a rule can use, describing how a fee relates to its contract.
SYMPTOM_CONDITIONS = (
    "applied_var_fee IS NULL",
    "fee_card_present IS NULL",
    "fee_card_not_present IS NULL",
    "applied_var_fee = fee_card_present",
    "applied_var_fee = fee_card_not_present",
    "applied_var_fee <> theoretical_fee_lookup",
    "coalesce(card_present_flag, '') NOT IN ('Si', 'No')",
    "abs(nullif(fee_difference, 0)) <= 0.01",
    "fee_difference >= 1",
    "fee_difference <= -1",
)

# Expands a condition set into every single condition and every unordered pair of conditions.
_CANDIDATE_RULES_EXPR = """explode(flatten(transform(conditions, (first, place) -> concat(
    array(array(first)),
    transform(slice(conditions, place + 2, size(conditions)), second -> array(first, second))
)))) AS candidate"""


def discover_rules(
    fee_comparisons: DataFrame,
    known_rules: ErrorRules = STANDARD_RULES,
    min_precision: float = 0.9,
    min_discrepancies: int = 5,
) -> DataFrame:
    """Learn an ordered list of one- or two-condition rules, with coverage metrics for each.

    Uses greedy sequential covering: each iteration selects the rule that covers the most remaining
    unclassified discrepancies while meeting ``min_precision``, until no rule qualifies. Each
    ``rule`` is a SQL predicate that can be added, in order, to
    :class:`~tillproof.plans.fee_audit.ErrorRules`. The row with a null rule is the uncovered remainder.

    ``fee_comparisons`` comes from :func:`~tillproof.plans.fee_audit.compare_folded`. Iterations run
    on counts pre-aggregated by distinct condition set rather than on individual rows.
    """
    condition_counts = materialize(
        _count_by_condition_set(fee_comparisons, known_rules), "error-profiles"
    )
    count_exprs = sums_or_zero("bigint", "discrepancies", "correct_charges")
    num_unclassified = condition_counts.agg(*count_exprs).first().discrepancies
    remaining, cases = condition_counts, []
    while True:
        best_rule = (
            remaining.selectExpr("*", _CANDIDATE_RULES_EXPR)
            .groupBy("candidate")
            .agg(*count_exprs)
            .filter(f"discrepancies >= {max(min_discrepancies, 1):d}")
            .filter(
                f"discrepancies >= {min_precision!r}D * (discrepancies + correct_charges)"
            )
            .orderBy(
                F.desc("discrepancies"),
                "correct_charges",
                F.size("candidate"),
                "candidate",
            )
            .first()
        )
        if best_rule is None:
            break
        matches_rule = (
            F.size(F.array_except(F.lit(best_rule.candidate), "conditions")) == 0
        )
        cases.append(
            F.when(
                matches_rule,
                _rule_struct(len(cases) + 1, " AND ".join(best_rule.candidate)),
            )
        )
        remaining = remaining.filter(~matches_rule)
    return (
        condition_counts.withColumn(
            "first_match", F.coalesce(*cases, _rule_struct(len(cases) + 1, None))
        )
        .groupBy("first_match.rule_no", "first_match.rule")
        .agg(
            *count_exprs,
            *sums_or_zero("bigint", "affected_transactions"),
            *sums_or_zero(TOTAL_TYPE, "affected_sales"),
            *sums_or_zero(UNROUNDED_TYPE, "total_quantified_error"),
        )
        .filter("discrepancies > 0")
        .selectExpr(
            "*",
            "discrepancies / (discrepancies + correct_charges) AS rule_precision",
            f"try_divide(discrepancies, {num_unclassified}) AS share_of_unclassified",
        )
        .orderBy("rule_no")
    )


def _rule_struct(rule_no: int, rule_sql: str | None) -> Column:
    return F.struct(
        F.lit(rule_no).alias("rule_no"), F.lit(rule_sql).cast("string").alias("rule")
    )


def _count_by_condition_set(
    fee_comparisons: DataFrame, known_rules: ErrorRules
) -> DataFrame:
    """Count correct charges and unclassified discrepancies by the set of conditions they satisfy."""
    dtypes = dict(fee_comparisons.dtypes)

    def to_sql_literal(column: str) -> str:
        return (
            rf"quote(replace({column}, '\\', '\\\\'))"
            if dtypes[column] == "string"
            else column
        )

    flags = {
        f"symptom_{index}": predicate
        for index, predicate in enumerate(SYMPTOM_CONDITIONS)
    }
    conditions = F.array(
        *(
            F.expr(f"concat('{name} = ', {to_sql_literal(name)})")
            for name in ATTRIBUTES
        ),
        *(F.when(F.expr(flag), predicate) for flag, predicate in flags.items()),
    )
    is_discrepancy = "NOT fee_comparison"
    return (
        fee_comparisons.filter(
            F.col("fee_comparison") | (known_rules.label() == UNCLASSIFIED)
        )
        .withColumn("error", percent_of("fee_difference", "sales_volume"))
        .groupBy(*ATTRIBUTES, *named_exprs(**flags))
        .agg(
            *sums_or_zero("bigint", correct_charges="copies", where="fee_comparison"),
            *sums_or_zero("bigint", discrepancies="copies", where=is_discrepancy),
            *sums_or_zero(
                "bigint", affected_transactions="trx_count", where=is_discrepancy
            ),
            *sums_or_zero(
                TOTAL_TYPE, affected_sales="sales_volume", where=is_discrepancy
            ),
            *sums_or_zero(
                UNROUNDED_TYPE, total_quantified_error="error", where=is_discrepancy
            ),
        )
        .withColumn("conditions", F.array_compact(conditions))
    )
