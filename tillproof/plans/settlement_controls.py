"""Data quality checks on the settlement feed: versions, validity, duplicates and calculations."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.identifiers import is_well_formed
from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import INDEXED_AMOUNT_TYPE, TAX_FACTOR, TOTAL_TYPE
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.operators.sequences import CUMULATIVE_FRAME, with_running_total
from tillproof.plans.fee_charges import IS_SALE, UNKNOWN_MCC, UNKNOWN_ORIGIN
from tillproof.sources.schemas import SETTLEMENT_DAY_EXPR, SETTLEMENTS_SCHEMA

ACCEPTED = "accepted"

_REQUIRED_FIELDS = (
    "transaction_code",
    "settlement_date",
    "transaction_date",
    "merchant_id",
    "gross_amount",
    "variable_fee_rate",
)

# Keep the latest settlement date; break ties on the remaining columns, descending, in schema order.
_DEDUP_ORDER_COLUMNS = (
    "settlement_date",
    *(name for name in SETTLEMENTS_SCHEMA if name not in ("id", "settlement_date")),
)


def current_versions(settlements: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest version per id, optionally selecting only the given columns.

    The result doesn't depend on row order, so this can be applied incrementally to the union of
    its own output and new rows.
    """
    columns = columns or tuple(SETTLEMENTS_SCHEMA)[1:]
    # Prune sort columns after the last requested one, since they cannot affect the result.
    sort_columns = _DEDUP_ORDER_COLUMNS[
        : max(map(_DEDUP_ORDER_COLUMNS.index, columns)) + 1
    ]
    return (
        settlements.groupBy("id")
        .agg(*named_exprs(winner=f"max(struct({', '.join(sort_columns)}))"))
        .selectExpr("id", *(f"winner.{name}" for name in columns))
    )


def with_outcome(settlements: DataFrame) -> DataFrame:
    """Add ``outcome``: the first validation rule a row fails, or ``accepted``."""
    has_missing_field = F.expr(
        " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS)
    )
    return settlements.withColumn(
        "outcome",
        F.when(has_missing_field, "missing_field")
        .when(~is_well_formed("merchant_id"), "bad_merchant_id")
        .when(
            F.expr(f"{SETTLEMENT_DAY_EXPR} < CAST(transaction_date AS date)"),
            "settled_early",
        )
        .otherwise(ACCEPTED),
    )


def compute_outcome_totals(validated: DataFrame) -> DataFrame:
    """Compute the row count and gross amount per settlement day and outcome."""
    return validated.groupBy(
        *named_exprs(settlement_day=SETTLEMENT_DAY_EXPR), "outcome"
    ).agg(*named_exprs(row_count="count(*)"), *sums_or_zero(TOTAL_TYPE, "gross_amount"))


def find_cost_breaks(settlements: DataFrame, brand_costs: DataFrame) -> DataFrame:
    """Find ids that don't have exactly one settlement and one cost row matching on amount and day."""
    combined = union_by_name(
        settlements.selectExpr(
            "id",
            "true AS settled",
            "gross_amount",
            "CAST(transaction_date AS date) AS sale_day",
        ),
        brand_costs.selectExpr(
            "id",
            "false AS settled",
            "monto_total",
            "CAST(fecha_tx AS date) AS cost_day",
        ),
    )
    measures = {
        "settlement_rows": "count_if(settled)",
        "cost_rows": "count_if(NOT settled)",
        "settled_amount": "max(gross_amount)",
        "costed_amount": "max(monto_total)",
    }
    return (
        combined.groupBy("id")
        .agg(*named_exprs(**measures, same_day="max(sale_day) <=> max(cost_day)"))
        .selectExpr(
            "id",
            """CASE WHEN cost_rows = 0 THEN 'no_cost'
                    WHEN settlement_rows = 0 THEN 'no_settlement'
                    WHEN settlement_rows > 1 OR cost_rows > 1 THEN 'repeated'
                    WHEN settled_amount IS DISTINCT FROM costed_amount THEN 'amount_differs'
                    WHEN NOT same_day THEN 'day_differs' END AS status""",
            *measures,
        )
        .filter("status IS NOT NULL")
    )


def compute_fact_coverage(settlements: DataFrame, facts: DataFrame) -> DataFrame:
    """Report missing, duplicate and placeholder facts, and sales added by fan-out, per settlement day."""
    fact_stats = facts.groupBy("transaction_code").agg(
        *named_exprs(
            facts="count(*)",
            unknown_mcc=f"bool_or(mcc_code = {UNKNOWN_MCC})",
            unknown_origin=f"bool_or(transaction_origin = {UNKNOWN_ORIGIN})",
        )
    )
    return (
        splittable_join(settlements, fact_stats, "transaction_code", "left")
        .groupBy(*named_exprs(settlement_day=SETTLEMENT_DAY_EXPR))
        .agg(
            *named_exprs(
                settlement_rows="count(*)",
                no_fact="count_if(facts IS NULL)",
                many_facts="count_if(facts > 1)",
                unknown_mcc="count_if(unknown_mcc)",
                unknown_origin="count_if(unknown_origin)",
            ),
            *sums_or_zero(
                TOTAL_TYPE,
                inflated_amount="gross_amount * (facts - 1)",
                where="facts > 1",
            ),
        )
    )


def find_duplicate_payouts(settlements: DataFrame) -> DataFrame:
    """Find transactions paid the same amount on the same day under multiple settlement ids."""
    payouts = settlements.selectExpr(
        "transaction_code",
        f"{SETTLEMENT_DAY_EXPR} AS settlement_day",
        "gross_amount",
        "id",
    )
    return (
        payouts.dropna()
        .distinct()
        .groupBy("transaction_code", "settlement_day", "gross_amount")
        .agg(*named_exprs(payouts="count(*)", first_id="min(id)", last_id="max(id)"))
        .filter("payouts > 1")
        .select(
            "*", *cast_columns(TOTAL_TYPE, excess_amount="gross_amount * (payouts - 1)")
        )
    )


def find_miscalculated_commissions(
    settlements: DataFrame,
    tolerance: Decimal = Decimal(1),
    tax_factor: Decimal = TAX_FACTOR,
) -> DataFrame:
    """Find rows whose commission differs from what their fee terms imply by more than ``tolerance``."""
    net_fee_expr = (
        "gross_amount * variable_fee_rate + fixed_fee_rate * applied_exchange_rate"
    )
    # Cast to a narrower decimal so the product with the tax factor stays exact until it is rounded.
    expected_expr = (
        f"round(CAST({net_fee_expr} AS decimal(34,12)) * {Decimal(tax_factor):f}BD, 2)"
    )
    return (
        settlements.select(
            "id",
            "merchant_id",
            "gross_amount",
            "commission_amount",
            *cast_columns(TOTAL_TYPE, expected_commission=expected_expr),
        )
        .select(
            "*",
            *cast_columns(
                TOTAL_TYPE, difference="commission_amount - expected_commission"
            ),
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_index_price_deviations(settlements: DataFrame) -> DataFrame:
    """Find index unit prices that differ from the most common price on their transaction date.

    Fixed fees are denominated in that unit, so ``fixed_fee_error`` is the pre-tax overcharge
    caused by the deviating price.
    """
    prices = (
        settlements.dropna(subset=["transaction_date", "applied_exchange_rate"])
        .groupBy(
            *named_exprs(trx_date="CAST(transaction_date AS date)"),
            "applied_exchange_rate",
        )
        .agg(
            *named_exprs(settlement_rows="count(*)"),
            *sums_or_zero(INDEXED_AMOUNT_TYPE, units="fixed_fee_rate"),
        )
    )
    mode_expr = (
        "min(struct(-settlement_rows, applied_exchange_rate)).applied_exchange_rate"
    )
    daily_modes = prices.groupBy("trx_date").agg(*named_exprs(usual_rate=mode_expr))
    return (
        splittable_join(
            prices,
            daily_modes,
            "trx_date",
            "inner",
            "applied_exchange_rate <> usual_rate",
        )
        .select(
            "*",
            *cast_columns(
                TOTAL_TYPE,
                fixed_fee_error="units * (applied_exchange_rate - usual_rate)",
            ),
        )
        .drop("units")
    )


def find_irregular_instalments(
    settlements: DataFrame, min_gap_days: int = 20, max_gap_days: int = 40
) -> DataFrame:
    """Find monthly instalment payouts made too soon or too long after the previous one."""
    plan_key = ("merchant_id", "transaction_code")
    payout_days = (
        settlements.filter(f"{IS_SALE} AND is_installment = 1")
        .selectExpr(*plan_key, f"{SETTLEMENT_DAY_EXPR} AS settlement_day")
        .dropna()
        .distinct()
    )
    window_spec = f"PARTITION BY {', '.join(plan_key)} ORDER BY settlement_day"
    return (
        payout_days.selectExpr(
            "*", f"lag(settlement_day) OVER ({window_spec}) AS previous_day"
        )
        .selectExpr("*", "datediff(settlement_day, previous_day) AS gap_days")
        .filter(f"gap_days < {min_gap_days:d} OR gap_days > {max_gap_days:d}")
        .selectExpr("*", f"IF(gap_days < {min_gap_days:d}, 'early', 'late') AS fault")
    )


def sample_by_amount(settlements: DataFrame, points: int = 500) -> DataFrame:
    """Draw a monetary-unit sample, with sampling points spaced evenly over the total amount.

    The points are first assigned to blocks of 1,024 ids, so only the rows of the few selected
    blocks need to be sorted.
    """
    block_expr = "shiftright(id, 10) AS block"

    def prepare_amounts(df: DataFrame) -> DataFrame:
        latest_settlements = current_versions(df, "merchant_id", "gross_amount").filter(
            "gross_amount <> 0"
        )
        return latest_settlements.selectExpr(
            "*", block_expr, "abs(gross_amount) AS size"
        )

    def build_hits_expr(end: str) -> str:
        """Build SQL that counts sampling points in the interval of length ``size`` ending at ``end``."""
        points_up_to = f"({2 * points:d} * ({{}}) + grand_total) div (2 * grand_total)"
        return f"{points_up_to.format(end)} - {points_up_to.format(f'{end} - size')}"

    block_totals = (
        prepare_amounts(settlements)
        .groupBy("block")
        .agg(*sums_or_zero(TOTAL_TYPE, "size"))
    )
    # Safe to broadcast: there is at most one selected block per sampling point.
    selected_blocks = F.broadcast(
        with_running_total(block_totals, "block", "size")
        .filter(f"{build_hits_expr('running_total')} > 0")
        .selectExpr("block", "running_total - size AS before", "grand_total")
    )
    candidates = prepare_amounts(
        settlements.selectExpr("*", block_expr).join(
            selected_blocks, "block", "left_semi"
        )
    )
    running_total_expr = (
        f"before + sum(size) OVER (PARTITION BY block ORDER BY id {CUMULATIVE_FRAME})"
    )
    return (
        candidates.join(selected_blocks, "block")
        .select("*", *cast_columns(TOTAL_TYPE, running_amount=running_total_expr))
        .select("*", *cast_columns("int", hits=build_hits_expr("running_amount")))
        .filter("hits > 0")
        .select("id", "merchant_id", "gross_amount", "running_amount", "hits")
    )
