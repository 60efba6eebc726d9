"""Summarize fee errors by class: overall, for the latest day and month to date, and historically."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import format_sql_dates
from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import (
    TAX_FACTOR,
    TOTAL_TYPE,
    UNROUNDED_TYPE,
    format_thousands,
)
from tillproof.operators.layouts import (
    Schema,
    conform_to_schema,
    create_single_row_df,
    union_by_name,
)
from tillproof.operators.sequences import count_daily_distinct
from tillproof.plans import fee_audit, fee_charges
from tillproof.plans.fee_audit import STANDARD_RULES, ErrorRules
from tillproof.plans.fee_charges import FEE_TERMS_SCHEMA, FOREIGN_AMEX_ISSUER, Scope
from tillproof.sources.scratch import materialize

# Labels that report consumers expect for the grand total, the latest day and the month to date.
TOTAL_LABEL = "TOTAL GENERAL"
DAY_SCOPE = "diario"
MONTH_SCOPE = "MTD"

CLASS_TOTALS_SCHEMA: Schema = {
    "error_classification": "string",
    "affected_transactions": "bigint",
    "affected_sales": TOTAL_TYPE,
    "total_quantified_error": UNROUNDED_TYPE,
}

DAY_AND_MONTH_SCHEMA: Schema = {
    "error_classification": "string",
    "affected_transactions": "bigint",
    "affected_transactions_mtd": "bigint",
    "affected_sales": TOTAL_TYPE,
    "affected_sales_mtd": TOTAL_TYPE,
    "total_quantified_error": UNROUNDED_TYPE,
    "total_quantified_error_mtd": UNROUNDED_TYPE,
}


def compute_class_totals(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum transactions, sales and signed error, grouped by ``by`` and error class."""
    return errors.groupBy(*by, "error_classification").agg(*_build_measures())


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Return :func:`compute_class_totals` ranked by descending overcharge, plus a total row."""
    return _with_sort_position(compute_class_totals(_with_total_rows(errors)))


def get_latest_charges(
    settlements: DataFrame,
    facts: DataFrame,
    scope: Scope | None = None,
    foreign_amex_issuer: str = FOREIGN_AMEX_ISSUER,
) -> DataFrame:
    """Return charges for the latest ``settlement_day`` and its month, tagged with ``audit_scopes``.

    The latest day is computed over the whole table, regardless of ``scope``.
    """
    # Collect the date to the driver so that the filter can be pushed down to the scan.
    (latest_day,) = settlements.agg(F.max("settlement_day")).first()
    mtd_settlements = settlements.filter(
        F.col("settlement_day") >= F.trunc(F.lit(latest_day), "month")
    )
    mtd_settlements = materialize(
        fee_charges.filter_by_scope(mtd_settlements, scope).drop("id", "store_id"),
        "month",
    )
    terms = fee_charges.build_fact_terms_for_settlements(mtd_settlements, facts)
    audit_scopes = F.when(
        F.col("settlement_day") == latest_day,
        F.expr(f"array('{DAY_SCOPE}', '{MONTH_SCOPE}')"),
    ).otherwise(F.expr(f"array('{MONTH_SCOPE}')"))
    charges = fee_charges.build_charges(
        mtd_settlements, terms, "inner", foreign_amex_issuer
    )
    return charges.withColumn("audit_scopes", audit_scopes)


def get_latest_period_details(
    charges: DataFrame,
    rates: DataFrame,
    rules: ErrorRules = STANDARD_RULES,
    tax_factor: Decimal = TAX_FACTOR,
    folded: bool = False,
) -> DataFrame:
    """Return the discrepancies in :func:`get_latest_charges` output, per ``audit_scope``.

    Both periods share one pass over the joins and are exploded just before grouping, because
    distinct counts are not additive. Set ``folded`` if the rows will only be summed.
    """
    mismatched_charges = fee_audit.filter_mismatched_charges(charges, rates)
    exploded = mismatched_charges.withColumn("audit_scope", F.explode("audit_scopes"))
    compare = fee_audit.compare_folded if folded else fee_audit.compare_fees
    comparisons = compare(
        fee_charges.fee_groups(exploded, ["audit_scope"], tax_factor), rates
    )
    return fee_audit.select_error_details(
        fee_audit.compute_error_costs(comparisons, rules), ["audit_scope"]
    )


def summarize_day_and_month(details: DataFrame) -> DataFrame:
    """Pivot :func:`get_latest_period_details` output into daily and MTD totals, in report order."""
    return conform_to_schema(
        _with_sort_position(_compute_period_totals(details)), DAY_AND_MONTH_SCHEMA
    )


def build_report_table(details: DataFrame) -> DataFrame:
    """Format the :func:`summarize_day_and_month` totals, with the month's transaction date range."""
    label, *measures = DAY_AND_MONTH_SCHEMA
    date_bounds = {"fecha_min": "min(first_day)", "fecha_max": "max(last_day)"}
    return (
        _with_sort_position(_compute_period_totals(details), **date_bounds)
        .withColumns({name: format_thousands(name) for name in measures})
        .selectExpr("sort_position", label, *measures, *date_bounds)
    )


def build_daily_history(
    mismatched_charges: DataFrame, rates: DataFrame, audit_days: Sequence[date]
) -> DataFrame:
    """Compute the :func:`summarize_day_and_month` totals as of each of ``audit_days``, in one pass.

    ``mismatched_charges`` must cover each audit day's month from the first of the month.
    """
    daily_groups = count_daily_distinct(
        mismatched_charges,
        [*FEE_TERMS_SCHEMA, "join_key"],
        "settlement_day",
        "transaction_code",
        {"sales_volume": fee_charges.charged_sales()},
    )
    measures = ("items", "new_items", "sales_volume")
    daily_totals = (
        fee_audit.compute_error_costs(
            fee_audit.compare_folded(daily_groups, rates, measures=measures)
        )
        .groupBy("settlement_day", "error_classification")
        .agg(
            *sums_or_zero("bigint", "items", "new_items"),
            *sums_or_zero(TOTAL_TYPE, "sales_volume"),
            *sums_or_zero(UNROUNDED_TYPE, "quantified_error"),
        )
    )
    days_expr = f"array({format_sql_dates(audit_days)})"
    rest_of_month = "day -> day >= settlement_day AND day <= last_day(settlement_day)"
    exploded = daily_totals.selectExpr(
        "*", f"explode(filter({days_expr}, {rest_of_month})) AS audit_day"
    )
    audit_days_df = mismatched_charges.sparkSession.sql(
        f"SELECT explode({days_expr}) AS audit_day"
    )
    is_audit_day = "settlement_day = audit_day"
    return (
        _with_total_rows(exploded, audit_days_df)
        .groupBy("audit_day", "error_classification")
        .agg(
            *_build_measures("items", where=is_audit_day),
            *_build_measures("new_items", suffix="_mtd"),
        )
        .select("audit_day", *DAY_AND_MONTH_SCHEMA)
    )


def _build_measures(
    count_column: str = "trx_count", where: str | None = None, suffix: str = ""
) -> list[Column]:
    source_columns = {
        "affected_transactions": count_column,
        "affected_sales": "sales_volume",
        "total_quantified_error": "quantified_error",
    }
    return [
        total
        for name, column in source_columns.items()
        for total in sums_or_zero(
            CLASS_TOTALS_SCHEMA[name], where=where, **{name + suffix: column}
        )
    ]


def _with_total_rows(
    errors: DataFrame, required_groups: DataFrame | None = None
) -> DataFrame:
    """Duplicate each row under the total label, with a placeholder so empty input has a total too.

    ``required_groups`` holds the combinations of other grouping columns that must have a total.
    """
    labels = F.expr(f"explode(array(error_classification, '{TOTAL_LABEL}'))")
    placeholders = (
        create_single_row_df(errors.sparkSession)
        if required_groups is None
        else required_groups
    )
    return union_by_name(
        errors.withColumn("error_classification", labels),
        placeholders.withColumn("error_classification", F.lit(TOTAL_LABEL)),
    )


def _compute_period_totals(details: DataFrame) -> DataFrame:
    # The daily rows are a subset of the month-to-date rows, so the date range needs no filter.
    return (
        _with_total_rows(details)
        .groupBy("error_classification")
        .agg(
            *_build_measures(where=f"audit_scope = '{DAY_SCOPE}'"),
            *_build_measures(where=f"audit_scope = '{MONTH_SCOPE}'", suffix="_mtd"),
            *named_exprs(first_day="min(trx_date)", last_day="max(trx_date)"),
        )
    )


def _with_sort_position(classes: DataFrame, **global_aggregates: str) -> DataFrame:
    """Add ``sort_position`` and any ``global_aggregates`` to input with one row per error class."""
    sort_struct = f"""struct(error_classification = '{TOTAL_LABEL}', -total_quantified_error,
                      error_classification, struct(*) AS figures)"""
    return (
        classes.agg(
            *named_exprs(
                lines=f"sort_array(collect_list({sort_struct}))", **global_aggregates
            )
        )
        .selectExpr("*", "posexplode(lines.figures) AS (place, figures)")
        .selectExpr("figures.*", "place + 1 AS sort_position", *global_aggregates)
        .orderBy("sort_position")
    )
