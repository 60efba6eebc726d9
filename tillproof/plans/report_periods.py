"""Validate and recompute the rolling-period columns of the weekly report.

A column such as ``SUMA(Ventas Ult. 3)`` must be non-zero in exactly the weeks of its period.
``cells`` has one row per file, sheet row and measure.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, sql_string_literal, sums_or_zero
from tillproof.functions.money import TOTAL_TYPE
from tillproof.operators.layouts import Schema, union_by_name

# Only summed measures are subject to the period rules.
CHECKED_MARKER = "SUMA"

CHECK_RESULTS_SCHEMA: Schema = {
    "file_path": "string",
    "measure_name": "string",
    "token": "string",
    "expected_count": "int",
    "actual_count": "bigint",
    "count_ok": "boolean",
    "expected_week": "int",
    "actual_week": "int",
    "week_ok": "boolean",
}

FILE_OUTCOMES_SCHEMA: Schema = {
    "file_path": "string",
    "readable": "boolean",
    "checks": "bigint",
    "failed_checks": "bigint",
    "all_ok": "boolean",
}

_COLUMN_KEY = ("file_path", "measure_name")
_FAILED = "token IS NOT NULL AND (count_ok AND week_ok) IS NOT TRUE"
_ALL_OK = "checks > 0 AND failed_checks = 0 AS all_ok"


class Period(NamedTuple):
    """``weeks`` consecutive weeks that end ``weeks_back`` weeks before the evaluation week."""

    name: str
    token: str
    weeks: int
    weeks_back: int = 0


def periods(week: int) -> tuple[Period, ...]:
    """Return the report's periods for ISO week ``week`` in column order, with their header tokens."""
    if not 1 <= week <= 53:
        raise ValueError(f"{week} is not an ISO week number")
    return (
        Period("last_1", "Ult. año (n) v", 1),
        Period("last_3", "Ult. 3", 3),
        Period("last_4", "Ult. 4", 4),
        Period("last_5", "Ult. 5", 5),
        Period("last_12", "12", 12),
        Period("semester", "Semestre", 24),
        Period("last_52", "52", 52),
        Period("ytd", "YTD", week),
        Period("back_1", "-1", 1, weeks_back=1),
        Period("back_2", "-2", 1, weeks_back=2),
        Period("back_3", "-3", 1, weeks_back=3),
    )


def verdicts(
    cells: DataFrame,
    week: int,
    blank_is_zero: bool = False,
    rules: Sequence[Period] = (),
) -> DataFrame:
    """Validate each column's populated cell count and last week against each period in its header.

    A period of N weeks must have N populated cells, and the N-th in sheet order must fall in the
    period's last week. Blank and text cells count as populated unless ``blank_is_zero``.
    ``rules`` overrides the default :func:`periods`.
    """
    checked_cells = cells.filter(f"contains(measure_name, '{CHECKED_MARKER}')")
    check_results = _validate_columns(
        checked_cells, week, blank_is_zero, rules or periods(week)
    )
    return check_results.filter("token IS NOT NULL")


def compute_file_status(cells: DataFrame, week: int) -> DataFrame:
    """Count each file's checks, failed checks, and columns matching zero or multiple periods."""
    return (
        _validate_columns(cells, week, blank_is_zero=False, rules=periods(week))
        .groupBy(*_COLUMN_KEY)
        .agg(*named_exprs(checks="count(token)", failed_checks=f"count_if({_FAILED})"))
        .groupBy("file_path")
        .agg(
            *sums_or_zero("bigint", "checks", "failed_checks"),
            *named_exprs(
                unchecked_measures="count_if(checks = 0)",
                ambiguous_measures="count_if(checks > 1)",
            ),
        )
        .selectExpr("*", _ALL_OK)
    )


def compute_file_outcomes(sheets: DataFrame, check_results: DataFrame) -> DataFrame:
    """Return one row per workbook, readable or not. A workbook passes if checks ran and none failed."""
    return (
        union_by_name(sheets.select("file_path", "problem"), check_results)
        .groupBy("file_path")
        .agg(
            *named_exprs(
                readable="count(problem) = 0",
                checks="count(token)",
                failed_checks=f"count_if({_FAILED})",
            )
        )
        .selectExpr("*", _ALL_OK)
    )


def find_week_mismatches(cells: DataFrame, year: int, week: int) -> DataFrame:
    """Find each column's ISO weeks that are wrongly zero (``missing``) or populated (``extra``)."""
    checked_cells = cells.filter(f"contains(measure_name, '{CHECKED_MARKER}')")
    header_periods = f"inline({_header_periods_expr(periods(week))})"
    populated_weeks = checked_cells.filter(
        f"{_is_populated_expr(False)} AND year_no IS NOT NULL AND week_no IS NOT NULL"
    ).selectExpr(
        *_COLUMN_KEY, "year_no", "week_no", "true AS is_filled", header_periods
    )
    week_start = date.fromisocalendar(year, week, 1)
    expected_weeks = (
        checked_cells.select(*_COLUMN_KEY)
        .distinct()
        .selectExpr("*", header_periods)
        .selectExpr("*", "explode(sequence(weeks_back, weeks_back + weeks - 1)) AS age")
        .selectExpr(
            "*", f"date_sub(DATE '{week_start}', 7 * age) AS day", "false AS is_filled"
        )
        .selectExpr(
            "*", "extract(YEAROFWEEK FROM day) AS year_no", "weekofyear(day) AS week_no"
        )
    )
    mismatch_type_expr = "CASE WHEN bool_and(is_filled) THEN 'extra' WHEN NOT any(is_filled) THEN 'missing' END"
    return (
        union_by_name(populated_weeks, expected_weeks)
        .groupBy(*_COLUMN_KEY, "token", "year_no", "week_no")
        .agg(*named_exprs(fault=mismatch_type_expr))
        .filter("fault IS NOT NULL")
    )


def compute_rolling_sales(settlements: DataFrame, year: int, week: int) -> DataFrame:
    """Compute each merchant's sales for every report period."""
    week_end = date.fromisocalendar(year, week, 7)

    def build_sales_expr(period: Period) -> str:
        end_inclusive = week_end - timedelta(weeks=period.weeks_back)
        start_exclusive = end_inclusive - timedelta(weeks=period.weeks)
        return f"IF(day > DATE '{start_exclusive}' AND day <= DATE '{end_inclusive}', gross_amount, NULL)"

    return (
        settlements.filter("merchant_id IS NOT NULL")
        .selectExpr(
            "merchant_id", "gross_amount", "CAST(transaction_date AS date) AS day"
        )
        .groupBy("merchant_id")
        .agg(
            *sums_or_zero(
                TOTAL_TYPE,
                **{period.name: build_sales_expr(period) for period in periods(week)},
            )
        )
    )


def _validate_columns(
    cells: DataFrame, week: int, blank_is_zero: bool, rules: Sequence[Period]
) -> DataFrame:
    """Return the check results, plus a null-token row for each column that matches no rule."""
    is_populated = _is_populated_expr(blank_is_zero)
    position_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(_COLUMN_KEY)} ORDER BY row_no)"
    )
    # No rule needs more cells than its period has weeks, and Spark applies this limit before the
    # shuffle, so the collected list stays small regardless of the column's row count.
    first_cells = (
        cells.filter(is_populated)
        .selectExpr(*_COLUMN_KEY, "week_no", f"{position_expr} AS position")
        .filter(f"position <= {max(rule.weeks for rule in rules)}")
        .selectExpr(*_COLUMN_KEY, "struct(position, week_no) AS cell")
    )
    column_stats = (
        union_by_name(
            cells.selectExpr(*_COLUMN_KEY, f"{is_populated} AS is_populated"),
            first_cells,
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            *named_exprs(
                actual_count="count_if(is_populated)",
                firsts="sort_array(collect_list(cell))",
            )
        )
    )
    return (
        column_stats.selectExpr("*", f"inline_outer({_header_periods_expr(rules)})")
        .selectExpr(
            *_COLUMN_KEY,
            "token",
            "weeks AS expected_count",
            "actual_count",
            "actual_count = weeks AS count_ok",
            f"{week:d} - weeks_back AS expected_week",
            "get(firsts, weeks - 1).week_no AS actual_week",
        )
        .selectExpr(
            "*",
            "IF(actual_count >= expected_count, actual_week <=> expected_week, NULL) AS week_ok",
        )
    )


def _is_populated_expr(blank_is_zero: bool) -> str:
    if blank_is_zero:
        return "coalesce(nanvl(cell_value, 0), 0) <> 0"
    return "cell_value IS DISTINCT FROM 0"


def _header_periods_expr(rules: Sequence[Period]) -> str:
    structs = ", ".join(
        f"""struct({sql_string_literal(rule.token)} AS token,
                   {rule.weeks:d} AS weeks, {rule.weeks_back:d} AS weeks_back)"""
        for rule in rules
    )
    matches_header = f"contains(measure_name, '{CHECKED_MARKER}') AND contains(measure_name, rule.token)"
    return f"filter(array({structs}), rule -> {matches_header})"
