from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillproof.functions import dates, identifiers, money


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x``, preserving input order."""

    def run(expression, input_values, data_type="string"):
        string_array = F.lit(
            [None if x is None else str(x) for x in input_values]
        ).cast("array<string>")
        df = spark.range(1).select(
            F.explode(string_array.cast(f"array<{data_type}>")).alias("x")
        )
        return [value for (value,) in df.select(expression).collect()]

    return run


def test_billing_sunday_for_each_weekday_across_year_boundary(evaluate):
    days = [date(2024, 12, 30) + timedelta(days=offset) for offset in range(7)]
    first = date(2025, 1, 5)
    second = date(2025, 1, 12)
    assert evaluate(dates.billing_sunday("x"), days, "date") == [first] * 7
    assert (
        evaluate(dates.cutoff_billing_sunday("x"), days, "date")
        == [first] * 4 + [second] * 3
    )


def test_parses_only_iso_dates_and_open_ended_sentinels(evaluate):
    max_date = date(2050, 12, 31)
    valid = {"2024-02-29": date(2024, 2, 29), "inf": max_date, "Infinity": max_date}
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-5",
        "05/01/2025",
        "5411",
        "2025-01-05\n",
    ]
    invalid += [" inf", "INF", "", None]
    assert evaluate(dates.parse_end_date("x"), valid) == list(valid.values())
    assert set(evaluate(dates.parse_end_date("x"), invalid)) == {None}
    assert evaluate(dates.parse_date("x"), ["inf"]) == [None]


def test_current_month_upper_bound_is_day_after_as_of_date():
    as_of = date(2025, 6, 10)
    assert dates.month_bounds(date(2025, 6, 1), as_of) == (
        date(2025, 6, 1),
        date(2025, 6, 11),
    )
    assert dates.month_bounds(date(2024, 12, 9), as_of) == (
        date(2024, 12, 1),
        date(2025, 1, 1),
    )
    assert dates.month_bounds(date(2024, 6, 1), as_of) == (
        date(2024, 6, 1),
        date(2024, 7, 1),
    )
    assert dates.format_month_title(date(2024, 12, 9)) == "Diciembre 2024"


def test_parse_percent_accepts_only_plain_decimals(evaluate):
    valid = ["1.45", "1.4500", "-0.5", "007", "999.999999"]
    invalid = [
        "1,45",
        ".5",
        "1.",
        "1000",
        "1.1234567",
        "1e2",
        "+1",
        " 1",
        "1\n",
        "١",
        None,
    ]
    assert evaluate(money.parse_percent("x"), valid) == [
        Decimal(text) for text in valid
    ]
    assert set(evaluate(money.parse_percent("x"), invalid)) == {None}


def test_format_thousands_rounds_half_to_even(evaluate):
    cases = {
        "1234566.5": "1.234.566",
        "1234567.5": "1.234.568",
        "-0.3": "-0",
        "999": "999",
    }
    assert evaluate(money.format_thousands("x"), cases, money.UNROUNDED_TYPE) == list(
        cases.values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=2), min_size=1, max_size=20))
def test_money_arithmetic_is_exact(evaluate, amounts):
    with localcontext(prec=60):
        net = [
            (amount / Decimal("1.19")).quantize(1, ROUND_HALF_UP) for amount in amounts
        ]
        fees = [amount * Decimal("1.234567") / 100 for amount in amounts]
    assert evaluate(money.net_of_tax("x"), amounts, money.MONEY_TYPE) == net
    assert (
        evaluate(money.percent_of("1.234567", "x"), amounts, money.TOTAL_TYPE) == fees
    )


def test_tax_ids(evaluate):
    clean_cases = {
        "12.345.678-5": "12345678-5",
        " 6 k": "6-K",
        "5": None,
        "K-1": None,
        "1-9\n": None,
    }
    assert evaluate(identifiers.clean_tax_id("x"), clean_cases) == list(
        clean_cases.values()
    )
    digit_cases = {"12345678": "5", "6": "K", "14": "0", "0" * 40 + "1": "9"}
    assert evaluate(identifiers.check_digit("x"), digit_cases) == list(
        digit_cases.values()
    )
    assert evaluate(identifiers.tax_id_body("x"), ["12-3", "1", None]) == [
        "12",
        "",
        None,
    ]
    format_cases = {"1-K": True, "1-k": False, "1-9\n": False}
    assert evaluate(identifiers.is_well_formed("x"), format_cases) == list(
        format_cases.values()
    )
