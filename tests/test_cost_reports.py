"""Edge-case tests for the brand cost accounting reports, with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from tests.datasets import values
from tillproof.plans.cost_feeds import COST_FEEDS
from tillproof.queries import costs


@pytest.fixture
def feeds(inputs):
    for feed in COST_FEEDS:
        inputs.add(feed.table)
    return inputs


def make_sales(costs_by_time: dict) -> list[dict]:
    return [
        {"fecha_tx": f"2025-{time}", "col_1": cost}
        for time, cost in costs_by_time.items()
    ]


def test_control_totals_detect_rounding_and_missing_or_duplicate_settlements(
    spark, feeds
):
    feeds.add("settlements", {"id": 1}, {"id": 1}, {"id": 1})
    feeds.add(
        "costos_marcas", {"id": 1, "monto_total": 10}, {"id": 2, "monto_total": "100.5"}
    )
    checkins = ({"tx_monto": 500, "fecha_venta": f"2025-06-0{day}"} for day in (1, 2))
    feeds.add("tabla_checkin", *checkins)
    assert values(costs.cost_load_control_totals(spark, feeds.folder)) == [
        ("2025-06", "ADQ", 30, 3, 111, 2, 81, -1),
        ("2025-06", "CHECKIN", 2, 2, 1, 2, -1, 0),
    ]


def test_friday_is_billed_next_week_and_weekly_change_is_null_after_gap(spark, feeds):
    feeds.add(
        "costos_marcas",
        *make_sales({"06-05 23:59:59": 1, "06-06": 2, "06-08": 4, "06-16": 8}),
    )
    bills_df = costs.brand_weekly_billing(spark, feeds.folder)
    assert values(
        bills_df, "calendar", "day(bill_date)", "total_cost", "weekly_change"
    ) == [
        ("sunday", 8, 7, None),
        ("sunday", 22, 8, None),
        ("thursday_cutoff", 8, 1, None),
        ("thursday_cutoff", 15, 6, 5),
        ("thursday_cutoff", 22, 8, 2),
    ]


def test_costs_billed_in_the_next_month_are_accrued(spark, feeds):
    feeds.add("costos_marcas", *make_sales({"05-22": 1, "05-23": 2, "06-27": 4}))
    accruals_df = costs.cost_month_end_accruals(spark, feeds.folder).drop(
        "fuente", "brand"
    )
    assert values(accruals_df) == [
        ("2025-05", 3, 1, 2),
        ("2025-06", 4, 2, 4),
        ("2025-07", 0, 4, 0),
    ]


def test_subtotals_distinguish_null_brand_from_grand_total(spark, feeds):
    assert values(costs.cost_subtotals(spark, feeds.folder)) == [
        (15, *[None] * 4, 0, 0, 0)
    ]
    feeds.add(
        "costos_marcas", {"marca": "VISA", "col_1": 1}, {"tx_codigo": None, "col_1": 2}
    )
    subtotals_df = costs.cost_subtotals(spark, feeds.folder)
    assert subtotals_df.count() == 8 * 2 + 8
    by_brand_df = subtotals_df.filter("subtotal_code IN (11, 15)")
    assert values(by_brand_df, "subtotal_code", "brand", "cant_trx", "total_cost") == [
        (11, None, 0, 2),
        (11, "VISA", 1, 1),
        (15, None, 1, 3),
    ]


def test_cost_loaded_on_billing_sunday_is_not_late(spark, feeds):
    monday = date(2025, 6, 9)
    lags = [-1] * 50 + [6] * 48 + [7, 30]
    loads = (
        {"fecha_carga": f"{monday + timedelta(lag)} 23:59", "col_1": 1} for lag in lags
    )
    feeds.add("costos_marcas", *loads)
    profile_df = costs.late_cost_profile(spark, feeds.folder)
    assert values(profile_df) == [("ADQ", date(2025, 6, 15), 100, 2, 2, -1, 7, 30)]
