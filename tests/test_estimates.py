"""Tests comparing sketch-based estimates with exact results."""

import math
from datetime import timedelta

import pytest

from tests.datasets import connect_duckdb, values
from tillproof.jobs.settlements import summarise_weeks
from tillproof.plans import estimates
from tillproof.queries import settlements as queries

MONTH_EXPR = "strftime(settlement_date, '%Y-%m')"


@pytest.fixture(params=["rough_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def about(exact: int):
    return pytest.approx(exact, abs=max(3, 0.05 * exact) if exact else 0)


def test_distinct_activity(spark, data):
    exact = connect_duckdb(data).sql(
        f"""SELECT {MONTH_EXPR}, card_brand, count(*), count(DISTINCT transaction_code),
                   count(DISTINCT merchant_id), count(DISTINCT store_id)
            FROM settlements WHERE settlement_date IS NOT NULL
            GROUP BY ALL ORDER BY ALL NULLS FIRST"""
    )
    assert values(queries.approx_distinct_activity(spark, data)) == [
        (*row[:3], *map(about, row[3:])) for row in exact.fetchall()
    ]


def test_fee_quantiles(spark, data):
    exact = connect_duckdb(data).sql(
        f"""SELECT {MONTH_EXPR}, card_brand, product_category,
                   list_sort(list(100 * commission_amount / gross_amount))
            FROM settlements
            WHERE gross_amount > 0 AND commission_amount IS NOT NULL AND settlement_date IS NOT NULL
            GROUP BY ALL ORDER BY ALL NULLS FIRST"""
    )
    actual = values(queries.approx_fee_quantiles(spark, data))
    for row, (*keys, fees) in zip(actual, exact.fetchall(), strict=True):
        assert row[:4] == (*keys, len(fees))
        for estimate, quantile in zip(row[4:], (0.05, 0.5, 0.95, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(fees)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(fees)), len(fees))
            assert fees[min_rank - 1] - 1e-9 <= estimate <= fees[max_rank - 1] + 1e-9


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    settlements_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' AS settlement_date",
        """CASE WHEN pmod(id, 100) = 0 THEN 'on the limit' WHEN pmod(id, 128) = 1 THEN 'light'
                WHEN pmod(id, 4) = 2 THEN 'heavy' ELSE string(id) END AS merchant_id""",
    )
    assert values(estimates.find_heavy_hitter_merchants(settlements_df)) == [
        ("2025-01", "heavy", 200_000, pytest.approx(50_000, abs=400)),
        ("2025-01", "on the limit", 200_000, pytest.approx(2_000, abs=400)),
    ]


def test_rolling_active_merchants(spark, data):
    weeks = connect_duckdb(data).sql(
        """SELECT card_brand, date_trunc('week', transaction_date)::date, list(merchant_id)
           FROM settlements WHERE transaction_date IS NOT NULL AND merchant_id IS NOT NULL
           GROUP BY ALL ORDER BY ALL NULLS FIRST"""
    )
    merchants = {(brand, monday): ids for brand, monday, ids in weeks.fetchall()}

    def approx_active_count(brand, monday, num_weeks):
        weekly = (
            merchants.get((brand, monday - timedelta(weeks=n)), [])
            for n in range(num_weeks)
        )
        return about(len(set().union(*weekly)))

    assert values(queries.approx_rolling_active_merchants(spark, data)) == [
        (
            *key,
            len(ids),
            *(approx_active_count(*key, num_weeks) for num_weeks in (1, 4, 12, 24)),
        )
        for key, ids in merchants.items()
    ]


def test_weekly_summary_updates_incrementally(inputs, output):
    settlements_df = inputs.add(
        "settlements",
        {"merchant_id": "", "transaction_date": "2025-05-18 23:59:59"},
        {"merchant_id": "b", "transaction_date": "2025-06-09"},
    )
    summarise_weeks(settlements_df.filter("month(transaction_date) = 5"), output)
    weekly_table = summarise_weeks(
        settlements_df.filter("month(transaction_date) = 6"), output
    )
    active_df = estimates.estimate_rolling_active_merchants(weekly_table.read())
    assert values(active_df, "active_1", "active_4", "active_12") == [
        (1, 1, 1),
        (1, 1, 2),
    ]
