"""Edge-case tests for per-merchant metrics, with hand-computed expected values."""

from tests.datasets import values
from tillproof.queries import merchants


def test_transaction_code_is_counted_once_per_month(spark, inputs):
    settlements = [
        ("05-30", "T1"),
        ("05-31 23:59:59", "T1"),
        ("05-31", None),
        ("06-01", "T1"),
    ]
    inputs.add(
        "settlements",
        *(
            dict(
                settlement_date=f"2025-{time}",
                transaction_code=code,
                commission_amount=10,
            )
            for time, code in settlements
        ),
    )
    daily_df = merchants.merchant_month_to_date(spark, inputs.folder)
    columns = (
        "day(settlement_day)",
        "trx_count",
        "total_fee",
        "trx_count_mtd",
        "total_fee_mtd",
    )
    assert values(daily_df, *columns) == [
        (1, 1, 8, 1, 8),
        (30, 1, 8, 1, 8),
        (31, 1, 16, 1, 24),
    ]


def test_margin_equal_to_target_is_not_flagged(spark, inputs):
    inputs.add(
        "settlements",
        {"commission_amount": 999, "settlement_date": "2025-06-09"},
        {"commission_amount": 119},
        {"id": 2, "commission_amount": None, "transaction_date": "2025-07-01"},
    )
    inputs.add("costos_marcas", *[{"col_1": 12, "col_10": -2}] * 3)
    inputs.add(
        "objetivos", {"objetivo": 35}, {"objetivo": 35}, {"id": 2, "objetivo": 1}
    )
    assert values(
        merchants.merchant_monthly_margin(spark, inputs.folder).drop("merchant_id")
    ) == [
        ("2025-06", 10_000, 100, 30, 70, 70, False),
        ("2025-07", 10_000, 0, 0, 1, 0, True),
    ]


def test_anomaly_must_exceed_ten_basis_points_and_five_median_absolute_deviations(
    spark, inputs
):
    daily_fees = {
        "steady": [100] * 8 + [110, "110.5"],
        "varied": [97, 97, 97, 100, 100, 103, 103, 103, 115, 116],
        "new": [100] * 8 + [900],
    }
    inputs.add(
        "settlements",
        *(
            dict(
                merchant_id=name,
                transaction_date=f"2025-06-{day:02}",
                commission_amount=fee,
            )
            for name, fees in daily_fees.items()
            for day, fee in enumerate(fees, 1)
        ),
    )
    anomalies_df = merchants.merchant_fee_anomalies(spark, inputs.folder).drop(
        "trx_date"
    )
    assert values(anomalies_df) == [("steady", 111, 100, 0), ("varied", 116, 100, 3)]


def test_scorecard_joins_do_not_fan_out(spark, inputs):
    merchant = {"rut_comercio": "12345678-5"}
    inputs.add(
        "settlements",
        {"variable_fee_rate": 0},
        {"id": 2, "card_brand": "AMEX", "gross_amount": 7},
        {"id": 3, "merchant_id": "other", "gross_amount": None},
    )
    inputs.add("transaction_facts", {})
    inputs.add("rate_card", {}, {})
    inputs.add(
        "objetivos", {"objetivo": 0}, {"objetivo": None}, {"id": 3, "objetivo": 1}
    )
    inputs.add(
        "segmentacion", *(merchant | {"clasificacion_final": name} for name in "AB")
    )
    inputs.add("lista_comercios", merchant, merchant)
    assert values(merchants.merchant_audit_scorecard(spark, inputs.folder)) == [
        ("12345678-5", 2, 10_007, 2, -290, 7, 3, True),
        ("other", 1, 0, 0, 0, 0, 0, False),
    ]
