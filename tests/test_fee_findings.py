"""Edge-case tests for analyses built on the fee audit, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.datasets import values
from tests.inputs import make_proposal_row
from tillproof.queries import fees, rates


@pytest.fixture
def audited(inputs):
    """Set up inputs for card-present sales with a contract rate of 1.45%."""
    inputs.add("transaction_facts", {})
    inputs.add("rate_card", {})
    return inputs


def make_sale(day: str, error: object, **overrides: object) -> dict:
    """Build a sale of 10,000 on ``day`` (MM-DD) in 2025, overcharged by ``error``."""
    rate = (145 + Decimal(error)) / 10_000
    return {"transaction_date": f"2025-{day}", "variable_fee_rate": rate, **overrides}


def test_rate_card_is_effective_from_file_modification_time(spark, audited):
    new_card = {
        "file_path": "later.csv",
        "modified_at": "2025-06-10 08:00",
        "fee_card_present": "1",
    }
    audited.add(
        "rate_card",
        new_card,
        new_card | {"file_path": "twin.csv", "fee_card_present": "0"},
    )
    timestamps = ["2024-12-31", "2025-06-10 07:59:59.999999", "2025-06-10 08:00", None]
    audited.add(
        "settlements", *(make_sale("06-09", 5, settlement_date=ts) for ts in timestamps)
    )
    audit_df = fees.fee_audit_as_known(spark, audited.folder)
    assert values(audit_df, "file_path", "total_quantified_error") == [
        ("later.csv", 50),
        ("rates.csv", 5),
    ]


def test_repricing_uses_last_record_of_latest_file_with_path_tiebreak(spark, audited):
    audited.add("settlements", {}, {"gross_amount": None}, {"card_brand": "AMEX"})
    audited.add(
        "landing_files",
        make_proposal_row("a/old.csv", {"fee_card_present": "9"})
        | {"modified_at": "2024-01-01"},
        make_proposal_row(
            "a/sent.csv", {"fee_card_present": "8"}, {"fee_card_present": "1.2"}
        ),
        make_proposal_row("b/sent.csv", {"fee_card_present": "7"}),
    )
    repriced_df = fees.rate_proposal_repricing(spark, audited.folder)
    assert values(repriced_df) == [("12345678-5", 10_000, 145, 120, -25)]


def test_top_ten_overcharged_ranking_is_not_offset_by_undercharges(spark, audited):
    names = "abcdefghijkz"
    audited.add("rate_card", *({"merchant_identifier": name} for name in names))
    audited.add(
        "settlements",
        *(make_sale("06-30", 1, merchant_id=f"{name}-0") for name in names),
        make_sale("06-01", 1, merchant_id="z-0"),
        make_sale("06-02", -100, merchant_id="z-0"),
        make_sale("07-01", -1, merchant_id="a-0"),
    )
    ranking_df = fees.top_overcharged_merchants(spark, audited.folder)
    tied_rows = [
        ("2025-06", rank, f"{name}-0", 1, 0, 1)
        for rank, name in enumerate(names[:9], 2)
    ]
    assert values(ranking_df) == [("2025-06", 1, "z-0", 2, -100, 3), *tied_rows]


def test_undercharges_carry_forward_without_reversing_refunds(spark, audited):
    errors = {"01-31": 30, "02-01": -50, "04-01": 50, "06-01": 1}
    audited.add(
        "settlements", *(make_sale(day, error) for day, error in errors.items())
    )
    audited.add("settlements", make_sale("06-02", 1, gross_amount=50))
    statements_df = fees.fee_refund_statements(spark, audited.folder).drop(
        "merchant_id"
    )
    assert values(statements_df) == [
        ("2025-01", 30, 0, 30, 0),
        ("2025-02", -50, 0, 0, -50),
        ("2025-04", 50, -50, 0, 0),
        ("2025-06", Decimal("1.01"), 0, Decimal("1.01"), 0),
    ]


def test_error_streak_requires_three_consecutive_days(spark, audited):
    error_days = ("05-31", "06-01", "06-02", "06-04", "06-05", "06-07")
    audited.add(
        "settlements", *(make_sale(day, 2) for day in error_days), make_sale("06-06", 0)
    )
    streaks_df = fees.fee_error_streaks(spark, audited.folder).drop("merchant_id")
    assert values(streaks_df) == [
        ("No clasificados", date(2025, 5, 31), date(2025, 6, 2), 3, 3, 6)
    ]


@pytest.mark.parametrize(
    ("wrong", "right", "hotspots"), [(10, 10, 5), (10, 9, 0), (9, 20, 0)]
)
def test_hotspot_requires_ten_mismatches_and_lift_of_two(
    spark, audited, wrong, right, hotspots
):
    audited.add(
        "settlements",
        *(
            make_sale(f"06-{day + 1:02}", 1, transaction_type="VENTA_X")
            for day in range(wrong)
        ),
        *(make_sale(f"06-{day + 1:02}", 0) for day in range(right)),
    )
    hotspots_df = fees.fee_mismatch_hotspots(spark, audited.folder)
    assert (
        values(hotspots_df, "value_2", "mismatched", "lift")
        == [("VENTA_X", 10, 2)] * hotspots
    )


def test_prevailing_fee_is_mode_with_lowest_fee_tiebreak(spark, audited):
    audited.add("transaction_facts", {"transaction_code": "T2"})
    audited.add(
        "settlements",
        *(make_sale(day, 0) for day in ("01-05", "02-05", "06-05")),
        *(make_sale(day, 55) for day in ("02-05", "06-05")),
        make_sale("06-05", 55, transaction_code="T2"),
        make_sale("06-06", -45, transaction_type="REVERSA_TIPO_C"),
    )
    changes_df = fees.applied_rate_changes(spark, audited.folder).drop("join_key")
    assert values(changes_df) == [
        ("Si", date(2025, 6, 5), date(2025, 2, 5), Decimal("1.45"), 2)
    ]


def test_drafts_rates_only_for_keys_missing_from_rate_card(spark, audited):
    debit = {"product_category": "DEBITO"}
    audited.add(
        "settlements",
        {"transaction_date": "2024-01-01"},
        make_sale("03-01", 55, **debit),
        make_sale("04-01", -45, **debit),
        make_sale("01-01", 55, transaction_type="REVERSA_TIPO_C", **debit),
    )
    assert values(fees.missing_rate_drafts(spark, audited.folder)) == [
        ("12345678-5411-VISA-DEBITO", date(2025, 3, 1), 1, None, 2, 20_000)
    ]


def test_current_rate_card_defects_are_counted_by_raw_value(spark, inputs):
    inputs.add(
        "rate_card",
        {"end_date": "Infinity", "fee_card_present": "-0.5"},
        {"end_date": "INF", "fee_card_present": "1,45"},
        {"end_date": "INF", "start_date": "2025-02-29", "mcc_code": None},
        {"file_path": "old.csv", "modified_at": "2024-01-01", "start_date": "never"},
    )
    assert values(
        rates.rate_card_defects(spark, inputs.folder).drop("merchant_identifier")
    ) == [
        ("end_date", "INF", 2),
        ("fee_card_present", "1,45", 1),
        ("mcc_code", None, 1),
        ("start_date", "2025-02-29", 1),
    ]
