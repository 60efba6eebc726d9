"""Edge-case tests for the settlement feed controls, with hand-computed expected results."""

from datetime import date, timedelta
from itertools import accumulate

from tests.datasets import values
from tillproof.queries import settlements


def test_cost_matching_assigns_first_applicable_status_and_is_null_safe(spark, inputs):
    null_row = {"id": 7, "gross_amount": None, "transaction_date": None}
    inputs.add(
        "settlements", *({"id": row_id} for row_id in (1, 3, 3, 4, 5, 6)), null_row
    )
    inputs.add(
        "costos_marcas",
        *({"id": row_id, "fecha_tx": None} for row_id in (2, 3, 4, 7)),
        {"id": 5, "monto_total": 10_000, "fecha_tx": "2025-06-10"},
        {"id": 6, "monto_total": 10_000, "fecha_tx": "2025-06-09 23:59:59"},
    )
    assert values(
        settlements.settlement_cost_matching(spark, inputs.folder), "id", "status"
    ) == [
        (1, "no_cost"),
        (2, "no_settlement"),
        (3, "repeated"),
        (4, "amount_differs"),
        (5, "day_differs"),
    ]


def test_settlement_is_counted_once_despite_join_fan_out(spark, inputs):
    inputs.add(
        "settlements", {}, {}, {"transaction_code": None, "settlement_date": None}
    )
    null_key_fact = {"transaction_code": None, "transaction_origin": "-"}
    inputs.add(
        "transaction_facts", {}, {"mcc_code": "0"}, {"mcc_code": "0"}, null_key_fact
    )
    assert values(settlements.settlement_fact_coverage(spark, inputs.folder)) == [
        (None, 1, 1, 0, 0, 0, 0),
        (date(2025, 6, 10), 2, 0, 2, 2, 0, 40_000),
    ]


def test_duplicate_payout_requires_distinct_ids_on_same_day(spark, inputs):
    inputs.add(
        "settlements",
        *({"id": row_id} for row_id in (1, 1, 2)),
        {"id": 3, "settlement_date": "2025-06-10 23:59:59"},
        {"id": 4, "settlement_date": "2025-06-11"},
        *[{"id": 5, "gross_amount": 1}] * 2,
        *({"id": row_id, "transaction_code": None} for row_id in (6, 7)),
    )
    duplicates = settlements.duplicate_payouts(spark, inputs.folder)
    assert values(duplicates) == [("T1", date(2025, 6, 10), 10_000, 3, 1, 3, 20_000)]


def test_usual_index_price_is_mode_with_ties_broken_by_lowest(spark, inputs):
    prices = [(1, 30), (1, 30), (1, 20), (1, None), (2, 40), (2, 45)]
    inputs.add(
        "settlements",
        *(
            dict(
                transaction_date=f"2025-06-0{day}",
                applied_exchange_rate=price,
                fixed_fee_rate=2,
            )
            for day, price in prices
        ),
    )
    deviations = settlements.index_price_deviations(spark, inputs.folder)
    assert values(deviations, "day(trx_date)", "usual_rate", "fixed_fee_error") == [
        (1, 30, -20),
        (2, 40, 10),
    ]


def test_instalment_gaps_of_20_to_40_days_are_not_flagged(spark, inputs):
    days = [
        date(2025, 1, 1) + timedelta(offset)
        for offset in accumulate([0, 0, 19, 20, 40, 41])
    ]
    inputs.add(
        "settlements",
        *({"settlement_date": day, "is_installment": 1} for day in days),
        {},
    )
    gaps = settlements.instalment_payout_gaps(spark, inputs.folder)
    assert values(gaps, "gap_days", "fault") == [(19, "early"), (41, "late")]


def test_full_cancellation_is_not_flagged_as_over_cancelled(spark, inputs):
    families = [("even", 1), ("over", 2), ("over", 9), ("unsold", 3)]
    facts = (
        {"transaction_code": code, "transaction_id": tx_id} for code, tx_id in families
    )
    inputs.add("transaction_facts", *facts)
    payouts = [
        (1, "even", "VENTA", 100),
        (2, "even", "ANULACION", -100),
        (2, "even", "ANULACION", -100),
        (3, "even", "REVERSA", -100),
        (4, "over", "VENTA", 100),
        (5, "over", "ANULACION", -60),
        (6, "over", "ANULACION", 41),
        (7, "unsold", "ANULACION", -5),
    ]
    columns = ("id", "transaction_code", "transaction_type", "gross_amount")
    inputs.add("settlements", *(dict(zip(columns, payout)) for payout in payouts))
    over_cancelled = settlements.over_cancelled_families(spark, inputs.folder)
    assert values(over_cancelled) == [(2, 100, 101, 2, 1), (3, 0, 5, 1, 5)]
