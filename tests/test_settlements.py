from decimal import Decimal

import numpy as np

from tests.datasets import assert_matches_sql, connect_duckdb, approx_rows, values
from tillproof.jobs import settlements as jobs
from tillproof.plans import merchants, settlement_controls
from tillproof.sources.stored_tables import IdBuckets, StoredTable
from tillproof.sources.tables import Tables


def test_upsert_is_independent_of_batch_split_and_order(
    spark, rough_data, output, stopping
):
    first, second, third = (
        Tables(spark, rough_data).read("settlements").randomSplit([1.0] * 3, 5)
    )
    with stopping(2):
        jobs.upsert_batches(
            jobs.get_current_table(spark, output, IdBuckets(500, 3)), [third, first]
        )
    table = jobs.get_current_table(spark, output)
    assert table.read().count() == third.select("id").distinct().count()
    jobs.upsert_batches(table, [first, second, third])
    assert_matches_sql(table.read(), "settlement_upsert", rough_data)


def test_deduplication_breaks_ties_in_column_order_and_keeps_whole_row(inputs):
    settlements_df = inputs.add(
        "settlements",
        {"store_id": "9", "gross_amount": 1},
        {"store_id": "10", "gross_amount": 2},
        {"store_id": None, "gross_amount": 3},
        {"store_id": "z", "gross_amount": 4, "settlement_date": None},
    )
    assert values(
        settlement_controls.current_versions(settlements_df, "gross_amount")
    ) == [(1, 1)]


def test_reload_does_not_duplicate_accepted_or_quarantined_rows(spark, inputs, output):
    inputs.add(
        "settlements",
        {},
        {},
        {"gross_amount": None, "merchant_id": "x"},
        {"merchant_id": "1-k", "settlement_date": "2025-06-01"},
        {"settlement_date": "2025-06-08 23:59:59"},
    )
    first_totals = values(jobs.load_validated(inputs, output))
    assert values(jobs.load_validated(inputs, output)) == first_totals
    accepted = StoredTable(spark, f"{output}/accepted")
    assert (list(accepted.folders), accepted.read().count()) == (["2025-06-10"], 2)
    quarantine_df = StoredTable(spark, f"{output}/quarantine").read()
    assert values(quarantine_df, "outcome") == [
        "bad_merchant_id",
        "missing_field",
        "settled_early",
    ]


def test_commission_is_rounded_only_once(inputs):
    # With tax this net fee comes to 0.00499999999992, which would round up at ten decimal places.
    row = dict(
        gross_amount=0, fixed_fee_rate="0.000001", applied_exchange_rate="4201.680672"
    )
    miscalculated_df = settlement_controls.find_miscalculated_commissions(
        inputs.add("settlements", row)
    )
    assert values(miscalculated_df, "expected_commission") == [0]


def test_sample_point_on_boundary_selects_earlier_row(inputs):
    amounts = {1: 1, 2: -2, 3: 1, 4: 0, 5: None}
    settlements_df = inputs.add(
        "settlements", *({"id": n, "gross_amount": a} for n, a in amounts.items())
    )
    sample_df = settlement_controls.sample_by_amount(settlements_df, points=2)
    assert values(sample_df, "id", "running_amount", "hits") == [(1, 1, 1), (2, 3, 1)]


def reference_sigma_clip(merchant: str, amounts: list[Decimal]) -> tuple:
    inliers, passes = amounts, 0
    while True:
        log_amounts = np.log(np.array(inliers, dtype=float))
        inlier_mask = np.abs(log_amounts - log_amounts.mean()) <= 3 * log_amounts.std()
        if inlier_mask.all() or len(set(inliers)) == 1:
            geometric_mean = float(np.exp(log_amounts.mean()))
            return (
                merchant,
                len(amounts),
                len(inliers),
                passes,
                min(inliers),
                max(inliers),
                geometric_mean,
            )
        inliers, passes = [
            amount for amount, keep in zip(inliers, inlier_mask) if keep
        ], passes + 1


def test_amount_baselines_match_per_merchant_sigma_clipping(spark, rough_data):
    sales = connect_duckdb(rough_data).sql(
        """SELECT merchant_id, list(gross_amount) FROM settlements
           WHERE transaction_type ^@ 'VENTA' AND gross_amount > 0 AND merchant_id IS NOT NULL
           GROUP BY 1 HAVING count(*) >= 30 ORDER BY 1"""
    )
    expected = [reference_sigma_clip(*row) for row in sales.fetchall()]
    assert any(row[3] for row in expected)
    baselines_df = merchants.compute_amount_baselines(
        Tables(spark, rough_data).read("settlements")
    )
    assert values(baselines_df) == approx_rows(expected)


def test_sigma_clipping_runs_to_convergence_and_keeps_boundary_values(inputs):
    amounts = {
        "equal": [7] * 30,
        "nested": [100] * 40 + [101, 200, 10**9],
        "on the limit": [10] * 27 + [20] * 3,
        "too few": [1] * 29,
    }
    rows = (
        {"merchant_id": name, "gross_amount": a}
        for name in amounts
        for a in amounts[name]
    )
    baselines_df = merchants.compute_amount_baselines(inputs.add("settlements", *rows))
    assert values(baselines_df.drop("typical_amount")) == [
        ("equal", 30, 30, 0, 7, 7),
        ("nested", 43, 40, 3, 100, 100),
        ("on the limit", 30, 30, 0, 10, 20),
    ]
