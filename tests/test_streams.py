"""Each streaming job gets shuffled batches, is interrupted and resumed, and is compared with SQL."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.datasets import assert_matches_sql, corrupt_parquet_data, values
from tests.inputs import InputTableBuilder, build_workbook
from tillproof.jobs.fees import load_rates
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS
from tillproof.sources.stored_tables import IdBuckets
from tillproof.streaming import costs, fees, settlements
from tillproof.streaming.base import is_batch_pending
from tillproof.streaming.workbooks import WorkbookValidationStream

SINCE = date(2025, 1, 1)
BUCKETS = IdBuckets(width=500, count=3)
AUTHORISATION_TABLES = ["costos_rechazadas", "tabla_checkin"]

# Job name -> (job factory, streamed input tables).
JOBS = {
    "stream_fee_audit": (
        lambda tables, output: fees.FeeAuditStream(tables, output, load_rates(tables)),
        ["settlements"],
    ),
    "stream_family_values": (
        partial(fees.FamilyValuesStream, buckets=BUCKETS),
        ["transaction_facts"],
    ),
    "stream_zero_fee_incidents": (fees.ZeroFeeIncidentStream, ["settlements"]),
    "stream_cost_consolidation": (
        partial(costs.CostConsolidationStream, since=SINCE),
        ["costos_marcas", *AUTHORISATION_TABLES],
    ),
    "stream_source_reconciliation": (
        partial(costs.ReconciliationStream, since=SINCE),
        ["consolidated", *AUTHORISATION_TABLES],
    ),
    "stream_rejection_bursts": (costs.RejectionBurstStream, ["costos_rechazadas"]),
    "stream_settlement_dedup": (
        partial(settlements.DeduplicationStream, buckets=BUCKETS),
        ["settlements"],
    ),
    "stream_settlement_cost_pairs": (
        partial(settlements.SettlementCostJoinStream, buckets=BUCKETS),
        ["settlements", "costos_marcas"],
    ),
    "stream_invalid_targets": (
        partial(settlements.InvalidTargetStream, buckets=BUCKETS),
        ["settlements", "objetivos"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, rough_data, tmp_path, output, stopping, name
):
    make_job, streamed_tables = JOBS[name]
    static_paths = {
        table: f"{rough_data}/{table}.parquet"
        for table in INPUT_TABLE_SCHEMAS.keys() - streamed_tables
    }
    inbox = InputTableBuilder(spark, str(tmp_path / "inbox"), static_paths)

    def write_batch(batch_index: int) -> None:
        for seed, table in enumerate(streamed_tables):
            rows = pq.read_table(f"{rough_data}/{table}.parquet")
            shuffled_indices = np.random.default_rng(seed).permutation(len(rows))
            inbox.add_file(table, rows.take(shuffled_indices[batch_index::3]))

    write_batch(0)
    make_job(inbox, output).catch_up()
    write_batch(1)
    with stopping(1, once_published=True):
        make_job(inbox, output).catch_up()
    write_batch(2)
    assert assert_matches_sql(make_job(inbox, output).catch_up(), name, rough_data) > 0


def test_small_batch_prunes_facts_by_transaction_code_and_family(inputs, output):
    inputs.add(
        "transaction_facts", {"transaction_code": "T1000", "transaction_id": 1000}
    )
    inputs.add(
        "transaction_facts", {"transaction_code": "T5000", "transaction_id": 5000}
    )
    cancellation_fact = {
        "transaction_code": "T9000",
        "transaction_id": 1000,
        "mcc_code": "0",
    }
    inputs.add(
        "transaction_facts",
        cancellation_fact,
        {"transaction_code": "T9001", "transaction_id": 5000},
    )
    corrupt_parquet_data(Path(inputs.location("transaction_facts"), "1.parquet"))
    inputs.add("rate_card", {})
    zero_fee = {"variable_fee_rate": 0}
    inputs.add("settlements", zero_fee | {"transaction_code": "T1000"})
    job = fees.FeeAuditStream(inputs, output, load_rates(inputs))
    assert values(job.catch_up(), "affected_transactions") == [1]
    cancellation = zero_fee | {
        "transaction_code": "T9000",
        "transaction_type": "ANULACION",
    }
    inputs.add("settlements", cancellation, zero_fee | {"transaction_code": "T9001"})
    assert values(job.catch_up(), "affected_transactions") == [3]


def test_small_batch_prunes_settlements_by_id(inputs, output):
    for settlement_id in (1000, 5000, 9000):
        inputs.add("settlements", {"id": settlement_id})
    corrupt_parquet_data(Path(inputs.location("settlements"), "1.parquet"))
    for table in AUTHORISATION_TABLES:
        inputs.add(table)
    job = costs.CostConsolidationStream(inputs, output, SINCE, foreign_issuers=["BANK"])
    for expected_count in (2, 4):
        inputs.add("costos_marcas", {"id": 1000}, {"id": 9000})
        assert values(job.catch_up(), "nacionalidad_tx", "cant_trx") == [
            ("Internacional", expected_count)
        ]


def test_only_buckets_with_changed_families_are_rewritten(inputs, output):
    inputs.add(
        "transaction_facts",
        *({"transaction_id": txn_id} for txn_id in (1, 501, 502, 1001)),
    )
    job = fees.FamilyValuesStream(inputs, output, BUCKETS)
    job.catch_up()
    before = job.families.folders
    changed = {"transaction_id": 501, "fee_percentage": 2}
    inputs.add(
        "transaction_facts", {"transaction_id": 1}, changed, {"transaction_id": 1002}
    )
    assert values(job.catch_up(), "theoretical_fee_max") == [None, None, None, None, 2]
    preserved = {
        bucket: set(before[bucket]) <= set(job.families.folders[bucket])
        for bucket in before
    }
    assert preserved == {"0": True, "1": False, "2": True}


def test_stream_does_not_modify_shared_session_config(
    spark, inputs, output, monkeypatch
):
    for table in ("consolidated", *AUTHORISATION_TABLES):
        inputs.add(table, {})
    monkeypatch.setattr(spark.conf, "set", None)
    costs.ReconciliationStream(inputs, output, SINCE).catch_up()
    state_dir = Path(output, "checkpoint", "state", "0")
    assert {partition.name for partition in state_dir.glob("[0-9]*")} == {"0", "1"}


def test_join_includes_costs_exactly_one_day_from_settlement(inputs, output):
    inputs.add("settlements", {"commission_amount": 119})
    timestamps = [
        "2025-06-08 12:00",
        "2025-06-10 12:00",
        "2025-06-10 12:00:00.000001",
        None,
    ]
    inputs.add(
        "costos_marcas",
        *({"fecha_tx": ts, "col_1": n} for n, ts in enumerate(timestamps, 1)),
    )
    joined_df = settlements.SettlementCostJoinStream(inputs, output).catch_up()
    assert values(joined_df, "brand_cost", "margin") == [(1, 99), (2, 98)]


def test_late_target_retracts_alert(inputs, output):
    inputs.add("settlements", {"id": 1}, {"id": 2, "merchant_id": "other"})
    inputs.add("objetivos")
    job = settlements.InvalidTargetStream(inputs, output)
    assert values(job.catch_up(), "violation") == ["NULL", "NULL"]
    inputs.add("objetivos", {"id": 1, "objetivo": 5}, {"id": 2, "objetivo": 0})
    assert values(job.catch_up(), "id_comercio", "objetivo", "violation") == [
        ("other", 0, "BELOW")
    ]


def test_late_sale_exactly_one_day_from_two_incidents_merges_them(inputs, output):
    def add_zero_fee_sales(*timestamps: str) -> None:
        sales = ({"variable_fee_rate": 0, "transaction_date": ts} for ts in timestamps)
        inputs.add("settlements", *sales)

    add_zero_fee_sales(
        "2025-04-05 12:00", "2025-04-07 12:00", "2025-04-08 12:00:00.000001"
    )
    job = fees.ZeroFeeIncidentStream(inputs, output)
    assert values(job.catch_up(), "sale_rows") == [1, 1, 1]
    add_zero_fee_sales("2025-04-06 12:00")
    assert values(job.catch_up(), "sale_rows") == [1, 3]


def test_incident_spans_month_boundary(inputs, output):
    job = fees.ZeroFeeIncidentStream(inputs, output)
    for ts in ("2025-03-01", "2025-04-30 13:00", "2025-05-01 12:00"):
        inputs.add("settlements", {"variable_fee_rate": 0, "transaction_date": ts})
        job.catch_up()
    assert values(job.result(), "month(last_sale)", "sale_rows") == [(3, 1), (5, 2)]


def test_late_rejections_clear_burst_flag_for_following_hour(inputs, output):
    inputs.add("costos_rechazadas", *[{"tx_fecha_hora": "2025-06-01 00:00"}] * 10)
    job = costs.RejectionBurstStream(inputs, output)
    assert values(job.catch_up(), "burst") == [True] * 4
    inputs.add("costos_rechazadas", *[{"tx_fecha_hora": "2025-05-31 23:00"}] * 3)
    assert values(job.catch_up(), "burst") == [False] * 8


def test_each_workbook_is_recorded_once(inputs, output, stopping):
    report = build_workbook([["Año", "Semana", "SUMA -1"], [2025, 24, 4]])
    inputs.add("landing_files", {"file_path": "a.xlsx", "content": report})
    with stopping(2):
        WorkbookValidationStream(inputs, output, 25).catch_up()
    # Deliberately truncate the workbook to simulate a corrupt file.
    inputs.add("landing_files", {"file_path": "b.xlsx", "content": report[:99]})
    job = WorkbookValidationStream(inputs, output, 25)
    assert values(job.catch_up()) == [
        ("a.xlsx", True, 1, 0, True),
        ("b.xlsx", False, 0, 0, False),
    ]
    assert job.verdicts.read().count() == 1


def test_workbooks_are_ingested_from_folder_regardless_of_file_age(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    (inbox / "area").mkdir(parents=True)
    job = WorkbookValidationStream(
        InputTableBuilder(spark, "", {"landing_files": f"files:{inbox}"}), output, 25
    )
    (inbox / "area" / "new.xlsx").write_bytes(build_workbook([]))
    assert job.catch_up().count() == 1
    (inbox / "old.xlsx").write_bytes(build_workbook([]))
    os.utime(inbox / "old.xlsx", (1000, 1000))
    assert job.catch_up().count() == 2


def test_long_running_stream_can_start_on_empty_inbox(spark, inputs, tmp_path, output):
    inputs.add("settlements", {}, {})
    inbox = tmp_path / "inbox" / "settlements.parquet"
    inbox.mkdir(parents=True)
    job = settlements.DeduplicationStream(
        InputTableBuilder(spark, str(inbox.parent)), output
    )
    query = job.start(every="100 milliseconds")
    try:
        (inbox / "0.parquet").hardlink_to(f"{inputs.location('settlements')}/0.parquet")
        deadline = time.monotonic() + 60
        while not job.landed.version and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 1


def test_stale_checkpoint_is_rejected(inputs, output):
    table = settlements.DeduplicationStream(inputs, output).landed
    table.append(table.read(), batch=5)
    assert is_batch_pending(table, 6) and not is_batch_pending(table, 5)
    with pytest.raises(RuntimeError, match="holds batch 5"):
        is_batch_pending(table, 0)
