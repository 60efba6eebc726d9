"""Streaming queries, each run until it has processed all currently available files."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs.fees import load_rates
from tillproof.queries.settings import REPORT_WEEK, START_DATE
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables
from tillproof.streaming import costs, fees, settlements, workbooks


def stream_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate fee errors by settlement day and error class."""
    tables, output_dir = _get_tables_and_work_folder(spark, data_dir)
    return fees.FeeAuditStream(tables, output_dir, load_rates(tables)).catch_up()


def stream_family_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each family's best known category code, origin and fee as transaction facts arrive."""
    return fees.FamilyValuesStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_zero_fee_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming sales with no variable fee into incidents per merchant."""
    return fees.ZeroFeeIncidentStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_cost_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the consolidated cost table from the three source feeds."""
    return costs.CostConsolidationStream(
        *_get_tables_and_work_folder(spark, data_dir), START_DATE
    ).catch_up()


def stream_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly reconciliation, flagging and resolving mismatches as rows arrive."""
    return costs.ReconciliationStream(
        *_get_tables_and_work_folder(spark, data_dir), START_DATE
    ).catch_up()


def stream_rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per brand over a one-hour sliding window and flag bursts."""
    return costs.RejectionBurstStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_settlement_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the settlement feed so that each delivered row is written exactly once."""
    return settlements.DeduplicationStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_settlement_cost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payout's margin once both the settlement and its cost record have arrived."""
    return settlements.SettlementCostJoinStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_invalid_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag merchant-days with invalid targets; a late-arriving target retracts its alert."""
    return settlements.InvalidTargetStream(
        *_get_tables_and_work_folder(spark, data_dir)
    ).catch_up()


def stream_workbook_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result for each report workbook that lands in the inbox."""
    return workbooks.WorkbookValidationStream(
        *_get_tables_and_work_folder(spark, data_dir), REPORT_WEEK
    ).catch_up()


def _get_tables_and_work_folder(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, str]:
    return Tables(spark, data_dir), create_scratch_dir(spark, "stream")
