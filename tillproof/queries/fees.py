"""Fee audit queries: individual steps, end-to-end runs and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs import fees as fee_jobs
from tillproof.jobs.fees import load_charges, load_rates
from tillproof.plans import (
    fee_audit,
    fee_charges,
    fee_findings,
    fee_summaries,
    rate_cards,
)
from tillproof.plans.rate_uploads import get_proposed_rates
from tillproof.queries.settings import CONTRACT_SCOPE, FEE_RUN_DATE
from tillproof.sources.schemas import FILE_METADATA_SCHEMA
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def fee_repaired_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join settlements to transaction facts and repair their category code, origin and fee."""
    tables = Tables(spark, data_dir)
    return fee_charges.repair_settlements(
        tables.read("settlements"), tables.read("transaction_facts")
    )


def fee_applied_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, sales and net commission by applied fee terms."""
    return fee_charges.fee_groups(load_charges(Tables(spark, data_dir), "left"))


def fee_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each charged fee with the contracted rate effective on its transaction date."""
    tables = Tables(spark, data_dir)
    return fee_audit.compare_fees(_load_fee_groups(tables), load_rates(tables))


def fee_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees that differ from the contract, with their cost impact and error class."""
    tables = Tables(spark, data_dir)
    return fee_audit.discrepancies(load_charges(tables), load_rates(tables))


def fee_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fee errors by class over the full history, with a grand total."""
    return fee_summaries.summarize_errors(
        _load_aggregated_errors(Tables(spark, data_dir))
    )


def fee_day_vs_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fee errors by class for the latest settlement day and month, without publishing."""
    details = _load_latest_details(Tables(spark, data_dir), folded=True)
    return fee_summaries.summarize_day_and_month(details)


def fee_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted, formatted audit report, including the transaction dates it covers."""
    return fee_summaries.build_report_table(
        _load_latest_details(Tables(spark, data_dir), folded=True)
    )


def fee_audit_listed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and publish the audit for the merchants and stores in the contract scope."""
    tables = Tables(spark, data_dir)
    outbox = create_scratch_dir(spark, "outbox")
    rates = load_rates(tables)
    return fee_jobs.audit_fees(tables, rates, outbox, FEE_RUN_DATE, CONTRACT_SCOPE)


def fee_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest day's and month's discrepancies as CSV, and read them back."""
    details = _load_latest_details(Tables(spark, data_dir), folded=False)
    return fee_jobs.export_details(
        details, create_scratch_dir(spark, "outbox"), FEE_RUN_DATE
    )


def fee_audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table with audit results as of each settlement date."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "audit-history")
    return fee_jobs.backfill_history(tables, load_rates(tables), path).read()


def fee_audit_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fee errors by class using the rate card snapshot as of each settlement's payout."""
    tables = Tables(spark, data_dir)
    snapshot_keys = list(FILE_METADATA_SCHEMA)
    records = tables.read("rate_card")
    charges = rate_cards.with_as_of_snapshot(
        load_charges(tables), rate_cards.list_snapshots(records)
    )
    rates = rate_cards.prepare_rates(records, keep=snapshot_keys)
    errors = fee_audit.discrepancies(charges, rates, snapshot_keys, folded=True)
    return fee_summaries.compute_class_totals(errors, snapshot_keys)


def fee_audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each merchant's volume the audit drops or double-counts, by cause."""
    rates = load_rates(Tables(spark, data_dir))
    return fee_findings.compute_audit_coverage(
        fee_applied_groups(spark, data_dir), rates
    )


def top_overcharged_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overcharged merchants per month."""
    return fee_findings.rank_overcharged_merchants(
        _load_aggregated_errors(Tables(spark, data_dir))
    )


def fee_refund_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue monthly refunds of overcharges, net of undercharges carried forward."""
    errors = _load_aggregated_errors(Tables(spark, data_dir))
    path = create_scratch_dir(spark, "statements")
    return fee_jobs.issue_refund_statements(errors, path).read()


def fee_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days with fee errors per merchant."""
    return fee_findings.find_error_streaks(
        _load_aggregated_errors(Tables(spark, data_dir))
    )


def fee_mismatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of attribute values with a high concentration of fee mismatches."""
    tables = Tables(spark, data_dir)
    groups = _load_fee_groups(tables)
    rates = load_rates(tables)
    return fee_findings.find_mismatch_hotspots(fee_audit.compare_folded(groups, rates))


def applied_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when the applied fee changed for each rate key."""
    return fee_findings.find_prevailing_fee_changes(
        _load_fee_groups(Tables(spark, data_dir))
    )


def missing_rate_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive draft rates from charged fees for keys that have sales but no contracted rate."""
    tables = Tables(spark, data_dir)
    return fee_findings.draft_missing_rates(load_charges(tables), load_rates(tables))


def rate_proposal_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each merchant's historical volume using its latest proposed rate card."""
    tables = Tables(spark, data_dir)
    return fee_findings.reprice(
        load_charges(tables), get_proposed_rates(tables.read("landing_files"))
    )


def settlement_fee_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a credit or debit per mischarged settlement and hold ambiguous cases for review."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "corrections")
    return fee_jobs.post_corrections(tables, load_rates(tables), output_dir)


def _load_fee_groups(tables: Tables) -> DataFrame:
    return fee_charges.fee_groups(load_charges(tables))


def _load_aggregated_errors(tables: Tables) -> DataFrame:
    return fee_audit.discrepancies(
        load_charges(tables), load_rates(tables), folded=True
    )


def _load_latest_details(tables: Tables, folded: bool) -> DataFrame:
    return fee_jobs.load_latest_details(tables, load_rates(tables), folded=folded)
