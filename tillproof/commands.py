"""CLI command handlers. Parameters after ``tables`` and ``output`` become command-line options."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from inspect import signature

from pyspark.sql import DataFrame

from tillproof.functions.money import TAX_FACTOR
from tillproof.jobs import (
    alerts,
    configured,
    costs,
    fees,
    rate_cards,
    repairs,
    settlements,
    workbooks,
)
from tillproof.jobs.audit_settings import AuditSettings
from tillproof.jobs.daily_checks import run_checks, build_standard_checks
from tillproof.plans import fee_charges
from tillproof.plans.classification import EXPECTED_CONFIG, Configuration
from tillproof.plans.cost_consolidation import FOREIGN_ISSUERS
from tillproof.plans.cost_feeds import (
    REJECTIONS,
    SALES,
    START_DATE,
    CostFeed,
    Source,
    read_feeds,
)
from tillproof.plans.fee_audit import ErrorRules, discrepancies
from tillproof.plans.reconciliation import RECONCILED_FEEDS
from tillproof.plans.targets import EXCLUDED_TYPES, LOWEST_VALID_TARGET
from tillproof.queries import catalogue
from tillproof.sources.folders import read_folder
from tillproof.sources.stored_tables import (
    ID_BUCKET_PARTITIONER,
    IdBuckets,
    StoredTable,
)
from tillproof.sources.tables import Tables
from tillproof.streaming import costs as cost_streams
from tillproof.streaming import fees as fee_streams
from tillproof.streaming import settlements as settlement_streams
from tillproof.streaming.workbooks import WorkbookValidationStream

log = logging.getLogger(__name__)

STREAMS = {
    "fee-audit": fee_streams.FeeAuditStream,
    "family-values": fee_streams.FamilyValuesStream,
    "zero-fee-incidents": fee_streams.ZeroFeeIncidentStream,
    "cost-consolidation": cost_streams.CostConsolidationStream,
    "reconciliation": cost_streams.ReconciliationStream,
    "rejection-bursts": cost_streams.RejectionBurstStream,
    "deduplication": settlement_streams.DeduplicationStream,
    "cost-pairing": settlement_streams.SettlementCostJoinStream,
    "invalid-targets": settlement_streams.InvalidTargetStream,
    "workbook-checks": WorkbookValidationStream,
}


def audit_fees(
    tables: Tables,
    output: str,
    run_date: date,
    rate_folder: str | None = None,
    scope: fee_charges.Scope | None = None,
    excluded_classes: Sequence[str] = (),
    tax_factor: Decimal = TAX_FACTOR,
    foreign_amex_issuer: str = fee_charges.FOREIGN_AMEX_ISSUER,
) -> None:
    """Audit the fees of the latest settlement day and its month, and publish the report."""
    rates = rate_folder or fees.load_rates(tables)
    rules = ErrorRules(excluded=excluded_classes)
    config = fees.AuditConfig(scope, rules, tax_factor, foreign_amex_issuer)
    fees.publish_audit(tables, rates, f"{output}/outbox", run_date, config)


def run_audits(
    tables: Tables,
    output: str,
    run_date: date,
    settings: AuditSettings,
    as_of: date | None = None,
    rate_folder: str | None = None,
) -> None:
    """Run the fee, target, source and report audits and the cost refresh from a settings file."""
    configured.run_audits(
        tables, settings, f"{output}/audits", run_date, as_of, rate_folder
    )


def export_fee_details(
    tables: Tables, output: str, run_date: date, rate_folder: str | None = None
) -> None:
    """Export the fee discrepancies of the latest day and its month as CSV."""
    details = fees.load_latest_details(tables, rate_folder or fees.load_rates(tables))
    fees.export_details(details, f"{output}/outbox", run_date)


def backfill_fee_audit(
    tables: Tables, output: str, rate_folder: str | None = None
) -> None:
    """Backfill settlement days that are missing from the audit history table."""
    fees.backfill_history(
        tables, fees.load_rates(tables, rate_folder), f"{output}/audit_history"
    )


def issue_refunds(tables: Tables, output: str, rate_folder: str | None = None) -> None:
    """Rebuild the monthly refund statements."""
    rates = fees.load_rates(tables, rate_folder)
    discrepancies_df = discrepancies(fees.load_charges(tables), rates, folded=True)
    fees.issue_refund_statements(discrepancies_df, f"{output}/refund_statements")


def post_fee_corrections(
    tables: Tables, output: str, rate_folder: str | None = None
) -> None:
    """Post a credit or debit per mischarged settlement, and hold ambiguous cases for review."""
    fees.post_corrections(
        tables, fees.load_rates(tables, rate_folder), f"{output}/corrections"
    )


def release_rate_card(
    tables: Tables, output: str, run_date: date, rate_folder: str
) -> None:
    """Merge the latest proposals into the current rate card and publish it to the rate folder."""
    current_rates = fees.load_rates(tables, rate_folder)
    files_df = tables.read("landing_files")
    rate_cards.release_card(
        current_rates, files_df, rate_folder, f"{output}/rate_release", run_date
    )


def merge_rate_history(tables: Tables, output: str) -> None:
    """Merge new rate-card snapshots into the rate history table."""
    rate_cards.merge_history(tables.read("rate_card"), f"{output}/rate_history")


def ingest_rate_files(tables: Tables, output: str, folder: str | None = None) -> None:
    """Ingest newly uploaded rate-card CSV files and quarantine invalid input."""
    rate_cards.ingest_uploads(
        _read_landing_files(tables, folder), f"{output}/rate_uploads"
    )


def consolidate_costs(
    tables: Tables,
    output: str,
    since: date = START_DATE,
    foreign_issuers: Sequence[str] = FOREIGN_ISSUERS,
    view: str | None = None,
    target_table: str | None = None,
) -> None:
    """Fully refresh the consolidated cost table, and optionally its view and its warehouse copy."""
    table = costs.refresh_costs(
        tables, f"{output}/costs", since, foreign_issuers, view=view
    )
    if target_table:
        tables.database().replace_rows(target_table, table.read())


def merge_costs(
    tables: Tables,
    output: str,
    since: date = START_DATE,
    loaded_before: datetime | None = None,
    foreign_issuers: Sequence[str] = FOREIGN_ISSUERS,
    delivered: Sequence[str] = (),
) -> None:
    """Merge newly loaded cost rows into the running cost table."""
    table = costs.RunningCostTable(tables.spark, f"{output}/running_costs")
    feeds = read_feeds(tables)
    settlements_df = tables.read("settlements")
    if delivered:
        ids_df = tables.spark.read.parquet(*delivered).selectExpr(
            "CAST(id AS bigint) AS id"
        )
        costs.recount_sales(
            table, feeds[SALES], settlements_df, ids_df, since, foreign_issuers
        )
    costs.merge_new_costs(
        table, feeds, settlements_df, since, loaded_before, foreign_issuers
    )


def book_cost_centres(tables: Tables, output: str) -> None:
    """Rebuild the monthly bookings of brand costs to cost centres."""
    costs.book_cost_centres(tables, f"{output}/cost_centre_bookings")


def load_cost_ledger(tables: Tables, output: str) -> None:
    """Rebuild the row-level ledger of all three cost feeds."""
    costs.load_ledger(tables, f"{output}/cost_ledger")


def refresh_warehouse(
    tables: Tables,
    output: str,
    source_table: str,
    target_table: str,
    feed: CostFeed = REJECTIONS,
    since: date = START_DATE,
) -> None:
    """Overwrite a warehouse table with the daily totals of a cost feed in the same warehouse."""
    costs.refresh_in_warehouse(
        tables.database(), feed, source_table, target_table, since
    )


def check_sources(
    tables: Tables,
    output: str,
    run_date: date,
    since: date = START_DATE,
    sources: Sequence[Source] = RECONCILED_FEEDS,
) -> None:
    """Reconcile the consolidated table with its sources, and alert on count mismatches."""
    alerts.check_sources(tables, f"{output}/outbox", run_date, since, sources)


def check_targets(
    tables: Tables,
    output: str,
    as_of: date,
    month: date | None = None,
    excluded_types: Sequence[str] = EXCLUDED_TYPES,
    merchants: Sequence[str] | None = None,
    lowest_valid: Decimal = LOWEST_VALID_TARGET,
) -> None:
    """Alert on merchant-days whose margin target is missing or below the minimum."""
    rules = excluded_types, merchants, lowest_valid
    alerts.check_targets(tables, f"{output}/outbox", as_of, month, *rules)


def check_classes(
    tables: Tables,
    output: str,
    run_date: date,
    expected: Configuration = EXPECTED_CONFIG,
) -> None:
    """Alert on misclassified merchants in the watch list."""
    alerts.check_classification(tables, f"{output}/outbox", run_date, expected)


def daily_checks(
    tables: Tables, output: str, run_date: date, since: date = START_DATE
) -> None:
    """Run the source, target and classification checks not yet completed for the run date."""
    checks = build_standard_checks(tables, f"{output}/outbox", run_date, since)
    status_df = run_checks(tables.spark, checks, f"{output}/daily_checks", run_date)
    failed_checks = status_df.filter("error IS NOT NULL").collect()
    if failed_checks:
        raise RuntimeError(
            "; ".join(f"{row.check_name}: {row.error}" for row in failed_checks)
        )


def check_reports(
    tables: Tables,
    output: str,
    week: int,
    folder: str | None = None,
    blank_is_zero: bool = False,
) -> None:
    """Validate the rolling-period columns of report workbooks."""
    output = f"{output}/report_checks"
    workbooks.check_periods(
        _read_landing_files(tables, folder), output, week, blank_is_zero
    )
    outcomes_df = StoredTable(tables.spark, f"{output}/outcomes").read()
    counts = outcomes_df.selectExpr(
        "count_if(all_ok)", "count(*)", "count_if(NOT readable)"
    ).first()
    log.info("%d of %d workbooks pass; %d are unreadable", *counts)


def ingest_workbooks(tables: Tables, output: str, folder: str | None = None) -> None:
    """Load report workbooks into one table of cells."""
    workbooks.ingest_cells(_read_landing_files(tables, folder), f"{output}/workbooks")


def repair_consolidated(tables: Tables, output: str, since: date = START_DATE) -> None:
    """Rebuild the source-months of the stored consolidated table that fail reconciliation."""
    table = repairs.get_or_create_consolidated(
        tables.read("consolidated"), f"{output}/consolidated"
    )
    source_feeds = read_feeds(tables, RECONCILED_FEEDS)
    repairs.repair_consolidated(
        table, source_feeds, f"{output}/consolidated_replaced", since
    )


def correct_segmentation(
    tables: Tables, output: str, expected: Configuration = EXPECTED_CONFIG
) -> None:
    """Update misclassified merchants in the stored segmentation to the expected configuration."""
    table = repairs.get_or_create_segmentation(
        tables.read("segmentacion"), f"{output}/segmentation"
    )
    watch_list_df = tables.read("lista_comercios")
    repairs.correct_segmentation(
        table, watch_list_df, f"{output}/segmentation_replaced", expected
    )


def load_settlements(tables: Tables, output: str) -> None:
    """Rebuild the table of valid settlements and quarantine invalid rows."""
    settlements.load_validated(tables, f"{output}/validated_settlements")


def upsert_settlements(
    tables: Tables, output: str, buckets: IdBuckets = ID_BUCKET_PARTITIONER
) -> None:
    """Upsert the settlements into the table of current versions as a single batch."""
    table = settlements.get_current_table(
        tables.spark, f"{output}/current_settlements", buckets
    )
    settlements.upsert_batches(table, [tables.read("settlements")])


def stream(
    tables: Tables,
    output: str,
    job: str,
    every: str | None = None,
    since: date = START_DATE,
    week: int | None = None,
    rate_folder: str | None = None,
    buckets: IdBuckets = ID_BUCKET_PARTITIONER,
    foreign_issuers: Sequence[str] = FOREIGN_ISSUERS,
) -> None:
    """Start or resume a streaming job."""
    job_params = signature(STREAMS[job]).parameters
    if "week" in job_params and week is None:
        raise ValueError(f"{job} needs --week")
    rates = fees.load_rates(tables, rate_folder) if "rates" in job_params else None
    available_options = {
        "since": since,
        "week": week,
        "rates": rates,
        "buckets": buckets,
        "foreign_issuers": foreign_issuers,
    }
    options = {
        name: value for name, value in available_options.items() if name in job_params
    }
    STREAMS[job](tables, f"{output}/streams/{job}", **options).start(
        every
    ).awaitTermination()


def compact(tables: Tables, output: str, path: str) -> None:
    """Compact a stored table's small folders and print the superseded folders."""
    table = StoredTable(tables.spark, f"{output}/{path}")
    table.compact()
    for folder in table.superseded():
        print(folder)


def query(tables: Tables, output: str, name: str) -> None:
    """Run a predefined query and store the result under the query name."""
    if tables.locations:
        raise ValueError("queries read all their tables from --data")
    result_df = catalogue.all_queries()[name](tables.spark, tables.folder)
    StoredTable(tables.spark, f"{output}/{name}", dict(result_df.dtypes)).replace(
        result_df
    )


def _read_landing_files(tables: Tables, folder: str | None) -> DataFrame:
    return (
        read_folder(tables.spark.read, folder)
        if folder
        else tables.read("landing_files")
    )
