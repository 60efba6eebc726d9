"""Run the audits and the cost consolidation with shared settings."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import TOTAL_TYPE
from tillproof.jobs import alerts, costs, fees, workbooks
from tillproof.jobs.audit_settings import AuditSettings, SettingsError
from tillproof.operators.layouts import MissingColumnsError, union_by_name
from tillproof.plans.cost_feeds import read_feeds
from tillproof.plans.fee_summaries import MONTH_SCOPE
from tillproof.sources.bulletins import hash_settings
from tillproof.sources.filesystem import Folder
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables

SETTINGS_FILE = "settings.json"


def run_audits(
    catalog: Tables,
    settings: AuditSettings,
    output: str,
    run_date: date,
    as_of: date | None = None,
    rate_folder: str | None = None,
) -> DataFrame:
    """Run five jobs concurrently and return a ``row_count`` and ``figure`` per job and item.

    Results and a copy of the settings are written to a subfolder of ``output`` named by the settings
    hash, so runs with different settings never overwrite each other. Targets are checked up to
    ``as_of``, which defaults to the run date. Report checks default to the ISO week of ``as_of``.
    """
    try:
        read_feeds(catalog, settings.reconciled_sources)
    except (AnalysisException, MissingColumnsError) as error:
        raise SettingsError(f"reconciled_sources cannot be read: {error}") from error
    rates_df, as_of = fees.load_rates(catalog, rate_folder), as_of or run_date
    week = settings.report_week or as_of.isocalendar().week
    folder = Folder(catalog.spark, f"{output}/{hash_settings(settings.as_json())}")
    if not folder.holds(SETTINGS_FILE):
        folder.create_json(SETTINGS_FILE, settings.as_json())
    outbox = f"{folder.path}/outbox"

    def check_targets() -> DataFrame:
        rules = settings.excluded_types, None, settings.lowest_valid_target
        violations_df = alerts.check_targets(catalog, outbox, as_of, as_of, *rules)
        return _aggregate_job_metrics(
            violations_df, "invalid_target_job", "violation", "cantidad_tx"
        )

    def consolidate_costs() -> DataFrame:
        path = f"{folder.path}/costs"
        table = costs.refresh_costs(
            catalog, path, settings.since, settings.foreign_issuers
        )
        return _aggregate_job_metrics(
            table.read(), "cost_consolidation_job", "nacionalidad_tx", "cant_trx"
        )

    def audit_fees() -> DataFrame:
        config = fees.AuditConfig(
            tax_factor=settings.tax_factor,
            foreign_amex_issuer=settings.foreign_amex_issuer,
        )
        details_df = fees.publish_audit(catalog, rates_df, outbox, run_date, config)
        month_to_date_df = details_df.filter(f"audit_scope = '{MONTH_SCOPE}'")
        return _aggregate_job_metrics(
            month_to_date_df, "fee_audit_job", "error_classification", "total_fee"
        )

    def check_sources() -> DataFrame:
        sources = settings.reconciled_sources
        mismatches_df = alerts.check_sources(
            catalog, outbox, run_date, settings.since, sources
        )
        return _aggregate_job_metrics(
            mismatches_df, "source_reconciliation_job", "fuente", "diferencia_venta"
        )

    def check_reports() -> DataFrame:
        files_df = catalog.read("landing_files")
        path = f"{folder.path}/report_checks"
        results_table = workbooks.check_periods(
            files_df, path, week, rules=settings.periods(week)
        )
        return _aggregate_job_metrics(
            results_table.read(),
            "report_period_job",
            "token",
            "int(count_ok AND week_ok)",
        )

    jobs = check_targets, consolidate_costs, audit_fees, check_sources, check_reports
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(catalog.spark)(job)) for job in jobs
        ]
    metrics_df = union_by_name(*(future.result() for future in futures))
    overview_table = StoredTable(
        catalog.spark, f"{folder.path}/overview", dict(metrics_df.dtypes)
    )
    overview_table.replace(
        metrics_df, run_date=str(run_date), as_of=str(as_of), report_week=week
    )
    return overview_table.read()


def _aggregate_job_metrics(
    df: DataFrame, job_name: str, item_expr: str, metric_expr: str
) -> DataFrame:
    return df.groupBy(*named_exprs(job=f"'{job_name}'", item=item_expr)).agg(
        *named_exprs(row_count="count(*)"),
        *sums_or_zero(TOTAL_TYPE, figure=metric_expr),
    )
