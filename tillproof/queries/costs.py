"""Card brand cost queries: daily totals, the consolidated table, the ledger and its reports."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs import costs as cost_jobs
from tillproof.plans import cost_consolidation, cost_ledger, reconciliation
from tillproof.plans.cost_feeds import CHECKINS, REJECTIONS, SALES, read_feeds
from tillproof.queries.settings import RUNNING_MONTH, START_DATE
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def sales_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and their ten brand costs by day, type, nationality, card presence and brand."""
    tables = Tables(spark, data_dir)
    return cost_consolidation.daily_sales_costs(
        tables.read(SALES.table), tables.read("settlements"), START_DATE
    )


def rejection_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rejected amounts (in thousands) and six costs by day, nationality, presence and brand."""
    rejections = Tables(spark, data_dir).read(REJECTIONS.table)
    return cost_consolidation.daily_authorisation_costs(
        REJECTIONS, rejections, START_DATE
    )


def checkin_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum check-in amounts and six costs, in thousands, by day, nationality, presence and brand."""
    checkins = Tables(spark, data_dir).read(CHECKINS.table)
    return cost_consolidation.daily_authorisation_costs(CHECKINS, checkins, START_DATE)


def cost_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the consolidated table of daily costs and billing dates from all three feeds."""
    path = create_scratch_dir(spark, "costs")
    return cost_jobs.refresh_costs(Tables(spark, data_dir), path, START_DATE).read()


def cost_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load costs as of the start of the current month, then incrementally merge later arrivals."""
    tables = Tables(spark, data_dir)
    feeds = read_feeds(tables)
    settlements = tables.read("settlements")
    table = cost_jobs.RunningCostTable(spark, create_scratch_dir(spark, "costs"))
    cost_jobs.merge_new_costs(
        table, feeds, settlements, START_DATE, loaded_before=RUNNING_MONTH
    )
    initial_version = table.version
    cost_jobs.merge_new_costs(table, feeds, settlements, START_DATE)
    return table.changes_since(initial_version)


def cost_load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a newly written cost table against monthly control totals from its feeds."""
    feeds = read_feeds(Tables(spark, data_dir))
    return reconciliation.compare_monthly_totals(
        cost_consolidation_job(spark, data_dir), feeds, START_DATE
    )


def cost_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds into a row-level ledger in unscaled currency units."""
    return cost_jobs.load_ledger(
        Tables(spark, data_dir), create_scratch_dir(spark, "ledger")
    ).read()


def brand_weekly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's expected Sunday billing under both billing calendars."""
    return cost_ledger.compute_weekly_billing(_load_ledger(spark, data_dir))


def cost_month_end_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incurred, billed and unbilled costs per month."""
    return cost_ledger.compute_month_end_accruals(_load_ledger(spark, data_dir))


def cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all cost subtotals by source, brand, card presence and month."""
    return cost_ledger.compute_subtotals(_load_ledger(spark, data_dir))


def late_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile warehouse load lag and the costs that arrive too late for their Sunday billing."""
    return cost_ledger.profile_load_lag(_load_ledger(spark, data_dir))


def cost_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two cost refreshes to one catalog view and read each from a separate session."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "costs")
    view = f"default.costs_{uuid.uuid4().hex}"
    snapshots_dir = create_scratch_dir(spark, "seen")
    reader_session = spark.newSession()
    try:
        for refresh_no, cutoff in enumerate([RUNNING_MONTH, None], start=1):
            cost_jobs.refresh_costs(
                tables, path, START_DATE, loaded_before=cutoff, view=view
            )
            snapshot = reader_session.sql(
                f"SELECT {refresh_no} AS refresh_no, * FROM {view}"
            )
            snapshot.write.mode("append").parquet(snapshots_dir)
    finally:
        # Drop the view so it does not outlive the scratch directory it references.
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    return spark.read.parquet(snapshots_dir)


def cost_centre_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly brand costs to cost centres, apportioning costs that have no merchant."""
    path = create_scratch_dir(spark, "bookings")
    return cost_jobs.book_cost_centres(Tables(spark, data_dir), path).read()


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_ledger.build_ledger(read_feeds(Tables(spark, data_dir)))
