"""Ingestion and data quality queries for the settlement feed and its transaction families."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs import settlements as settlement_jobs
from tillproof.plans import estimates, families, settlement_controls
from tillproof.queries.settings import DELIVERY_DATES
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def settlement_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid settlements, quarantine invalid ones and return daily totals for both."""
    return settlement_jobs.load_validated(
        Tables(spark, data_dir), create_scratch_dir(spark, "validated")
    )


def settlement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the settlement history in batches into a table with one row per settlement ID."""
    table = settlement_jobs.get_current_table(
        spark, create_scratch_dir(spark, "settlements")
    )
    batches = settlement_jobs.split_by_settlement_date(
        Tables(spark, data_dir).read("settlements"), DELIVERY_DATES
    )
    settlement_jobs.upsert_batches(table, batches)
    return table.read()


def settlement_cost_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that fail reconciliation between settlements and brand cost records."""
    tables = Tables(spark, data_dir)
    return settlement_controls.find_cost_breaks(
        tables.read("settlements"), tables.read("costos_marcas")
    )


def settlement_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count settlements with missing, multiple or placeholder transaction facts per day."""
    tables = Tables(spark, data_dir)
    return settlement_controls.compute_fact_coverage(
        tables.read("settlements"), tables.read("transaction_facts")
    )


def duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions paid out more than once on the same day under different IDs."""
    return settlement_controls.find_duplicate_payouts(
        Tables(spark, data_dir).read("settlements")
    )


def commission_recomputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlements whose commission differs from the value recomputed from their fee terms."""
    settlements = Tables(spark, data_dir).read("settlements")
    return settlement_controls.find_miscalculated_commissions(settlements)


def index_price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed fees converted at an index unit price other than the day's prevailing price."""
    return settlement_controls.find_index_price_deviations(
        Tables(spark, data_dir).read("settlements")
    )


def instalment_payout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly instalments paid less than 20 or more than 40 days after the previous one."""
    return settlement_controls.find_irregular_instalments(
        Tables(spark, data_dir).read("settlements")
    )


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of settlements, weighted by amount."""
    return settlement_controls.sample_by_amount(
        Tables(spark, data_dir).read("settlements")
    )


def cancellation_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its sale and check that the fee was refunded at the same rate."""
    tables = Tables(spark, data_dir)
    return families.match_cancellations(
        tables.read("settlements"), tables.read("transaction_facts")
    )


def over_cancelled_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction families whose cancelled amount exceeds their settled sales."""
    tables = Tables(spark, data_dir)
    return families.find_over_cancelled_families(
        tables.read("settlements"), tables.read("transaction_facts")
    )


def linked_transaction_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of transaction families linked by shared codes."""
    return families.find_linked_families(
        Tables(spark, data_dir).read("transaction_facts")
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction, merchant and store counts per month and brand."""
    return estimates.estimate_distinct_activity(
        Tables(spark, data_dir).read("settlements")
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effective fee quantiles per month, brand and product."""
    return estimates.estimate_fee_quantiles(Tables(spark, data_dir).read("settlements"))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for approximately 1% or more of a month's settlements."""
    return estimates.find_heavy_hitter_merchants(
        Tables(spark, data_dir).read("settlements")
    )


def approx_rolling_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly sketches and use them to estimate active merchants over rolling periods."""
    settlements = Tables(spark, data_dir).read("settlements")
    sketch_table = settlement_jobs.summarise_weeks(
        settlements, create_scratch_dir(spark, "weekly-sketches")
    )
    return estimates.estimate_rolling_active_merchants(sketch_table.read())
