"""Source reconciliation, margin target and classification checks, with drill-downs and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions.dates import format_month_title
from tillproof.jobs import alerts, configured, daily_checks, repairs
from tillproof.jobs.audit_settings import AuditSettings
from tillproof.plans import classification, reconciliation, spellings, targets
from tillproof.plans.cost_feeds import read_feeds
from tillproof.plans.reconciliation import RECONCILED_FEEDS
from tillproof.queries.settings import (
    CHECK_RUN_DATE,
    CLOSED_MONTH,
    FEE_RUN_DATE,
    MERCHANTS_UNDER_REVIEW,
    REVISED_TERMS,
    START_DATE,
)
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def daily_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three daily checks and report which ones triggered an alert."""
    output_dir = create_scratch_dir(spark, "daily-checks")
    checks = daily_checks.build_standard_checks(
        Tables(spark, data_dir), f"{output_dir}/outbox", CHECK_RUN_DATE, START_DATE
    )
    return daily_checks.run_checks(spark, checks, output_dir, CHECK_RUN_DATE).drop(
        "error"
    )


def source_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on monthly count mismatches between the consolidated table and its sources."""
    outbox = create_scratch_dir(spark, "outbox")
    return alerts.check_sources(
        Tables(spark, data_dir), outbox, CHECK_RUN_DATE, START_DATE
    )


def reconciliation_daily_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily count or amount mismatches between the consolidated table and its sources."""
    tables = Tables(spark, data_dir)
    return reconciliation.find_mismatched_days(
        tables.read("consolidated"), read_feeds(tables, RECONCILED_FEEDS), START_DATE
    )


def consolidated_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated table and rebuild the source-months that fail reconciliation."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "repair")
    table = repairs.get_or_create_consolidated(
        tables.read("consolidated"), f"{output_dir}/consolidated"
    )
    source_feeds = read_feeds(tables, RECONCILED_FEEDS)
    repairs.repair_consolidated(
        table, source_feeds, f"{output_dir}/replaced", START_DATE
    )
    return table.read()


def invalid_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the current month's merchant-days with a missing or below-minimum margin target."""
    outbox = create_scratch_dir(spark, "outbox")
    return alerts.check_targets(Tables(spark, data_dir), outbox, CHECK_RUN_DATE)


def invalid_targets_listed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the target check on the closed month for the merchants under review."""
    tables = Tables(spark, data_dir)
    outbox = create_scratch_dir(spark, "outbox")
    violations = alerts.check_targets(
        tables, outbox, CHECK_RUN_DATE, CLOSED_MONTH, merchants=MERCHANTS_UNDER_REVIEW
    )
    return violations.withColumn("month_label", F.lit(format_month_title(CLOSED_MONTH)))


def invalid_target_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target violations by cause for each merchant and month."""
    tables = Tables(spark, data_dir)
    return targets.summarize_violation_causes(
        tables.read("settlements"), tables.read("objetivos")
    )


def merchant_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on misclassified merchants on the watch list."""
    outbox = create_scratch_dir(spark, "outbox")
    return alerts.check_classification(Tables(spark, data_dir), outbox, CHECK_RUN_DATE)


def listed_merchant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all four expected attributes for each merchant on the watch list."""
    tables = Tables(spark, data_dir)
    return classification.count_attribute_mismatches(
        tables.read("segmentacion"), tables.read("lista_comercios")
    )


def merchant_segment_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segmentation table and update misclassified merchants to the expected values."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "correction")
    table = repairs.get_or_create_segmentation(
        tables.read("segmentacion"), f"{output_dir}/segmentation"
    )
    repairs.correct_segmentation(
        table, tables.read("lista_comercios"), f"{output_dir}/replaced"
    )
    return table.read()


def misclassified_sales_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum misclassified merchants' sales and commission by cost centre."""
    tables = Tables(spark, data_dir)
    segments = tables.read("segmentacion")
    watch_list = tables.read("lista_comercios")
    misclassified = classification.find_misclassified(segments, watch_list)
    return classification.compute_sales_exposure(
        misclassified, tables.read("settlements")
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the labels used in audit grouping keys and rules."""
    tables = Tables(spark, data_dir)
    authorisation_columns = (
        "nacionalidad_tx",
        "tarjeta_presente",
        "tx_codigo_mandante",
    )
    label_columns = {
        "settlements": ("transaction_type", "card_brand", "product_category"),
        "transaction_facts": ("card_present_flag", "transaction_origin"),
        "costos_marcas": ("tarjeta_presente", "marca"),
        "costos_rechazadas": authorisation_columns,
        "tabla_checkin": authorisation_columns,
        "consolidated": ("fuente",),
        "segmentacion": ("clasificacion_final",),
    }
    return spellings.find_label_variants(
        {
            table: tables.read(table).select(*columns)
            for table, columns in label_columns.items()
        }
    )


def configured_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audits and cost consolidation from a settings file and summarize each result."""
    settings = AuditSettings.from_json(REVISED_TERMS.read_text(encoding="utf-8"))
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "audits")
    return configured.run_audits(
        tables, settings, output_dir, FEE_RUN_DATE, CHECK_RUN_DATE
    )
