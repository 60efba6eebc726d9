"""Merchant-level metrics and audit findings."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.plans import (
    classification,
    fee_audit,
    fee_charges,
    fee_findings,
    merchants,
    rate_cards,
    spellings,
    targets,
)
from tillproof.sources.scratch import materialize
from tillproof.sources.tables import Tables


def merchant_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date transactions, sales and net commission per merchant."""
    return merchants.compute_month_to_date(Tables(spark, data_dir).read("settlements"))


def merchant_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's monthly margin with its target."""
    tables = Tables(spark, data_dir)
    return merchants.compute_monthly_margin(
        tables.read("settlements"),
        tables.read("costos_marcas"),
        tables.read("objetivos"),
    )


def merchant_fee_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a merchant's effective fee is an outlier relative to its baseline."""
    return merchants.detect_fee_anomalies(Tables(spark, data_dir).read("settlements"))


def clipped_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's expected range of sale amounts to detect data entry errors."""
    return merchants.compute_amount_baselines(
        Tables(spark, data_dir).read("settlements")
    )


def merchant_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check digit of every merchant tax ID in use."""
    tables = Tables(spark, data_dir)
    id_columns = {
        "settlements": "merchant_id",
        "segmentacion": "rut_comercio",
        "lista_comercios": "rut_comercio",
    }
    return spellings.validate_tax_ids(
        {
            table: tables.read(table).select(column)
            for table, column in id_columns.items()
        }
    )


def watchlist_store_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants transitively connected to watch-listed merchants through shared stores."""
    tables = Tables(spark, data_dir)
    return merchants.compute_watch_list_distance(
        tables.read("settlements"), tables.read("lista_comercios")
    )


def merchant_audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine fee, target and classification findings into one row per merchant."""
    tables = Tables(spark, data_dir)
    settlements = tables.read("settlements")
    rates = rate_cards.get_current_rates(tables.read("rate_card"))
    terms = fee_charges.build_fact_terms(tables.read("transaction_facts"))
    groups = materialize(
        fee_charges.fee_groups(fee_charges.build_charges(settlements, terms)), "groups"
    )
    return merchants.build_scorecard(
        settlements,
        fee_audit.compute_error_costs(fee_audit.compare_folded(groups, rates)),
        fee_findings.compute_audit_coverage(groups, rates),
        targets.summarize_violation_causes(settlements, tables.read("objetivos")),
        classification.find_misclassified(
            tables.read("segmentacion"), tables.read("lista_comercios")
        ),
    )
