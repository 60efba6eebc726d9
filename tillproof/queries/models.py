"""Queries that train and apply a statistical model in a single run."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs.fees import load_charges, load_rates
from tillproof.models import (
    brand_costs,
    error_rules,
    merchant_classes,
    merchant_clusters,
    mismatch_risk,
    missing_targets,
)
from tillproof.plans import cost_ledger, fee_audit, fee_charges
from tillproof.plans.cost_feeds import read_feeds
from tillproof.queries.settings import CLOSED_MONTH, RUNNING_MONTH
from tillproof.sources.tables import Tables


def fee_mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fee mismatch risk per transaction profile from the start of the closed month."""
    return mismatch_risk.score_mismatch_risk(
        _load_comparisons(Tables(spark, data_dir)), CLOSED_MONTH
    )


def unclassified_error_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn short rules that split unclassified fee discrepancies into new error classes."""
    return error_rules.discover_rules(_load_comparisons(Tables(spark, data_dir)))


def merchant_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each merchant's class from payment features and return it with the recorded class."""
    tables = Tables(spark, data_dir)
    features = merchant_classes.build_merchant_features(
        tables.read("settlements"), tables.read("transaction_facts")
    )
    return merchant_classes.predict_classes(features, tables.read("segmentacion"))


def merchant_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five segments by ticket size, card product, channel and origin."""
    charges = load_charges(Tables(spark, data_dir), "left")
    return merchant_clusters.assign_clusters(
        merchant_clusters.build_payment_profiles(charges)
    )


def brand_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each brand's effective tariff as a fixed fee plus a percentage of the amount."""
    return brand_costs.fit_tariffs(Tables(spark, data_dir).read("costos_marcas"))


def billable_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily billable transactions per feed from the closed month's start."""
    ledger = cost_ledger.build_ledger(read_feeds(Tables(spark, data_dir)))
    return brand_costs.forecast_volume(ledger, CLOSED_MONTH)


def missing_target_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin targets for sales without a valid target and for current-month sales."""
    tables = Tables(spark, data_dir)
    return missing_targets.estimate_targets(
        tables.read("settlements"), tables.read("objetivos"), RUNNING_MONTH
    )


def _load_comparisons(tables: Tables) -> DataFrame:
    groups = fee_charges.fee_groups(load_charges(tables))
    return fee_audit.compare_folded(groups, load_rates(tables))
