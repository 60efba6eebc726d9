"""Fee audit jobs: daily report, detail export, history backfill, corrections and refunds."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.money import TAX_FACTOR
from tillproof.operators.joins import shuffled_join
from tillproof.operators.layouts import union_by_name
from tillproof.plans import (
    fee_audit,
    fee_charges,
    fee_corrections,
    fee_findings,
    fee_summaries,
    rate_cards,
)
from tillproof.plans.fee_audit import STANDARD_RULES, ErrorRules
from tillproof.plans.fee_charges import FOREIGN_AMEX_ISSUER, Scope
from tillproof.plans.fee_corrections import CORRECTIONS_SCHEMA
from tillproof.plans.fee_summaries import DAY_AND_MONTH_SCHEMA, DAY_SCOPE, MONTH_SCOPE
from tillproof.sources.bulletins import OutboxReport, resolve_topic
from tillproof.sources.csv_files import read_latest_csv
from tillproof.sources.scratch import materialize
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables

REPORT_TOPIC = "fee_audit"
EXPORT_TOPIC = "fee_discrepancies"


@dataclass(frozen=True)
class AuditConfig:
    """Merchant scope, error classification rules and business parameters for a fee audit."""

    scope: Scope | None = None
    rules: ErrorRules = STANDARD_RULES
    tax_factor: Decimal = TAX_FACTOR
    foreign_amex_issuer: str = FOREIGN_AMEX_ISSUER

    @property
    def facts(self) -> dict:
        """The config as JSON-serializable metadata, published with the report."""
        stores_by_merchant = {
            m: None if s is None else sorted(s) for m, s in (self.scope or {}).items()
        }
        return {
            "scope": None if self.scope is None else stores_by_merchant,
            "classes": list(self.rules.classes.items()),
            "excluded_classes": sorted(self.rules.excluded),
            "tax_factor": str(self.tax_factor),
            "foreign_amex_issuer": self.foreign_amex_issuer,
        }

    @property
    def topic(self) -> str:
        """The report topic. Only a full audit with the default config uses :data:`REPORT_TOPIC` as is."""
        return resolve_topic(REPORT_TOPIC, self.facts, DEFAULT_AUDIT_CONFIG.facts)


DEFAULT_AUDIT_CONFIG = AuditConfig()

Rates = DataFrame | str
"""A prepared rate card, or the path of a folder whose latest CSV file is the rate card."""


def load_rates(catalog: Tables, rate_folder: str | None = None) -> DataFrame:
    """Load the latest rate card from ``rate_folder`` if given, else from the ``rate_card`` table.

    A CSV rate card is parsed once and materialized so that tasks can read it in parallel.
    """
    if rate_folder is None:
        return rate_cards.get_current_rates(catalog.read("rate_card"))
    rate_card_df = read_latest_csv(catalog.spark, rate_folder)
    return materialize(rate_cards.prepare_rates(rate_card_df), "rates")


def load_charges(catalog: Tables, how: str = "inner") -> DataFrame:
    """Load all historical charges. A ``left`` join keeps those without facts, which match no rate."""
    terms_df = fee_charges.build_fact_terms(catalog.read("transaction_facts"))
    return fee_charges.build_charges(catalog.read("settlements"), terms_df, how)


def load_latest_details(
    catalog: Tables,
    rates: Rates,
    config: AuditConfig = DEFAULT_AUDIT_CONFIG,
    folded: bool = False,
) -> DataFrame:
    """Run :func:`~tillproof.plans.fee_summaries.get_latest_period_details` on the input tables.

    If settlements are partitioned by day, the scan is pruned to the latest month's partitions.
    """

    def load_latest_charges() -> DataFrame:
        settlements_df, latest_day = catalog.settlements_by_day()
        if latest_day:
            latest_month_df = settlements_df.filter(
                F.col("settlement_day") >= latest_day.replace(day=1)
            )
            settlements_df = (
                settlements_df if latest_month_df.isEmpty() else latest_month_df
            )
        facts_df = catalog.read("transaction_facts")
        issuer = config.foreign_amex_issuer
        return fee_summaries.get_latest_charges(
            settlements_df, facts_df, config.scope, issuer
        )

    # A CSV rate card is parsed in a single task, so prepare the settlements concurrently.
    with ThreadPoolExecutor(1) as pool:
        charges_future = pool.submit(
            inheritable_thread_target(catalog.spark)(load_latest_charges)
        )
        rates_df = load_rates(catalog, rates) if isinstance(rates, str) else rates
    return fee_summaries.get_latest_period_details(
        charges_future.result(), rates_df, config.rules, config.tax_factor, folded
    )


def publish_audit(
    catalog: Tables, rates: Rates, outbox: str, run_date: date, config: AuditConfig
) -> DataFrame:
    """Audit the latest settlement day and its month to date, and return the details.

    The formatted summary and both sets of details are published even with no discrepancies, so
    a missing report always means that the audit did not run.
    """
    details_df = materialize(load_latest_details(catalog, rates, config), "fee-details")
    scope_suffix = "" if config.scope is None else ", comercios seleccionados"
    OutboxReport(catalog.spark, outbox, config.topic, run_date).publish(
        f"Auditoría de tarifas{scope_suffix} ({run_date})",
        {
            "summary": fee_summaries.build_report_table(details_df),
            **_split_by_scope(details_df),
        },
        **config.facts,
    )
    return details_df


def audit_fees(
    catalog: Tables,
    rates: Rates,
    outbox: str,
    run_date: date,
    scope: Scope | None = None,
    **config_kwargs: object,
) -> DataFrame:
    """Run :func:`publish_audit` with the given :class:`AuditConfig` fields and return the summary."""
    details_df = publish_audit(
        catalog, rates, outbox, run_date, AuditConfig(scope, **config_kwargs)
    )
    return fee_summaries.summarize_day_and_month(details_df)


def export_details(details_df: DataFrame, outbox: str, run_date: date) -> DataFrame:
    """Publish the details of each ``audit_scope`` as CSV, then read back and return the rows."""
    report = OutboxReport(details_df.sparkSession, outbox, EXPORT_TOPIC, run_date)
    attachments = _split_by_scope(materialize(details_df, "fee-details"))
    report.publish(f"Detalle de diferencias de tarifa ({run_date})", attachments)
    return union_by_name(
        *(
            report.attachment(scope).select(
                F.lit(run_date).alias("run_date"),
                F.lit(scope).alias("audit_scope"),
                "*",
            )
            for scope in attachments
        )
    )


def backfill_history(catalog: Tables, rates_df: DataFrame, path: str) -> StoredTable:
    """Backfill audit results for every settlement day missing from the history table.

    All missing days are aggregated in one pass, producing a few rows per day. Each month is then
    committed separately, so an interrupted run keeps the months already written.
    """
    history_table = StoredTable(
        catalog.spark, path, {"audit_day": "date"} | DAY_AND_MONTH_SCHEMA, "audit_day"
    )
    settlements_df = catalog.settlements_by_day()[0]
    settlement_day = F.col("settlement_day")
    days = settlements_df.select(settlement_day).dropna().distinct().collect()
    if missing_days := sorted(
        day for (day,) in days if str(day) not in history_table.folders
    ):
        period_df = settlements_df.filter(
            settlement_day.between(missing_days[0].replace(day=1), missing_days[-1])
        )
        terms_df = fee_charges.build_fact_terms(catalog.read("transaction_facts"))
        mismatches_df = fee_audit.filter_mismatched_charges(
            fee_charges.build_charges(period_df, terms_df, "inner"), rates_df
        )
        audits_df = materialize(
            fee_summaries.build_daily_history(mismatches_df, rates_df, missing_days),
            "audits",
        )
        for _, audit_days in groupby(missing_days, lambda day: day.replace(day=1)):
            history_table.append(audits_df.filter(F.col("audit_day").isin(*audit_days)))
    return history_table


def post_corrections(catalog: Tables, rates_df: DataFrame, output: str) -> DataFrame:
    """Append new corrections to ``<output>/journal`` and write ambiguous ones to ``<output>/review``.

    Settlements already in the journal are never reposted or sent to review. Returns both tables' rows.
    """
    journal_table = StoredTable(catalog.spark, f"{output}/journal", CORRECTIONS_SCHEMA)
    review_table = StoredTable(
        catalog.spark, f"{output}/review", CORRECTIONS_SCHEMA | {"reason": "string"}
    )
    settlements_df = catalog.read("settlements")
    facts_df = catalog.read("transaction_facts")
    corrections_df = fee_corrections.compute_corrections(
        settlements_df, facts_df, rates_df
    )
    corrections_df = materialize(
        shuffled_join(corrections_df, journal_table.read(), "id", "left_anti"),
        "corrections",
    )
    journal_table.append(corrections_df.filter("reason IS NULL"))
    review_table.replace(corrections_df.filter("reason IS NOT NULL"))
    return union_by_name(journal_table.read(), review_table.read().drop("reason"))


def issue_refund_statements(details_df: DataFrame, path: str) -> StoredTable:
    """Rebuild all monthly refund statements, since a late-arriving error affects every later month."""
    statements_df = fee_findings.refund_statements(details_df)
    table = StoredTable(
        details_df.sparkSession, path, dict(statements_df.dtypes), "periodo"
    )
    table.replace(statements_df)
    return table


def _split_by_scope(details_df: DataFrame) -> dict[str, DataFrame]:
    return {
        scope: details_df.filter(F.col("audit_scope") == scope).drop("audit_scope")
        for scope in (DAY_SCOPE, MONTH_SCOPE)
    }
