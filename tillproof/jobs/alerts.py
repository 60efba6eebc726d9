"""The three alert checks. Each returns its violations and raises an alert only if there are any.

An alert is an :class:`~tillproof.sources.bulletins.OutboxReport` in the outbox. Rerunning a check
for the same date does not raise a duplicate alert. A run with a non-default scope or rules
publishes to a separate topic, so it does not supersede the default alert.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import format_month_title
from tillproof.plans import classification, reconciliation, targets
from tillproof.plans.cost_feeds import Source, read_feeds
from tillproof.sources.bulletins import OutboxReport, resolve_topic
from tillproof.sources.scratch import materialize
from tillproof.sources.tables import Tables


def check_sources(
    tables: Tables,
    outbox: str,
    run_date: date,
    since: date,
    sources: Sequence[Source] = reconciliation.RECONCILED_FEEDS,
) -> DataFrame:
    """Alert on months with count mismatches between the consolidated table and its sources."""
    mismatched_df = materialize(
        reconciliation.find_mismatched_months(
            tables.read("consolidated"), read_feeds(tables, sources), since
        ),
        "mismatched-months",
    )
    source_params = _source_alert_params(sources)
    default_params = _source_alert_params(reconciliation.RECONCILED_FEEDS)
    topic = resolve_topic("source_reconciliation", source_params, default_params)
    alert = OutboxReport(tables.spark, outbox, topic, run_date)
    params = {"since": since.isoformat(), **source_params}
    if _is_new_alert(alert, params) and (violation_count := mismatched_df.count()):
        alert.publish(
            f"Descuadre entre el consolidado y sus fuentes ({run_date})",
            {"months": mismatched_df.orderBy("periodo", F.asc_nulls_last("fuente"))},
            rows=violation_count,
            **params,
        )
    return mismatched_df


def check_targets(
    tables: Tables,
    outbox: str,
    as_of: date,
    month: date | None = None,
    excluded_types: Collection[str] = targets.EXCLUDED_TYPES,
    merchants: Collection[str] | None = None,
    lowest_valid: Decimal = targets.LOWEST_VALID_TARGET,
) -> DataFrame:
    """Alert on merchant-days with missing or below-minimum targets (default month: ``as_of``)."""
    month = month or as_of
    settlements_df = tables.read("settlements")
    targets_df = tables.read("objetivos")
    rules = excluded_types, merchants, lowest_valid
    invalid_df = targets.find_invalid_targets(
        settlements_df, targets_df, month, as_of, *rules
    )
    invalid_df = materialize(invalid_df, "invalid-targets")
    params = _target_alert_params(*rules)
    default_params = _target_alert_params(
        targets.EXCLUDED_TYPES, None, targets.LOWEST_VALID_TARGET
    )
    topic = resolve_topic(f"invalid_targets_{month:%Y-%m}", params, default_params)
    alert = OutboxReport(tables.spark, outbox, topic, as_of)
    if _is_new_alert(alert, params) and (
        violation_counts := dict(invalid_df.groupBy("violation").count().collect())
    ):
        violations_by_kind = {
            kind.lower(): invalid_df.filter(F.col("violation") == kind).orderBy(
                "periodo", "id_comercio"
            )
            for kind in sorted(violation_counts)
        }
        alert.publish(
            f"Objetivos nulos o menores a {lowest_valid}: {format_month_title(month)}",
            violations_by_kind,
            null_rows=violation_counts.get("NULL", 0),
            below_rows=violation_counts.get("BELOW", 0),
            **params,
        )
    return invalid_df


def check_classification(
    tables: Tables,
    outbox: str,
    run_date: date,
    expected: classification.Configuration = classification.EXPECTED_CONFIG,
) -> DataFrame:
    """Alert on misclassified merchants in the watch list, reporting the expected configuration."""
    segments_df = tables.read("segmentacion")
    watch_list_df = tables.read("lista_comercios")
    misclassified_df = materialize(
        classification.find_misclassified(segments_df, watch_list_df, expected),
        "wrong-class",
    )
    params, default_params = (
        {"expected": asdict(c)} for c in (expected, classification.EXPECTED_CONFIG)
    )
    topic = resolve_topic("merchant_classification", params, default_params)
    alert = OutboxReport(tables.spark, outbox, topic, run_date)
    if _is_new_alert(alert, params) and (violation_count := misclassified_df.count()):
        alert.publish(
            f"Comercios de la lista con otra clasificación ({run_date})",
            {"merchants": misclassified_df.orderBy(*misclassified_df.columns)},
            rows=violation_count,
            **params,
        )
    return misclassified_df


def _source_alert_params(sources: Sequence[Source]) -> dict:
    return {"sources": sorted(feed.source for feed in sources)}


def _target_alert_params(
    excluded_types: Collection[str],
    merchants: Collection[str] | None,
    lowest_valid: Decimal,
) -> dict:
    return {
        "excluded_types": sorted(excluded_types),
        "merchants": None if merchants is None else sorted(merchants),
        "lowest_valid": str(lowest_valid),
    }


def _is_new_alert(alert: OutboxReport, params: dict) -> bool:
    published_facts = alert.contents.get("facts")
    return published_facts is None or any(
        published_facts.get(name) != value for name, value in params.items()
    )
