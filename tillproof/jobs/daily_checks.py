"""Run the alert checks for a date and record the results in a status table."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.jobs import alerts
from tillproof.jobs.failures import format_error
from tillproof.operators.layouts import Schema, create_single_row_df
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables

log = logging.getLogger(__name__)

CHECK_STATUS_SCHEMA: Schema = {
    "run_date": "date",
    "check_name": "string",
    "violations": "bigint",
    "fired": "boolean",
    "error": "string",
}

Check = Callable[[], DataFrame]
"""A callable that runs one check, publishes an alert if needed, and returns the violations."""


def build_standard_checks(
    catalog: Tables, outbox: str, run_date: date, since: date
) -> dict[str, Check]:
    """Return the reconciliation, target and classification checks, keyed by ``check_name``."""
    return {
        "source_reconciliation_job": partial(
            alerts.check_sources, catalog, outbox, run_date, since
        ),
        "invalid_target_job": partial(alerts.check_targets, catalog, outbox, run_date),
        "merchant_classification_job": partial(
            alerts.check_classification, catalog, outbox, run_date
        ),
    }


def run_checks(
    spark: SparkSession, checks: Mapping[str, Check], output: str, run_date: date
) -> DataFrame:
    """Run the pending checks for ``run_date`` concurrently and return that date's status rows.

    A check that raises gets a status row with its ``error`` and is retried on the next run.
    Violations are written to ``<output>/violations/<check>`` and statuses to ``<output>/status``.
    """
    partition_expr = "concat(run_date, '-', check_name)"
    status_table = StoredTable(
        spark, f"{output}/status", CHECK_STATUS_SCHEMA, partition_expr
    )
    partition_by_check = {name: f"{run_date}-{name}" for name in checks}
    completed_rows = (
        status_table.read(partition_by_check.values()).filter("error IS NULL").collect()
    )
    pending_checks = checks.keys() - {row.check_name for row in completed_rows}

    def run_check(name: str) -> dict:
        try:
            violations_df = checks[name]().withColumn("run_date", F.lit(run_date))
            path = f"{output}/violations/{name}"
            violations_table = StoredTable(
                spark, path, dict(violations_df.dtypes), "run_date"
            )
            violations_table.replace_partitions(violations_df, [str(run_date)])
            violation_count = violations_table.read([str(run_date)]).count()
        except Exception as error:
            log.exception("check %s failed for %s", name, run_date)
            return {"violations": None, "fired": None, "error": format_error(error)}
        return {
            "violations": violation_count,
            "fired": violation_count > 0,
            "error": None,
        }

    with ThreadPoolExecutor() as pool:
        futures = {
            pool.submit(inheritable_thread_target(spark)(run_check), name): name
            for name in pending_checks
        }
        for future in as_completed(futures):
            name = futures[future]
            status_df = create_single_row_df(
                spark, run_date=run_date, check_name=name, **future.result()
            )
            status_table.replace_partitions(status_df, [partition_by_check[name]])
    return status_table.read(partition_by_check.values())
