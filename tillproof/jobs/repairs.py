"""Repair stored tables that failed a check. Replaced rows are archived in an audit table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import Schema, union_by_name
from tillproof.plans import classification, reconciliation
from tillproof.plans.cost_feeds import FeedDataFrames
from tillproof.sources.schemas import CONSOLIDATED_SCHEMA, SEGMENTATION_SCHEMA
from tillproof.sources.scratch import materialize
from tillproof.sources.stored_tables import StoredTable

# Source names are free text, so the partition value uses a hash of the name instead.
_SOURCE_MONTH_PARTITION_EXPR = (
    "concat(left(CAST(fecha_tx AS string), 7), '-', pmod(hash(fuente), 64))"
)


def get_or_create_consolidated(initial_df: DataFrame, path: str) -> StoredTable:
    """Return the consolidated table, creating it from ``initial_df`` if it doesn't exist."""
    return _get_or_create_table(
        initial_df, path, CONSOLIDATED_SCHEMA, "repaired", _SOURCE_MONTH_PARTITION_EXPR
    )


def get_or_create_segmentation(initial_df: DataFrame, path: str) -> StoredTable:
    """Return the segmentation table, creating it from ``initial_df`` if it doesn't exist."""
    return _get_or_create_table(
        initial_df, path, SEGMENTATION_SCHEMA, "corrected", None
    )


def repair_consolidated(
    table: StoredTable, source_feeds: FeedDataFrames, audit_path: str, since: date
) -> None:
    """Rebuild only the (source, month) pairs that fail reconciliation, using the source feeds."""
    mismatches_df = materialize(
        reconciliation.find_mismatched_months(table.read(), source_feeds, since),
        "mismatched-months",
    )
    affected_partitions = table.partitions_of(
        mismatches_df.selectExpr("fuente", "periodo AS fecha_tx")
    )
    if not affected_partitions:
        return
    existing_df = table.read(affected_partitions)
    _archive_replaced_rows(
        reconciliation.filter_by_months(existing_df, mismatches_df), table, audit_path
    )
    rebuilt_df = reconciliation.filter_by_months(
        reconciliation.rebuild_daily_totals(source_feeds, since), mismatches_df
    )
    unchanged_df = reconciliation.filter_by_months(
        existing_df, mismatches_df, "left_anti"
    )
    table.replace_partitions(
        union_by_name(unchanged_df, rebuilt_df.withColumn("repaired", F.lit(True))),
        affected_partitions,
    )


def correct_segmentation(
    table: StoredTable,
    watch_list_df: DataFrame,
    audit_path: str,
    expected_config: classification.Configuration = classification.EXPECTED_CONFIG,
) -> None:
    """Replace each misclassified watch-list merchant's rows with one row using the expected config."""
    existing_df = table.read()
    misclassified_df = classification.find_misclassified(
        existing_df, watch_list_df, expected_config
    )
    merchants_df = materialize(
        classification.get_distinct_merchants(misclassified_df), "misclassified"
    )
    if merchants_df.isEmpty():
        return
    replaced_df = splittable_join(
        existing_df, merchants_df, "rut_comercio", "left_semi"
    )
    _archive_replaced_rows(replaced_df, table, audit_path)
    table.replace(
        classification.correct_segments(existing_df, merchants_df, expected_config)
    )


def _get_or_create_table(
    initial_df: DataFrame,
    path: str,
    schema: Schema,
    flag_col: str,
    partition_expr: str | None,
) -> StoredTable:
    table = StoredTable(
        initial_df.sparkSession, path, schema | {flag_col: "boolean"}, partition_expr
    )
    if not table.version:
        table.replace(initial_df.withColumn(flag_col, F.lit(False)))
    return table


def _archive_replaced_rows(df: DataFrame, table: StoredTable, audit_path: str) -> None:
    """Archive rows partitioned by their source table version, so that retries are idempotent."""
    schema = table.layout | {"table_version": "int"}
    StoredTable(
        df.sparkSession, audit_path, schema, "table_version"
    ).replace_partitions(
        df.withColumn("table_version", F.lit(table.version)), [str(table.version)]
    )
