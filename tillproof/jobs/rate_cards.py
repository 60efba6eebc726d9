"""Rate card jobs: ingest uploaded proposals, release new cards and maintain SCD Type 2 history."""

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillproof.operators.layouts import Schema, conform_to_schema
from tillproof.plans import rate_cards, rate_release, rate_uploads
from tillproof.sources.csv_files import publish_csv
from tillproof.sources.schemas import FILE_METADATA_SCHEMA, RATE_RECORD_SCHEMA
from tillproof.sources.scratch import materialize
from tillproof.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)

_RECORD_KEY_SCHEMA: Schema = FILE_METADATA_SCHEMA | {"record_no": "int"}

UPLOADED_RATES_SCHEMA: Schema = _RECORD_KEY_SCHEMA | RATE_RECORD_SCHEMA
REJECTED_UPLOADS_SCHEMA: Schema = _RECORD_KEY_SCHEMA | {
    "reason": "string",
    "detail": "string",
}
FOLDER_ERRORS_SCHEMA: Schema = {"folder": "string", "error": "string"}
RATE_HISTORY_SCHEMA: Schema = RATE_RECORD_SCHEMA | {
    "known_from": "timestamp_ntz",
    "known_to": "timestamp_ntz",
}

_OPEN_PARTITION = "open"


def select_latest_uploads(files_df: DataFrame, output: str) -> DataFrame:
    """Return the latest CSV per proposal folder. Record folders with none in ``<output>/errors``."""
    latest_df = materialize(
        rate_uploads.get_latest_file_per_folder(files_df), "newest-uploads"
    )
    errors_table = StoredTable(
        files_df.sparkSession, f"{output}/errors", FOLDER_ERRORS_SCHEMA
    )
    errors_table.replace(
        latest_df.filter("candidates = 0").selectExpr(
            "folder", "'no_csv_file' AS error"
        )
    )
    return latest_df


def ingest_uploads(files_df: DataFrame, output: str) -> StoredTable:
    """Append new uploads to ``<output>/rates`` and rejected records to ``<output>/quarantine``.

    Files are identified by path and modification time, and loaded into each table at most once.
    """
    spark = files_df.sparkSession
    rates_table = StoredTable(spark, f"{output}/rates", UPLOADED_RATES_SCHEMA)
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", REJECTED_UPLOADS_SCHEMA
    )
    records_df = materialize(
        rate_uploads.parse_upload_records(
            _exclude_ingested_files(rates_table, files_df)
        ),
        "upload-records",
    )
    # Write the quarantine first: once a file's records are in the rates table, it is not read again.
    quarantine_table.append(
        _exclude_ingested_files(
            quarantine_table, records_df.filter("reason IS NOT NULL")
        )
    )
    rates_table.append(records_df.filter("reason IS NULL"))
    return rates_table


def release_card(
    current_df: DataFrame,
    files_df: DataFrame,
    rate_folder: str,
    output: str,
    run_date: date,
) -> DataFrame:
    """Merge the latest proposals into the rates in ``current_df`` and return the new rate card.

    The card is published atomically as the latest snapshot in ``rate_folder``; earlier snapshots
    are unchanged. Rejected proposals are written to ``<output>/declined`` with their reasons.
    """
    proposals_df = materialize(rate_uploads.get_latest_proposals(files_df), "proposals")
    validated_df = rate_release.validate_proposals(proposals_df)
    declined_table = StoredTable(
        files_df.sparkSession, f"{output}/declined", dict(validated_df.dtypes)
    )
    declined_table.replace(validated_df.filter("reason IS NOT NULL"))
    rate_card_df = materialize(
        rate_release.build_next_rate_card(
            current_df, validated_df.filter("reason IS NULL")
        ),
        "card",
    )
    file_name = f"rates_{run_date:%Y%m%d}_{uuid.uuid4().hex[:8]}.csv"
    publish_csv(
        conform_to_schema(rate_card_df, RATE_RECORD_SCHEMA), rate_folder, file_name
    )
    return rate_card_df


def merge_history(records_df: DataFrame, path: str) -> StoredTable:
    """Merge snapshots newer than the stored watermark into the SCD Type 2 history, one at a time.

    Closed versions are immutable, so each step reads and rewrites only the open versions.
    """
    partition_expr = (
        f"coalesce(CAST(CAST(known_to AS date) AS string), '{_OPEN_PARTITION}')"
    )
    history_table = StoredTable(
        records_df.sparkSession, path, RATE_HISTORY_SCHEMA, partition_expr
    )
    watermark = history_table.marks.get("snapshot")
    for snapshot in rate_cards.list_snapshots(records_df):
        if watermark is None or snapshot.modified_at > datetime.fromisoformat(
            watermark
        ):
            log.info("applying rate card %s", snapshot.file_path)
            versions_df = rate_cards.apply_scd2_snapshot(
                history_table.read([_OPEN_PARTITION]), records_df, snapshot
            )
            history_table.replace_partitions(
                versions_df,
                [_OPEN_PARTITION],
                snapshot=snapshot.modified_at.isoformat(),
            )
    return history_table


def _exclude_ingested_files(table: StoredTable, df: DataFrame) -> DataFrame:
    ingested_files_df = table.read().select(*FILE_METADATA_SCHEMA).distinct()
    return df.join(ingested_files_df, list(FILE_METADATA_SCHEMA), "left_anti")
