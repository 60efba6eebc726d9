"""Queries for the contracted rate card, its history and uploaded proposals."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs import rate_cards as rate_jobs
from tillproof.plans import rate_cards, rate_uploads
from tillproof.queries.settings import FEE_RUN_DATE
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def rate_card_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate card snapshot with keys, dates and fees normalized for lookups."""
    return rate_cards.get_current_rates(Tables(spark, data_dir).read("rate_card"))


def rate_card_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank or unparseable fields in the current rate card by merchant and raw value."""
    records = Tables(spark, data_dir).read("rate_card")
    return rate_cards.find_invalid_fields(rate_cards.get_current_records(records))


def rate_card_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each key's effective dates in the current rate card."""
    return rate_cards.find_gaps_and_overlaps(rate_card_current(spark, data_dir))


def rate_card_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, removed or changed in each snapshot."""
    records = Tables(spark, data_dir).read("rate_card")
    return rate_cards.diff_snapshots(records, rate_cards.list_snapshots(records))


def rate_card_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into a history table that tracks when each rate was on file."""
    records = Tables(spark, data_dir).read("rate_card")
    return rate_jobs.merge_history(
        records, create_scratch_dir(spark, "rate-history")
    ).read()


def latest_rate_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest CSV in each merchant's proposal folder."""
    files = Tables(spark, data_dir).read("landing_files")
    return rate_jobs.select_latest_uploads(files, create_scratch_dir(spark, "uploads"))


def rate_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded CSV is valid UTF-8 and has the required columns."""
    uploads = rate_uploads.decode_uploads(Tables(spark, data_dir).read("landing_files"))
    return uploads.select("file_path", "status", "missing_columns")


def rate_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid uploads into one table, and quarantine the rest."""
    files = Tables(spark, data_dir).read("landing_files")
    return (
        rate_jobs.ingest_uploads(files, create_scratch_dir(spark, "uploads"))
        .read()
        .drop("modified_at")
    )


def rate_card_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next rate card: the latest proposals plus current rates, trimmed of overlaps."""
    files = Tables(spark, data_dir).read("landing_files")
    output_dir = create_scratch_dir(spark, "release")
    current_rates = rate_card_current(spark, data_dir)
    return rate_jobs.release_card(
        current_rates, files, f"{output_dir}/rates", output_dir, FEE_RUN_DATE
    )
