"""Weekly report queries: validate rolling-period columns and recompute metrics from source data."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.jobs import workbooks
from tillproof.plans import report_periods
from tillproof.queries.settings import REPORT_WEEK, REPORT_YEAR
from tillproof.sources.scratch import create_scratch_dir
from tillproof.sources.tables import Tables


def workbook_cell_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's workbooks into a long-format table of cells, preserving sheet order."""
    files = Tables(spark, data_dir).read("landing_files")
    return workbooks.ingest_cells(files, create_scratch_dir(spark, "cells")).read()


def report_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rolling-period columns of every workbook in the inbox."""
    files = Tables(spark, data_dir).read("landing_files")
    return workbooks.check_periods(
        files, create_scratch_dir(spark, "verdicts"), REPORT_WEEK
    ).read()


def report_period_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the week count and end week of each archived report column."""
    return report_periods.verdicts(
        Tables(spark, data_dir).read("weekly_report"), REPORT_WEEK
    )


def report_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived report's validation status, flagging unmatched or ambiguous columns."""
    return report_periods.compute_file_status(
        Tables(spark, data_dir).read("weekly_report"), REPORT_WEEK
    )


def report_week_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected weeks in each archived report column."""
    cells = Tables(spark, data_dir).read("weekly_report")
    return report_periods.find_week_mismatches(cells, REPORT_YEAR, REPORT_WEEK)


def rolling_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's eleven rolling sales metrics per merchant directly from settlements."""
    settlements = Tables(spark, data_dir).read("settlements")
    return report_periods.compute_rolling_sales(settlements, REPORT_YEAR, REPORT_WEEK)
