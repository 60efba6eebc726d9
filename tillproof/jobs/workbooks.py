"""Ingest and validate report workbooks. Unreadable files are recorded in ``<output>/quarantine``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillproof.plans import report_periods
from tillproof.sources import workbooks
from tillproof.sources.schemas import REPORT_CELLS_SCHEMA
from tillproof.sources.scratch import materialize
from tillproof.sources.stored_tables import StoredTable


def ingest_cells(files_df: DataFrame, output: str) -> StoredTable:
    """Rebuild ``<output>/cells`` from the first sheet of every workbook in ``files_df``."""
    cells_table = StoredTable(
        files_df.sparkSession, f"{output}/cells", REPORT_CELLS_SCHEMA
    )
    cells_table.replace(
        workbooks.explode_sheet_cells(_decode_workbooks(files_df, output))
    )
    return cells_table


def check_periods(
    files_df: DataFrame,
    output: str,
    week: int,
    blank_is_zero: bool = False,
    rules: Sequence[report_periods.Period] = (),
) -> StoredTable:
    """Rebuild ``<output>/verdicts`` (check results) and ``<output>/outcomes`` (one row per workbook)."""
    spark = files_df.sparkSession
    sheets_df = _decode_workbooks(files_df, output)
    results_table = StoredTable(
        spark, f"{output}/verdicts", report_periods.CHECK_RESULTS_SCHEMA
    )
    cells_df = workbooks.explode_sheet_cells(sheets_df)
    results_table.replace(report_periods.verdicts(cells_df, week, blank_is_zero, rules))
    outcomes_table = StoredTable(
        spark, f"{output}/outcomes", report_periods.FILE_OUTCOMES_SCHEMA
    )
    outcomes_table.replace(
        report_periods.compute_file_outcomes(sheets_df, results_table.read())
    )
    return results_table


def _decode_workbooks(files_df: DataFrame, output: str) -> DataFrame:
    sheets_df = materialize(workbooks.read_sheets(files_df), "sheets")
    quarantine_table = StoredTable(
        files_df.sparkSession,
        f"{output}/quarantine",
        workbooks.UNREADABLE_WORKBOOKS_SCHEMA,
    )
    quarantine_table.replace(workbooks.get_unreadable_workbooks(sheets_df))
    return sheets_df
