"""Streaming validation of reporting periods in incoming workbooks."""

from pyspark.sql import DataFrame

from tillproof.plans import report_periods
from tillproof.sources import workbooks
from tillproof.sources.scratch import cached
from tillproof.sources.tables import Tables
from tillproof.streaming.base import StreamJob, is_batch_pending


class WorkbookValidationStream(StreamJob):
    """Appends the check results and overall outcome for each new workbook.

    Files are validated independently, so the job is stateless.
    """

    def __init__(self, catalog: Tables, output: str, week: int):
        super().__init__(catalog, output)
        self.week = week
        self.verdicts = self.table("verdicts", report_periods.CHECK_RESULTS_SCHEMA)
        self.outcomes = self.table("outcomes", report_periods.FILE_OUTCOMES_SCHEMA)

    def arrivals(self, catalog: Tables) -> DataFrame:
        return catalog.stream("landing_files")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(workbooks.read_sheets(batch_df)) as sheets_df:
            check_results_df = report_periods.verdicts(
                workbooks.explode_sheet_cells(sheets_df), self.week
            )
            if is_batch_pending(self.verdicts, batch_id):
                self.verdicts.append(check_results_df, batch=batch_id)
            if is_batch_pending(self.outcomes, batch_id):
                self.outcomes.append(
                    report_periods.compute_file_outcomes(sheets_df, check_results_df),
                    batch=batch_id,
                )

    def result(self) -> DataFrame:
        return self.outcomes.read()
