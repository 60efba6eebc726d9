"""Streaming consolidation, reconciliation and burst detection for the cost feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import sums_or_zero
from tillproof.functions.money import TOTAL_TYPE
from tillproof.jobs.costs import RunningCostTable
from tillproof.operators.key_ranges import filter_by_key_ranges
from tillproof.operators.layouts import Schema
from tillproof.plans import cost_consolidation, reconciliation
from tillproof.plans.cost_feeds import REJECTIONS, stream_feeds
from tillproof.sources.tables import Tables
from tillproof.streaming.base import StreamJob, is_batch_pending

REJECTION_WINDOWS_SCHEMA: Schema = {
    "tx_codigo_mandante": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "rejections": "bigint",
    "total_cost": TOTAL_TYPE,
    "burst": "boolean",
}


class CostConsolidationStream(StreamJob):
    """Updates the consolidated cost table from the three feeds, joined to static settlements.

    Each batch reads only the settlements within its id ranges.
    """

    def __init__(
        self,
        catalog: Tables,
        output: str,
        since: date,
        foreign_issuers: Sequence[str] = cost_consolidation.FOREIGN_ISSUERS,
    ):
        super().__init__(catalog, output)
        self.since = since
        self.foreign_issuers = foreign_issuers
        self.costs = RunningCostTable(catalog.spark, f"{output}/costs")

    def arrivals(self, catalog: Tables) -> DataFrame:
        return cost_consolidation.cost_entries(stream_feeds(catalog), self.since)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.costs, batch_id):
            settlements_df = filter_by_key_ranges(
                self.tables.read("settlements"), batch_df, "id"
            )
            terms_df = cost_consolidation.settlement_terms(
                settlements_df, self.foreign_issuers
            )
            self.costs.add(
                cost_consolidation.exact_totals(batch_df, terms_df), batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.costs.costs()


class ReconciliationStream(StreamJob):
    """Maintains the monthly reconciliation of the consolidated table against its sources.

    The state is only one row per month and source, so every batch overwrites the full result.
    """

    output_mode = "complete"
    state_partitions = 2

    def __init__(self, catalog: Tables, output: str, since: date):
        super().__init__(catalog, output)
        self.since = since
        schema = reconciliation.MONTHLY_COMPARISON_SCHEMA | {"mismatch": "boolean"}
        self.status = self.table("status", schema)

    def arrivals(self, catalog: Tables) -> DataFrame:
        consolidated_df = catalog.stream("consolidated")
        source_feeds = stream_feeds(catalog, reconciliation.RECONCILED_FEEDS)
        comparison_df = reconciliation.compare_monthly_totals(
            consolidated_df, source_feeds, self.since
        )
        return comparison_df.withColumn("mismatch", F.expr(reconciliation.IS_MISMATCH))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.status.replace(batch_df)

    def result(self) -> DataFrame:
        return self.status.read()


class RejectionBurstStream(StreamJob):
    """Counts rejections per brand in one-hour windows sliding every 15 minutes, and flags bursts.

    Bursts are detected relative to the preceding hour. Each stored window holds counts for both
    hours, so a late row also updates the flag for the following hour. The counts are additive, so
    a batch rewrites only the affected month partitions and needs no Spark state store.
    """

    def __init__(
        self,
        catalog: Tables,
        output: str,
        min_rejections: int = 10,
        growth_factor: int = 5,
    ):
        super().__init__(catalog, output)
        self.is_burst = f"rejections >= {min_rejections:d} AND rejections >= {growth_factor:d} * earlier"
        month_expr = "trunc(CAST(window_start AS date), 'month')"
        self.windows = self.table(
            "windows", REJECTION_WINDOWS_SCHEMA | {"earlier": "bigint"}, month_expr
        )

    def arrivals(self, catalog: Tables) -> DataFrame:
        return catalog.stream(REJECTIONS.table).selectExpr(
            REJECTIONS.brand,
            f"{REJECTIONS.time} AS moment",
            f"{REJECTIONS.total_cost} AS cost",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.windows, batch_id):
            in_current_hour = "moment >= window.start + INTERVAL 1 HOUR"
            increments_df = batch_df.select(
                "*", F.window("moment", "2 hours", "15 minutes")
            ).selectExpr(
                REJECTIONS.brand,
                "window.start + INTERVAL 1 HOUR AS window_start",
                "window.end AS window_end",
                f"int({in_current_hour}) AS rejections",
                f"int(NOT {in_current_hour}) AS earlier",
                f"IF({in_current_hour}, cost, 0) AS total_cost",
            )
            self.windows.merge(
                self._add_up(increments_df), self._add_up, batch=batch_id
            )

    def _add_up(self, increments_df: DataFrame) -> DataFrame:
        return (
            increments_df.groupBy(REJECTIONS.brand, "window_start", "window_end")
            .agg(
                *sums_or_zero("bigint", "rejections", "earlier"),
                *sums_or_zero(TOTAL_TYPE, "total_cost"),
            )
            .selectExpr("*", f"{self.is_burst} AS burst")
        )

    def result(self) -> DataFrame:
        return self.windows.read().filter("rejections > 0").drop("earlier")
