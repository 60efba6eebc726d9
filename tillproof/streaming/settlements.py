"""Streaming jobs that deduplicate settlements and join them with their costs and targets.

Matching records can arrive months apart, so each job stores previously processed rows in a table
bucketed by settlement id. Each micro-batch reads only the buckets that contain its ids.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    WHOLE_AMOUNT_TYPE,
    net_of_tax,
)
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import Schema, conform_to_schema, union_by_name
from tillproof.plans import targets
from tillproof.plans.cost_feeds import SALES
from tillproof.sources.schemas import SETTLEMENTS_SCHEMA
from tillproof.sources.stored_tables import (
    ID_BUCKET_PARTITIONER,
    IdBuckets,
    StoredTable,
)
from tillproof.sources.tables import Tables
from tillproof.streaming.base import StreamJob, is_batch_pending

_PAYOUT_SCHEMA: Schema = {
    "merchant_id": "string",
    "transaction_date": "timestamp_ntz",
    "net_commission": WHOLE_AMOUNT_TYPE,
}
_COST_SCHEMA: Schema = {"fecha_tx": "timestamp_ntz", "brand_cost": TOTAL_TYPE}
_PAYOUTS_AND_COSTS_SCHEMA: Schema = {"id": "bigint"} | _PAYOUT_SCHEMA | _COST_SCHEMA

MARGINS_SCHEMA: Schema = {
    "id": "bigint",
    "merchant_id": "string",
    "transaction_date": "timestamp_ntz",
    "fecha_tx": "timestamp_ntz",
    "net_commission": WHOLE_AMOUNT_TYPE,
    "brand_cost": TOTAL_TYPE,
    "margin": TOTAL_TYPE,
}

_TRANSACTIONS_AND_TARGETS_SCHEMA: Schema = {
    "id": "bigint",
    "is_target": "boolean",
    "id_comercio": "string",
    "trx_date": "date",
    "has_code": "boolean",
    "objetivo": MONEY_TYPE,
}
_FAULT_COUNT_COLUMNS = ("faults", "valued_faults", "cantidad_tx")
_TARGET_ALERTS_SCHEMA: Schema = (
    targets.VIOLATIONS_SCHEMA
    | {"trx_date": "date", "faulty_sum": TOTAL_TYPE}
    | dict.fromkeys(_FAULT_COUNT_COLUMNS, "bigint")
)


class DeduplicationStream(StreamJob):
    """Deduplicates an at-least-once feed so that each distinct row is stored exactly once."""

    def __init__(
        self, tables: Tables, output: str, buckets: IdBuckets = ID_BUCKET_PARTITIONER
    ):
        super().__init__(tables, output)
        self.landed = self.table("settlements", SETTLEMENTS_SCHEMA, buckets.of("id"))

    def arrivals(self, tables: Tables) -> DataFrame:
        return tables.stream("settlements")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.landed, batch_id):
            existing_df = _read_rows_matching_ids(self.landed, batch_df).selectExpr(
                "*", "true AS is_known"
            )
            # Unlike an anti join, groupBy removes duplicates before the shuffle through partial aggregation.
            deduplicated_df = (
                union_by_name(batch_df, existing_df)
                .groupBy(*SETTLEMENTS_SCHEMA)
                .agg(*named_exprs(known="count(is_known)"))
            )
            self.landed.append(deduplicated_df.filter("known = 0"), batch=batch_id)

    def result(self) -> DataFrame:
        return self.landed.read()


class SettlementCostJoinStream(StreamJob):
    """Joins settlements to cost records on id where their timestamps are at most 24 hours apart."""

    def __init__(
        self, tables: Tables, output: str, buckets: IdBuckets = ID_BUCKET_PARTITIONER
    ):
        super().__init__(tables, output)
        self.seen = self.table("seen", _PAYOUTS_AND_COSTS_SCHEMA, buckets.of("id"))
        self.margins = self.table("margins", MARGINS_SCHEMA)

    def arrivals(self, tables: Tables) -> DataFrame:
        payouts_df = tables.stream("settlements").filter("transaction_date IS NOT NULL")
        costs_df = tables.stream(SALES.table).filter("fecha_tx IS NOT NULL")
        combined_df = union_by_name(
            payouts_df.withColumn("net_commission", net_of_tax("commission_amount")),
            costs_df.withColumn("brand_cost", F.expr(SALES.total_cost)),
        )
        return conform_to_schema(combined_df, _PAYOUTS_AND_COSTS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the joined rows first, while the `seen` table does not yet include this batch.
        if is_batch_pending(self.margins, batch_id):
            existing_df = self.seen.read_near(batch_df)
            joined_df = union_by_name(
                _join_payouts_to_costs(batch_df, union_by_name(batch_df, existing_df)),
                _join_payouts_to_costs(existing_df, batch_df),
            )
            self.margins.append(joined_df, batch=batch_id)
        if is_batch_pending(self.seen, batch_id):
            self.seen.append(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.margins.read()


class InvalidTargetStream(StreamJob):
    """Maintains invalid-target alerts per merchant and day, removing those that are resolved.

    A batch affects only the faults of its own ids. It adds their updated totals and subtracts their
    previous totals, so a large merchant's daily aggregate is never fully recomputed.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        excluded_types: Collection[str] = targets.EXCLUDED_TYPES,
        buckets: IdBuckets = ID_BUCKET_PARTITIONER,
    ):
        super().__init__(tables, output)
        self.excluded_types = excluded_types
        self.seen = self.table(
            "seen", _TRANSACTIONS_AND_TARGETS_SCHEMA, buckets.of("id")
        )
        self.alerts = self.table(
            "alerts", _TARGET_ALERTS_SCHEMA, "trunc(trx_date, 'month')"
        )

    def arrivals(self, tables: Tables) -> DataFrame:
        settlements_df = tables.stream("settlements")
        eligible_df = targets.filter_eligible_transactions(
            settlements_df, self.excluded_types
        )
        return union_by_name(
            eligible_df.selectExpr("*", "false AS is_target"),
            tables.stream("objetivos").selectExpr("*", "true AS is_target"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the alerts first, while the `seen` table does not yet include this batch.
        if is_batch_pending(self.alerts, batch_id):
            existing_df = _read_rows_matching_ids(self.seen, batch_df)
            retractions_df = _compute_daily_faults(existing_df).withColumns(
                {
                    name: F.expr(f"-{name}")
                    for name in (*_FAULT_COUNT_COLUMNS, "faulty_sum")
                }
            )
            changes_df = union_by_name(
                _compute_daily_faults(union_by_name(batch_df, existing_df)),
                retractions_df,
            )
            self.alerts.merge(changes_df, _get_open_alerts, batch=batch_id)
        if is_batch_pending(self.seen, batch_id):
            self.seen.append(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        return conform_to_schema(self.alerts.read(), targets.VIOLATIONS_SCHEMA)


def _read_rows_matching_ids(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    return splittable_join(
        table.read_near(batch_df), batch_df.select("id").distinct(), "id", "left_semi"
    )


def _join_payouts_to_costs(
    payout_source_df: DataFrame, cost_source_df: DataFrame
) -> DataFrame:
    payouts_df = payout_source_df.filter("transaction_date IS NOT NULL").select(
        "id", *_PAYOUT_SCHEMA
    )
    costs_df = cost_source_df.filter("fecha_tx IS NOT NULL").select("id", *_COST_SCHEMA)
    within_24_hours = "abs(transaction_date - fecha_tx) <= INTERVAL 24 HOURS"
    joined_df = splittable_join(payouts_df, costs_df, "id", "inner", within_24_hours)
    return joined_df.selectExpr("*", "net_commission - brand_cost AS margin")


def _compute_daily_faults(df: DataFrame) -> DataFrame:
    return targets.aggregate_daily_violations(
        targets.with_targets(df.filter("NOT is_target"), df.filter("is_target"))
    )


def _get_open_alerts(faults: DataFrame) -> DataFrame:
    daily_totals_df = faults.groupBy("id_comercio", "trx_date").agg(
        *sums_or_zero("bigint", *_FAULT_COUNT_COLUMNS),
        *sums_or_zero(TOTAL_TYPE, "faulty_sum"),
    )
    return targets.with_violation(daily_totals_df.filter("faults > 0"))
