"""Streaming fee checks on incoming settlements and transaction facts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import format_sql_dates
from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE
from tillproof.operators.layouts import Schema, conform_to_schema, union_by_name
from tillproof.operators.sequences import PRECEDING_FRAME
from tillproof.plans import fee_audit, fee_charges, fee_summaries
from tillproof.sources.scratch import cached
from tillproof.sources.stored_tables import ID_BUCKET_PARTITIONER, IdBuckets
from tillproof.sources.tables import Tables
from tillproof.streaming.base import StreamJob, is_batch_pending

INCORRECT_CHARGES_SCHEMA: Schema = {
    "settlement_day": "date",
    **fee_charges.FEE_TERMS_SCHEMA,
    "transaction_code": "string",
    "gross_amount": MONEY_TYPE,
    "commission_amount": MONEY_TYPE,
    "copies": "bigint",
}

DAILY_ERRORS_SCHEMA: Schema = {
    "settlement_day": "date"
} | fee_summaries.CLASS_TOTALS_SCHEMA

FAMILY_VALUES_SCHEMA: Schema = {
    "transaction_id": "bigint",
    "mcc_code_fix": "string",
    "origin_fix": "string",
    "theoretical_fee_max": RATE_TYPE,
}

INCIDENTS_SCHEMA: Schema = {
    "merchant_id": "string",
    "first_sale": "timestamp_ntz",
    "last_sale": "timestamp_ntz",
    "sale_rows": "bigint",
    "sales_volume": TOTAL_TYPE,
}


class FeeAuditStream(StreamJob):
    """Audits fees against a static rate card and maintains an error summary per settlement day.

    Each batch reads only the facts within its transaction code and family key ranges. A code counts
    once per fee group even if its rows arrive in different batches, so the incorrectly charged rows
    (a small fraction of the total) are stored and used to recompute each affected day's summary.
    """

    def __init__(self, catalog: Tables, output: str, rates: DataFrame):
        super().__init__(catalog, output)
        self.rates = rates
        self.wrong = self.table(
            "wrong_charges", INCORRECT_CHARGES_SCHEMA, "trunc(settlement_day, 'month')"
        )
        self.summary = self.table("summary", DAILY_ERRORS_SCHEMA)

    def arrivals(self, catalog: Tables) -> DataFrame:
        return catalog.stream("settlements").filter("settlement_date IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        terms_df = fee_charges.build_fact_terms_for_settlements(
            batch_df, self.tables.read("transaction_facts")
        )
        charges_df = fee_charges.build_charges(batch_df, terms_df, "inner")
        with cached(
            conform_to_schema(
                fee_audit.filter_mismatched_charges(charges_df, self.rates),
                INCORRECT_CHARGES_SCHEMA,
            )
        ) as incorrect_df:
            affected_days = [
                day
                for (day,) in incorrect_df.select("settlement_day").distinct().collect()
            ]
            if is_batch_pending(self.wrong, batch_id):
                self.wrong.append(incorrect_df, batch=batch_id)
        if affected_days:
            self._summarise(affected_days)

    def _summarise(self, days: list[date]) -> None:
        is_affected_day = F.expr(f"settlement_day IN ({format_sql_dates(days)})")
        incorrect_df = self.wrong.read(
            {str(day.replace(day=1)) for day in days}
        ).filter(is_affected_day)
        fee_groups_df = fee_charges.fee_groups(incorrect_df, ["settlement_day"])
        errors_df = fee_audit.compute_error_costs(
            fee_audit.compare_folded(fee_groups_df, self.rates)
        )
        recomputed_df = fee_summaries.compute_class_totals(
            errors_df, ["settlement_day"]
        )
        self.summary.replace(
            union_by_name(self.summary.read().filter(~is_affected_day), recomputed_df)
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class FamilyValuesStream(StreamJob):
    """Maintains the best known merchant category code, origin and fee per transaction family.

    A family's stored row is merged as an additional fact. Max aggregation is idempotent, so no
    check for replayed batches is needed.
    """

    def __init__(
        self, catalog: Tables, output: str, buckets: IdBuckets = ID_BUCKET_PARTITIONER
    ):
        super().__init__(catalog, output)
        self.families = self.table(
            "families", FAMILY_VALUES_SCHEMA, buckets.of("transaction_id")
        )

    def arrivals(self, catalog: Tables) -> DataFrame:
        return catalog.stream("transaction_facts").drop(
            "transaction_code", "card_present_flag"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_family_values(df: DataFrame) -> DataFrame:
            facts_df = df.toDF(
                "transaction_id", "mcc_code", "transaction_origin", "fee_percentage"
            )
            return fee_charges.family_values(facts_df)

        self.families.merge_by_key(
            batch_df.toDF(*FAMILY_VALUES_SCHEMA),
            "transaction_id",
            aggregate_family_values,
        )

    def result(self) -> DataFrame:
        return self.families.read()


class ZeroFeeIncidentStream(StreamJob):
    """Sessionizes each merchant's zero-variable-fee sales into incidents, split on gaps over 24 hours.

    Sales on the same calendar day always belong to one incident, so each batch is pre-aggregated to
    one interval per merchant and day. Incidents are partitioned by end month, and partitions too
    old to merge with the batch's earliest sale are pruned.
    """

    def __init__(self, catalog: Tables, output: str):
        super().__init__(catalog, output)
        self.incidents = self.table(
            "incidents", INCIDENTS_SCHEMA, "left(CAST(last_sale AS string), 7)"
        )

    def arrivals(self, catalog: Tables) -> DataFrame:
        return (
            catalog.stream("settlements")
            .filter(f"{fee_charges.IS_SALE} AND variable_fee_rate = 0")
            .filter("merchant_id IS NOT NULL AND transaction_date IS NOT NULL")
            .select("merchant_id", "transaction_date", "gross_amount")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_date = batch_df.selectExpr(
            "CAST(min(transaction_date) AS date)"
        ).first()[0]
        if earliest_date is None or not is_batch_pending(self.incidents, batch_id):
            return
        first_month = (earliest_date - timedelta(days=1)).isoformat()[:7]
        affected_months = {
            month for month in self.incidents.folders if month >= first_month
        }
        daily_intervals_df = batch_df.groupBy(
            "merchant_id", *named_exprs(day="CAST(transaction_date AS date)")
        ).agg(
            *named_exprs(
                first_sale="min(transaction_date)", last_sale="max(transaction_date)"
            ),
            *named_exprs(sale_rows="count(*)"),
            *sums_or_zero(TOTAL_TYPE, sales_volume="gross_amount"),
        )
        incidents_df = _sessionize_intervals(
            union_by_name(self.incidents.read(affected_months), daily_intervals_df)
        )
        self.incidents.replace_partitions(incidents_df, affected_months, batch=batch_id)

    def result(self) -> DataFrame:
        return self.incidents.read()


def _sessionize_intervals(intervals_df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY merchant_id ORDER BY first_sale"
    gap_expr = f"first_sale - max(last_sale) OVER ({window_spec} {PRECEDING_FRAME})"
    return (
        intervals_df.selectExpr("*", f"{gap_expr} > INTERVAL 24 HOURS AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS incident")
        .groupBy("merchant_id", "incident")
        .agg(
            *named_exprs(first_sale="min(first_sale)", last_sale="max(last_sale)"),
            *sums_or_zero("bigint", "sale_rows"),
            *sums_or_zero(TOTAL_TYPE, "sales_volume"),
        )
    )
