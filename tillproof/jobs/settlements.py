"""Load the settlement feed and maintain its weekly summaries."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time
from tillproof.operators.layouts import union_by_name
from tillproof.plans import estimates, settlement_controls
from tillproof.plans.settlement_controls import ACCEPTED
from tillproof.sources.schemas import SETTLEMENT_DAY_EXPR, SETTLEMENTS_SCHEMA
from tillproof.sources.stored_tables import (
    ID_BUCKET_PARTITIONER,
    IdBuckets,
    StoredTable,
)
from tillproof.sources.tables import Tables


def load_validated(catalog: Tables, output: str) -> DataFrame:
    """Validate the feed and overwrite ``<output>/accepted`` and ``<output>/quarantine``.

    Accepted rows are partitioned by settlement day. Returns control totals for both written tables.
    """
    validated_df = settlement_controls.with_outcome(catalog.read("settlements"))
    is_accepted = F.col("outcome") == ACCEPTED
    quarantine_table = StoredTable(
        catalog.spark, f"{output}/quarantine", dict(validated_df.dtypes)
    )
    quarantine_table.replace(validated_df.filter(~is_accepted))
    accepted_table = StoredTable(
        catalog.spark, f"{output}/accepted", SETTLEMENTS_SCHEMA, SETTLEMENT_DAY_EXPR
    )
    accepted_table.replace(validated_df.filter(is_accepted))
    return settlement_controls.compute_outcome_totals(
        union_by_name(
            accepted_table.read().withColumn("outcome", F.lit(ACCEPTED)),
            quarantine_table.read(),
        )
    )


def upsert_batches(table: StoredTable, batches: Iterable[DataFrame]) -> None:
    """Upsert each batch into the current-version table. Idempotent and independent of batch order."""
    for batch_df in batches:
        table.merge_by_key(batch_df, "id", settlement_controls.current_versions)


def get_current_table(
    spark: SparkSession, path: str, buckets: IdBuckets = ID_BUCKET_PARTITIONER
) -> StoredTable:
    """Return the table that holds the current version of each settlement."""
    return StoredTable(spark, path, SETTLEMENTS_SCHEMA, buckets.of("id"))


def split_by_settlement_date(
    settlements_df: DataFrame, split_dates: Sequence[date]
) -> Iterator[DataFrame]:
    """Split all rows into batches at ``split_dates``. Rows with a null date go in the first batch."""
    settlement_date = F.col("settlement_date")
    bounds = [local_time(split_date) for split_date in sorted(split_dates)]
    if not bounds:
        yield settlements_df
        return
    yield settlements_df.filter(
        settlement_date.isNull() | (settlement_date < bounds[0])
    )
    for start, end in pairwise(bounds):
        yield settlements_df.filter(
            (settlement_date >= start) & (settlement_date < end)
        )
    yield settlements_df.filter(settlement_date >= bounds[-1])


def summarise_weeks(settlements_df: DataFrame, path: str) -> StoredTable:
    """Upsert a sketch per card brand and week in ``settlements_df``, leaving other weeks unchanged.

    The input must contain complete weeks, because each new sketch overwrites the existing one.
    """
    table = StoredTable(
        settlements_df.sparkSession, path, estimates.WEEKLY_SKETCHES_SCHEMA
    )
    table.upsert(
        estimates.build_weekly_sketches(settlements_df), ["card_brand", "week_start"]
    )
    return table
