"""Rate cards: selecting a snapshot, preparing it for lookups, and comparing it with earlier ones.

``records`` are the rows of all files in the rate-card folder, each with its ``file_path`` and
``modified_at``. Every CSV file is a full snapshot of the contracted fees.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time, parse_date, parse_end_date
from tillproof.functions.identifiers import rate_key
from tillproof.functions.measures import named_exprs
from tillproof.functions.money import parse_percent
from tillproof.operators.layouts import to_ddl, require_columns
from tillproof.operators.sequences import CUMULATIVE_FRAME
from tillproof.sources.folders import has_suffix, get_latest_file
from tillproof.sources.schemas import FILE_METADATA_SCHEMA, RATE_RECORD_SCHEMA

RATE_KEY_COLUMNS = ("merchant_identifier", "mcc_code", "card_brand", "product_category")

_PARSERS = {
    "start_date": parse_date,
    "end_date": parse_end_date,
    "fee_card_present": parse_percent,
    "fee_card_not_present": parse_percent,
}


class Snapshot(NamedTuple):
    """One rate-card file."""

    file_path: str
    modified_at: datetime

    def rows(self, records: DataFrame) -> DataFrame:
        same_time = F.col("modified_at") == local_time(self.modified_at)
        return records.filter(same_time & (F.col("file_path") == self.file_path))


def list_snapshots(records: DataFrame) -> list[Snapshot]:
    """List the CSV snapshots oldest first, keeping the smallest path per modification time."""
    files = (
        records.filter(has_suffix(".csv"))
        .groupBy("modified_at")
        .agg(F.min("file_path"))
    )
    return [
        Snapshot(path, modified_at) for modified_at, path in sorted(files.collect())
    ]


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the latest snapshot's raw records, or raise ``FileNotFoundError`` if there is none."""
    latest_file = get_latest_file(records, ".csv").first()
    if latest_file is None:
        raise FileNotFoundError("there is no CSV snapshot of the rate card")
    return Snapshot(*latest_file).rows(records)


def get_current_rates(records: DataFrame) -> DataFrame:
    """Return the latest snapshot, prepared for lookups."""
    return prepare_rates(get_current_records(records))


def prepare_rates(raw_rates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse dates and fees and add ``join_key``, with the ``keep`` columns placed first.

    Unparseable dates and fees become null, so they never match in a lookup.
    """
    require_columns(raw_rates, RATE_RECORD_SCHEMA, "the rate card")
    parsed = {name: parse(name) for name, parse in _PARSERS.items()}
    return raw_rates.selectExpr(*keep, *RATE_RECORD_SCHEMA).withColumns(
        parsed | {"join_key": rate_key(*RATE_KEY_COLUMNS)}
    )


def find_invalid_fields(raw_rates: DataFrame) -> DataFrame:
    """Count the fields that :func:`prepare_rates` leaves null, by merchant, field and raw value.

    An affected record silently matches no charges, or causes all its charges to be flagged.
    """
    fields = (
        F.struct(
            *named_exprs(field=f"'{name}'", written=name),
            _PARSERS.get(name, F.expr)(name).isNull().alias("is_unusable"),
        )
        for name in RATE_RECORD_SCHEMA
    )
    return (
        raw_rates.select("merchant_identifier", F.inline(F.array(*fields)))
        .filter("is_unusable")
        .groupBy("merchant_identifier", "field", "written")
        .agg(*named_exprs(records="count(*)"))
    )


def with_as_of_snapshot(
    settlements: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Add ``file_path`` and ``modified_at`` of the latest snapshot as of the settlement time.

    Settlements that predate the first snapshot, or have no date, are dropped.
    """
    available_snapshots = (
        "filter(newest_first, snapshot -> snapshot.modified_at <= settlement_date)"
    )
    return settlements.withColumn(
        "newest_first", _snapshot_array(snapshots[::-1])
    ).selectExpr(
        "* EXCEPT (newest_first)", f"inline(slice({available_snapshots}, 1, 1))"
    )


def build_rate_intervals(rates: DataFrame) -> DataFrame:
    """Split each key's timeline into intervals with a constant number of active ``rates``.

    The first interval has a null ``from_date`` and the last a null ``to_date``. Only boundary
    dates are processed, so open-ended and duplicate periods add no extra cost.
    """
    deltas = rates.filter("join_key IS NOT NULL").selectExpr(
        "join_key",
        """stack(3, CAST(NULL AS date), 0,
                    IF(start_date <= end_date, start_date, NULL), 1,
                    IF(start_date <= end_date, end_date + 1, NULL), -1) AS (from_date, step)""",
    )
    window_spec = "PARTITION BY join_key ORDER BY from_date NULLS FIRST"
    return (
        deltas.groupBy("join_key", "from_date")
        .agg(*named_exprs(step="sum(step)"))
        .selectExpr(
            "join_key",
            "from_date",
            f"date_sub(lead(from_date) OVER ({window_spec}), 1) AS to_date",
            f"sum(step) OVER ({window_spec} {CUMULATIVE_FRAME}) AS rates",
        )
    )


def find_gaps_and_overlaps(rates: DataFrame) -> DataFrame:
    """Find date ranges with no rate or multiple rates between each key's first and last day."""
    intervals = build_rate_intervals(rates).filter(
        "from_date IS NOT NULL AND to_date IS NOT NULL"
    )
    window_spec = "PARTITION BY join_key ORDER BY from_date"
    return (
        intervals.selectExpr(
            "*",
            "IF(rates = 0, 'gap', 'overlap') AS kind",
            f"count_if(rates < 2) OVER ({window_spec} {CUMULATIVE_FRAME}) AS run",
        )
        .filter("rates <> 1")
        .groupBy("join_key", "run", "kind")
        .agg(
            *named_exprs(
                from_date="min(from_date)",
                to_date="max(to_date)",
                max_rates="max(rates)",
            )
        )
        .select("join_key", "from_date", "to_date", "kind", "max_rates")
    )


def diff_snapshots(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the entries that each snapshot added, removed or changed, compared as raw text."""
    entry_key = (*RATE_KEY_COLUMNS, "start_date")
    older, newer = snapshots[:-1], snapshots[1:]
    # A record is the new side of its own snapshot's comparison and the old side of the next one's.
    comparison_rows = records.withColumns(
        {"older": _snapshot_array(older), "newer": _snapshot_array(newer)}
    ).selectExpr(
        *RATE_RECORD_SCHEMA,
        """stack(2, array_position(newer, struct(file_path, modified_at)), true,
                    array_position(older, struct(file_path, modified_at)), false)
           AS (comparison, is_new)""",
    )
    return (
        comparison_rows.filter("comparison > 0")
        .groupBy("comparison", *RATE_RECORD_SCHEMA)
        .agg(*named_exprs(in_new="bool_or(is_new)", in_old="bool_or(NOT is_new)"))
        .groupBy("comparison", *entry_key)
        .agg(
            *named_exprs(
                change_type="""CASE WHEN NOT bool_or(in_old) THEN 'added'
                                    WHEN NOT bool_or(in_new) THEN 'removed'
                                    WHEN bool_or(in_old <> in_new) THEN 'changed' END"""
            )
        )
        .filter("change_type IS NOT NULL")
        .withColumn(
            "snapshot", F.element_at(_snapshot_array(newer), F.expr("int(comparison)"))
        )
        .select("snapshot.*", *entry_key, "change_type")
    )


def apply_scd2_snapshot(
    open_versions: DataFrame, records: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Keep unchanged SCD2 versions, close removed ones and open new ones at the snapshot time."""
    snapshot_rows = snapshot.rows(records).selectExpr(
        *RATE_RECORD_SCHEMA, "NULL AS known_from"
    )
    snapshot_time = local_time(snapshot.modified_at)
    return (
        open_versions.drop("known_to")
        .unionByName(snapshot_rows)
        .groupBy(*RATE_RECORD_SCHEMA)
        .agg(
            F.coalesce(F.min("known_from"), snapshot_time).alias("known_from"),
            F.when(F.expr("bool_and(known_from IS NOT NULL)"), snapshot_time).alias(
                "known_to"
            ),
        )
    )


def _snapshot_array(snapshots: Sequence[Snapshot]) -> Column:
    snapshots_json = json.dumps(
        [snapshot._asdict() for snapshot in snapshots], default=datetime.isoformat
    )
    return F.from_json(
        F.lit(snapshots_json), f"array<struct<{to_ddl(FILE_METADATA_SCHEMA)}>>"
    )
