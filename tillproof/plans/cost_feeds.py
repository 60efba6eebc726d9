"""Definitions and readers for the three card brand cost feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time
from tillproof.functions.money import MONEY_TYPE
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS
from tillproof.sources.tables import Tables

# Default earliest transaction date for costs and reconciliations.
START_DATE = date(2025, 1, 1)


@dataclass(frozen=True, kw_only=True)
class Source:
    """A transaction table, identified by ``source`` in the consolidated table.

    ``time``, ``amount`` and ``code`` are column names. Amounts are booked in whole multiples of
    ``amount_unit``, and a row counts as a transaction if its code is not null.
    """

    source: str
    table: str
    time: str
    amount: str
    code: str = "tx_codigo"
    amount_unit: int = 1

    def read(self, catalog: Tables) -> DataFrame:
        schema = {
            self.time: "timestamp_ntz",
            self.amount: MONEY_TYPE,
            self.code: "string",
        }
        return catalog.read(
            self.table, INPUT_TABLE_SCHEMAS.get(self.table, {}) | schema
        )

    def since(self, df: DataFrame, start_date: date) -> DataFrame:
        return df.filter(F.col(self.time) >= local_time(start_date))


@dataclass(frozen=True, kw_only=True)
class CostFeed(Source):
    """A source that also reports costs, with their mapping to the consolidated table.

    ``costs`` holds the SQL expressions for ``costo_1``, ``costo_2`` and so on, which are published
    in multiples of ``cost_unit``.
    """

    kind: str
    brand: str
    costs: tuple[str, ...]
    cost_unit: int = 1
    cost_places: int = 2

    @property
    def cost_columns(self) -> dict[str, str]:
        return {f"costo_{i}": cost_sql for i, cost_sql in enumerate(self.costs, 1)}

    @property
    def total_cost(self) -> str:
        """SQL expression that sums a row's cost components, treating nulls as 0."""
        component_cols = (
            name for name in INPUT_TABLE_SCHEMAS[self.table] if name.startswith("col_")
        )
        return " + ".join(f"coalesce({name}, 0)" for name in component_cols)

    @property
    def cost_quantum(self) -> Decimal:
        """The smallest increment of a published cost, in units of ``cost_unit``."""
        return Decimal(10) ** -self.cost_places


SALES = CostFeed(
    source="ADQ",
    kind="VENTA",
    table="costos_marcas",
    time="fecha_tx",
    brand="marca",
    amount="monto_total",
    costs=tuple(f"col_{number}" for number in range(1, 11)),
)

REJECTIONS = CostFeed(
    source="RECHAZOS",
    kind="RECHAZOS",
    table="costos_rechazadas",
    time="tx_fecha_hora",
    brand="tx_codigo_mandante",
    amount="tx_monto",
    costs=("col_1 + col_2", "col_3", "col_4", "col_5", "col_6", "col_7"),
    amount_unit=1000,
    cost_places=0,
)

CHECKINS = CostFeed(
    source="CHECKIN",
    kind="CHECKIN",
    table="tabla_checkin",
    time="fecha_venta",
    brand="tx_codigo_mandante",
    amount="tx_monto",
    costs=tuple(f"col_{number}" for number in range(1, 7)),
    amount_unit=1000,
    cost_unit=1000,
)

COST_FEEDS = (SALES, REJECTIONS, CHECKINS)

FeedDataFrames = Mapping[Source, DataFrame]


def read_feeds(catalog: Tables, feeds: Sequence[Source] = COST_FEEDS) -> FeedDataFrames:
    """Return a batch DataFrame for each feed."""
    return {feed: feed.read(catalog) for feed in feeds}


def stream_feeds(
    catalog: Tables, feeds: Sequence[CostFeed] = COST_FEEDS
) -> FeedDataFrames:
    """Return a streaming DataFrame for each feed."""
    return {feed: catalog.stream(feed.table) for feed in feeds}
