"""Resolve input table locations and read the tables in batch or streaming mode."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillproof.operators.layouts import (
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from tillproof.sources.filesystem import Folder, escape_glob
from tillproof.sources.folders import read_folder, read_visible_files
from tillproof.sources.schemas import (
    INPUT_TABLE_SCHEMAS,
    SETTLEMENT_DAY_EXPR,
    SETTLEMENT_PARTITION_SCHEMA,
    SETTLEMENTS_SCHEMA,
)
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.warehouse import Warehouse

_ISO_DATE_PATTERN = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


@dataclass(frozen=True)
class Tables:
    """Catalog of input tables, each a file or directory at ``<folder>/<name>.parquet`` by default.

    ``locations`` overrides a table's location with another Parquet path or one of:

    - ``table:<name>``, a table in Spark's catalog;
    - ``warehouse:<name>``, a table in the relational ``warehouse``;
    - ``stored:<path>``, another job's output table;
    - ``files:<path>``, a directory read as ``landing_files``, with one row per file.

    ``bytes_per_batch`` limits the input size of each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    warehouse: Warehouse | None = None
    bytes_per_batch: int = 64 * 1024**3

    def location(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}.parquet").rstrip("/")

    def database(self) -> Warehouse:
        """Return the warehouse, or raise if none is configured."""
        if self.warehouse is None:
            raise ValueError("no warehouse connection was given")
        return self.warehouse

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read an input table with its declared schema, or any table with the given ``schema``."""
        return _enforce_schema(self._open(name, schema), name, schema)

    def settlements_by_day(self) -> tuple[DataFrame, date | None]:
        """Return the settlements with ``settlement_day``, and the latest partition date, if any.

        If the table is partitioned by settlement day, filters on that column prune partitions.
        """
        source_type, _, path = self.location("settlements").partition(":")
        df = self._open("settlements")
        partition_values = []
        table = StoredTable(self.spark, path) if source_type == "stored" else None
        if table and table.partition == SETTLEMENT_DAY_EXPR:
            df = table.read_labelled("label")
            partition_values = table.folders
            df = df.withColumn("settlement_day", F.expr("try_cast(label AS date)"))
        elif "settlement_day" not in df.columns:
            df = _enforce_schema(df, "settlements")
            df = df.withColumn("settlement_day", F.expr(SETTLEMENT_DAY_EXPR))
        elif source_type not in ("table", "warehouse", "stored"):
            dir_names = Folder(self.spark, self.location("settlements")).names()
            partition_values = [
                name.removeprefix("settlement_day=") for name in dir_names
            ]
        latest_date = max(
            map(
                date.fromisoformat,
                filter(_ISO_DATE_PATTERN.fullmatch, partition_values),
            ),
            default=None,
        )
        return (
            _enforce_schema(
                df, "settlements", SETTLEMENTS_SCHEMA | SETTLEMENT_PARTITION_SCHEMA
            ),
            latest_date,
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and new rows with its declared schema."""
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )
        match self.location(name).split(":", 1):
            case ["table", table]:
                df = reader.table(table)
            case ["warehouse" | "stored", _]:
                raise ValueError(
                    f"{name} cannot be streamed from a table whose rows get replaced"
                )
            case ["files", path]:
                df = read_visible_files(reader, path)
            case _:
                df = self._stream_parquet(reader, name)
        return _enforce_schema(df, name)

    def _open(self, name: str, schema: Schema | None = None) -> DataFrame:
        match self.location(name).split(":", 1):
            case ["table", table]:
                return self.spark.table(table)
            case ["warehouse", table]:
                return self.database().read(table, schema or INPUT_TABLE_SCHEMAS[name])
            case ["stored", path]:
                return StoredTable(self.spark, path).read()
            case ["files", path]:
                return read_folder(self.spark, path)
            case _:
                return self.spark.read.parquet(self.location(name))

    def _stream_parquet(self, reader: DataStreamReader, name: str) -> DataFrame:
        path = self.location(name)
        source = Folder(self.spark, path)
        if not source.holds_data():
            return reader.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(path)
        reader = reader.schema(self.spark.read.parquet(path).schema)
        if source.is_file():
            # The streaming file source accepts a directory or a glob, but not a plain file path.
            parent, separator, file_name = escape_glob(path).rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        return reader.parquet(path)


def _enforce_schema(
    df: DataFrame, name: str, schema: Schema | None = None
) -> DataFrame:
    """Validate that the required columns exist, then reorder and cast them to match the schema.

    Passing the schema directly to the reader would fill missing columns with nulls, allowing an
    audit to pass without checking any data.
    """
    schema = schema or INPUT_TABLE_SCHEMAS[name]
    require_columns(df, schema, name)
    return conform_to_schema(df, schema)
