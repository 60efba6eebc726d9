"""Parallel JDBC reads from a relational database, and atomic loads back into it."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators.layouts import Schema, conform_to_schema, require_columns
from tillproof.sources.scratch import materialize

MAX_STAGING_ATTEMPTS = 3

_PARTITION_COLUMN_TYPES = ("bigint", "date", "timestamp_ntz")


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database that executors access over at most ``connections`` parallel connections.

    ``properties`` are passed to Spark's JDBC source, including user and password. Table names are
    used verbatim; column names are quoted with ``quote``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    def read(self, table: str, schema: Schema) -> DataFrame:
        """Read every row of a table exactly once and conform the result to ``schema``.

        The read is range-partitioned across connections on the schema's first bigint, date or
        timestamp_ntz column, if there is one.
        """
        partition_columns = [
            name
            for name, data_type in schema.items()
            if data_type in _PARTITION_COLUMN_TYPES
        ]
        df = self._scan(
            table,
            self._ranges(table, partition_columns[0]) if partition_columns else None,
        )
        require_columns(df, schema, table)
        return conform_to_schema(df, schema)

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Atomically replace the contents of an existing table with ``rows``.

        Executors write to a staging table, which is copied to the target in a single transaction.
        A task retried after committing inserts duplicates, so the staging row count is validated
        first and the staging table is rebuilt on a mismatch.
        """
        rows = materialize(rows, "warehouse-load")
        expected_count = rows.count()
        columns = ", ".join(map(self._quoted, rows.columns))
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            self.append(staging_table, rows.limit(0))
            try:
                self.append(staging_table, rows)
                if (
                    self._scan(
                        f"(SELECT COUNT(*) AS n FROM {staging_table}) t"
                    ).first()[0]
                    == expected_count
                ):
                    self.transact(
                        f"DELETE FROM {table}",
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                    )
                    return
            finally:
                self.transact(f"DROP TABLE {staging_table}")
        raise RuntimeError(f"could not stage exactly {expected_count} rows for {table}")

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert rows in parallel, creating the table if needed. The write is not atomic."""
        writer = rows.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def transact(self, *statements: str) -> None:
        """Run statements in one transaction, rolling back if any of them fails."""
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        jdbc_properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=jdbc_properties
        )

    def _ranges(self, table: str, column: str) -> list[str] | None:
        """Build partition predicates so that every value, including null, matches exactly one."""
        column = self._quoted(column)
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) t"
        )
        lower, upper = self._scan(bounds_query).first()
        if lower == upper or self.connections < 2:
            return None
        split_points = {
            lower + (upper - lower) * i // self.connections
            for i in range(1, self.connections)
        }
        boundaries = [
            f"'{point}'" if isinstance(point, date) else point
            for point in sorted(split_points)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]

    def _quoted(self, column: str) -> str:
        return f"{self.quote}{column}{self.quote}"
