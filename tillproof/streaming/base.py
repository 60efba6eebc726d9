"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch processing."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillproof.operators.layouts import Schema
from tillproof.sources.scratch import short_lived_folders
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``output``.

    To resume a stopped job, create a new one with the same ``output``. Jobs with little state
    should set ``state_partitions``, because each state partition writes a file in every batch.
    """

    output_mode = "append"
    state_partitions: int | None = None

    def __init__(self, catalog: Tables, output: str):
        self.tables, self.output = catalog, output

    @abstractmethod
    def arrivals(self, catalog: Tables) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart can replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query processes all available files and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.arrivals(self._sources())
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(short_lived_folders()(self.apply))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: Schema, partition_expr: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.tables.spark, f"{self.output}/{name}", schema, partition_expr
        )

    def _sources(self) -> Tables:
        """Return the source catalog, using a cloned session if ``state_partitions`` is set.

        A stream inherits its configuration from the session that reads it.
        """
        if self.state_partitions is None:
            return self.tables
        shared_session = self.tables.spark
        cloned_session = SparkSession(
            shared_session.sparkContext, shared_session._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return replace(self.tables, spark=cloned_session)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be applied, based on the table's ``batch`` marker."""
    last_batch_id = table.marks.get("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"a table holds batch {last_batch_id}, but the checkpoint is at {batch_id}"
        )
    return last_batch_id < batch_id
