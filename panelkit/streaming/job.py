"""Base classes for streaming jobs, covering table and checkpoint layout and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelkit.operators.cleanse import rejected, with_reject_reason
from panelkit.sinks.quarantine import QUARANTINE_SCHEMA
from panelkit.sources.aliases import Aliases
from panelkit.storage.tables import AppendTable, CommittedTable, KeyedTable


class StreamJob(ABC):
    """A job that maintains `table` from a stream.

    Tables and checkpoints are stored under ``folder`` and must be kept together, because the tables
    record the last committed batch ID and those IDs come from the checkpoint. A new job on the same
    directory resumes where the previous one stopped.
    """

    SCHEMA: str
    KEY: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        path = f"{folder}/table"
        self.table: CommittedTable = (
            KeyedTable(spark, path, self.SCHEMA, self.KEY)
            if self.KEY
            else AppendTable(spark, path, self.SCHEMA)
        )

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the queries process the currently available data and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(stream_df).items()
        ]

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise."""
        queries = self.start(stream_df, interval)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in queries:
                query.stop()


class ReportStreamJob(StreamJob):
    """A job that validates raw report rows and writes invalid ones to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, aliases: Aliases):
        super().__init__(spark, folder)
        self.aliases = aliases
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def set_aside(self, reports_df: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's invalid rows, rebalancing them to avoid small files."""
        self.quarantine.append(rejected(reports_df).hint("rebalance"), step=batch_id)

    @contextmanager
    def screening(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Quarantine invalid rows and yield the batch with reject reasons, cached for reuse."""
        flagged_df = with_reject_reason(batch_df).persist()
        try:
            self.set_aside(flagged_df, batch_id)
            yield flagged_df
        finally:
            flagged_df.unpersist()


def build_update_writer(
    write_fn: Callable[..., bool], aggregate_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that passes updated groups to a table's ``append`` or ``upsert`` exactly once.

    The aggregate is held in Spark's state store, which reverts to the last completed batch on
    restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_fn(batch_df, step=batch_id):
            # The table already has this batch, but Spark commits state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch)
