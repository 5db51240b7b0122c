"""Helpers for starting streaming queries and writing their output to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stepledger.storage.scratch import scratch_scope
from stepledger.streaming.tables import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query, with readers for its current output and rejected records."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    read_rejected: Callable[[], DataFrame] | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamSink:
    """A job's checkpoint and table location, and its trigger interval.

    Without ``every_seconds``, the job processes all available data and then stops.
    """

    folder: str
    every_seconds: int | None = None

    def table(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def append(self, df: DataFrame, name: str) -> StreamJob:
        """Append a stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.table(name))
        query = self._start(df, writer)
        reader = df.sparkSession.read.schema(df.schema)
        return StreamJob(query, lambda: reader.parquet(self.table(name)))

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> StreamJob:
        """Upsert a stream into a table by ``keys``, writing only changed rows."""
        table = UpsertTable(df.sparkSession, self.table(name), df.schema, keys)
        return StreamJob(self.for_each_batch(df, table.upsert, "update"), table.read)

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        return self._start(
            df, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = {"availableNow": True}
        if self.every_seconds:
            trigger = {"processingTime": f"{self.every_seconds} seconds"}
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        return writer.start()
