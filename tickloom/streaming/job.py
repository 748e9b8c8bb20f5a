"""Base class for streaming jobs, providing triggers, checkpointing and replay-safe load names."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.warehouse import Warehouse

COMPACT_AFTER_LOADS = 720


class StreamJob(ABC):
    """A streaming job that writes micro-batches to warehouse tables.

    Spark commits a micro-batch only after ``process`` returns, and replays it otherwise. A replay
    uses the same load name, so tables skip any writes that were already committed. The job's
    tables are compacted every ``compact_loads`` micro-batches (one day at the usual trigger
    interval), so the number of folders and files opened per trigger does not grow with history.
    """

    name: str
    output_mode = "append"
    compact_loads = COMPACT_AFTER_LOADS

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, rows: DataFrame, load_name: str) -> None:
        """Write one micro-batch of prepared rows under the given load name."""

    def start(
        self,
        *streams: DataFrame,
        every_seconds: int | None = None,
        progress: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering at UTC-aligned intervals of ``every_seconds``.

        Without an interval, process all available data and stop. ``progress`` overrides the
        default checkpoint location in the warehouse.
        """
        sc = self.warehouse.spark.sparkContext

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, along with the batch IDs.
            query_id = sc.getLocalProperty("sql.streaming.queryId")
            load_name = f"{query_id}-{batch_id}"
            self.process(rows, load_name)
            if (batch_id + 1) % self.compact_loads == 0:
                for table in self.warehouse.tables():
                    if table.has_load(load_name):
                        table.compact()

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", progress or self.warehouse.progress(self.name)
            )
            .foreachBatch(process_batch)
        )
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def drain(self, *streams: DataFrame, progress: str | None = None) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self.start(*streams, progress=progress).awaitTermination()
        return self
