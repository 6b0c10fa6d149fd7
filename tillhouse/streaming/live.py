"""Base classes and helpers for the streaming jobs.

Messages can arrive days late and must still be counted exactly once, so no job uses a watermark.
This requires one state entry per message id or key, held in the session's RocksDB state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.batch_tables import AppendTable, MergeTable
from tillhouse.sources.day_table import DayPartitionedTable
from tillhouse.sources.scratch import materialize, scratch_scope

STATUS_CREATED = "created"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, no matter how late a duplicate arrives."""
    return messages.dropDuplicates(["message_id"])


class LiveJob(ABC):
    """A streaming query with its output and checkpoint under ``path``.

    Restarting with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, configured with its sink."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available messages and return the result."""
        self.start().awaitTermination()
        return self.result()


class LiveTable(LiveJob):
    """A job that merges each micro-batch of ``updates`` into ``table``, exactly once.

    While running, it expires old files that it wrote and that have since been compacted.
    """

    table: MergeTable | DayPartitionedTable
    side_tables: Sequence[AppendTable | MergeTable] = ()
    updates: DataFrame
    output_mode = "update"

    @abstractmethod
    def _store(self, updates: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The merge into ``table`` must come last."""

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.updates.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )

    def _on_batch(self, updates: DataFrame, epoch_id: int) -> None:
        # Batch 0 is reserved for the table's initial load, before the stream starts.
        batch_id = epoch_id + 1
        if batch_id > self.table.last_batch():
            with scratch_scope(self.spark):
                self._store(updates, batch_id)
            for table in (self.table, *self.side_tables):
                table.expire()
        else:
            # A replayed batch is already stored, but must still run for Spark to commit its state.
            updates.write.format("noop").mode("append").save()

    def _settled(self, updates: DataFrame) -> DataFrame:
        """Materialize a micro-batch and return it in the job's own Spark session.

        Spark disables adaptive query execution in stateful streams, and joins need it to handle skew.
        """
        return materialize(updates, self.spark)
