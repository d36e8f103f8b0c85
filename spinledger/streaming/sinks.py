"""Exactly-once delivery of micro-batches to a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spinledger.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the sink table that it updates.

    ``apply`` writes one micro-batch. If it passes the batch id on to the table, a batch that Spark
    replays after a restart is not written again. The checkpoint is stored in the table's folder
    because batch ids are only meaningful relative to that checkpoint.
    """

    stream: DataFrame
    table: Table
    apply: BatchWriter

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query with any trigger, such as ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.last_batch_id()
        if batch_id > last_batch_id:
            self.apply(batch_df, batch_id)
        elif batch_id == last_batch_id:
            # A replayed batch must still be computed for the state stores to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {self.table.path} is older than the table."
            )
