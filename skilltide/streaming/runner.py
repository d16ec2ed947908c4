"""Checkpoint and trigger configuration shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming job.

    ``checkpoint`` is a per-job directory on shared storage; a job restarted from it reads only new
    input. With an ``interval``, such as ``"1 minute"``, the job runs indefinitely. Without one it
    processes all available input and stops.

    There is no watermark: input is processed and deduplicated no matter how late it arrives.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch. Batches may be replayed."""
        writer = df.writeStream.foreachBatch(lambda batch, _: write_batch(batch))
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
