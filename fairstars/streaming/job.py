"""Base class for streaming jobs, providing exactly-once micro-batch writes and replay of historical data."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from fairstars.operators.ordering import split_by_range
from fairstars.sources.stored import BatchTable


class StreamingJob(ABC):
    """A streaming job that stores its tables under ``folder``.

    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the job processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's streaming queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results committed so far."""

    def run(self, stream: DataFrame) -> None:
        """Start the job and await termination. If any query fails, the others are stopped too."""
        queries = self.start(stream)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, history: DataFrame, arrival_col: str, num_batches: int = 2
    ) -> DataFrame:
        """Replay a historical table through the job in ``arrival_col`` timestamp order, and return the result.

        The table is written to the job's inbox in ``num_batches`` batches. The job stops after each and resumes from
        its checkpoint for the next, so a long history never has to fit in one micro-batch.
        """
        if "availableNow" not in self._trigger:
            raise ValueError(
                "a job with a trigger interval never ends, so it cannot replay a table"
            )
        inbox = BatchTable(self.spark, f"{self.folder}/inbox", history.schema.toDDL())
        for batch_id, batch_df in enumerate(
            split_by_range(history, unix_seconds(arrival_col), num_batches)
        ):
            inbox.commit(batch_id, batch_df)
            self.run(
                self.spark.readStream.schema(inbox.schema).parquet(
                    f"{inbox.path}/batch=*"
                )
            )
        return self.read()

    def _write(
        self,
        checkpoint_name: str,
        stream: DataFrame,
        write_batch: Callable[[int, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_id, batch_df)`` for each micro-batch.

        Batch IDs start at 1, reserving batch 0 for initial state. After a failure Spark retries a micro-batch with the
        same ID and rows, which is safe because table commits are idempotent.
        """
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, epoch_id: write_batch(epoch_id + 1, batch_df)
            )
            .option(
                "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
            )
            .trigger(**self._trigger)
            .start()
        )
