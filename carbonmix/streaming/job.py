"""Shared trigger and checkpoint handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER_INTERVAL = "30 minutes"


class StreamJob(ABC):
    """Base class for jobs that process micro-batches and resume from `checkpoint`."""

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint
        self._failure: Exception | None = None

    def start(
        self, stream: DataFrame, every: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a query that processes new data at the given trigger interval until it is stopped."""
        return self._writer(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Start a query that processes all currently available data and then terminates."""
        return self._writer(stream).trigger(availableNow=True).start()

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until the query terminates. If a batch failed, raise the original error rather than Spark's wrapper."""
        try:
            query.awaitTermination()
        except StreamingQueryException as query_error:
            raise self._failure or query_error from None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. If this is stateful, `process` must evaluate each batch exactly once."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the last batch is replayed after a crash."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._failure = None
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", self.checkpoint)
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.process(batch, batch_id)
        except Exception as error:
            self._failure = error
            raise


class _CallbackJob(StreamJob):
    def __init__(self, checkpoint: str, callback: Callable[[DataFrame], object]):
        super().__init__(checkpoint)
        self._callback = callback

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._callback(batch)


def process_available_batches(
    stream: DataFrame, callback: Callable[[DataFrame], object], checkpoint: str
) -> None:
    """Call `callback` on each micro-batch available since `checkpoint`, blocking until all are processed."""
    job = _CallbackJob(checkpoint, callback)
    job.wait_for(job.catch_up(stream))
