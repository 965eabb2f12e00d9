"""Streaming ingestion of polls into the store."""

from pyspark.sql import DataFrame

from carbonmix.jobs.ingest import LoadOptions, load_lines, load_polls
from carbonmix.sources.store import Store
from carbonmix.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Ingests a stream of polls or raw landing-file lines. The first poll to arrive for an hour wins, even if late."""

    def __init__(
        self, store: Store, checkpoint: str, options: LoadOptions = LoadOptions()
    ):
        super().__init__(checkpoint)
        self._store = store
        self._options = options

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load = load_lines if "unreadable_line" in batch.columns else load_polls
        # Raising leaves the batch uncommitted, so a restart replays it and writes any missing log rows.
        load(batch, self._store, self._options).require_log()
