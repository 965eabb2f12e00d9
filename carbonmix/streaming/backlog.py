"""Loads a backlog of landed polls in bounded batches, with the same deduplication result as a single load."""

import logging
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from carbonmix.jobs.ingest import LoadOptions, LoadReport, load_judged
from carbonmix.sources import landing
from carbonmix.sources.files import FileSystemDir
from carbonmix.sources.replay import split_into_batches
from carbonmix.sources.store import Store
from carbonmix.streaming.job import process_available_batches

log = logging.getLogger(__name__)

MAX_POLLS_PER_LOAD = 200_000_000


def load_backlog(
    lines: DataFrame,
    store: Store,
    checkpoint_dir: str,
    options: LoadOptions = LoadOptions(),
    max_polls: int = MAX_POLLS_PER_LOAD,
) -> list[LoadReport]:
    """Load the landing zone lines that have arrived since the last call with this `checkpoint_dir`.

    Spark picks up files by modification time, which is unrelated to fetch time, so loading each micro-batch directly
    could keep a later poll for an hour instead of the first. Micro-batches are therefore only decoded (the expensive
    step) into a staging directory of narrow rows, which is then loaded in fetch order, about `max_polls` at a time.
    Both stages commit incrementally, so the next call resumes after a crash. Returns one report per load.
    """
    spark = lines.sparkSession
    staging_dir = FileSystemDir(lines.sparkSession, f"{checkpoint_dir}/decoded_polls")
    reports = []

    def decode_batch(batch_df: DataFrame) -> None:
        observation = Observation()
        observed_df = batch_df.observe(
            observation, count_if(landing.is_corrupt_record()).alias("n_lines")
        )
        options.judge(observed_df.filter(~landing.is_corrupt_record())).write.mode(
            "append"
        ).parquet(staging_dir.path)
        if n_corrupt := observation.get["n_lines"]:
            log.warning("Passed over %d unreadable lines", n_corrupt)

    def load_batch(staged_df: DataFrame) -> None:
        n_loads = math.ceil(staged_df.count() / max_polls)
        for polls in (
            split_into_batches(staged_df, "fetched_at", n_loads) if n_loads else ()
        ):
            reports.append(load_judged(polls, store, options))
            reports[-1].require_log()

    store.ensure_tables()
    staging_dir.create()
    process_available_batches(lines, decode_batch, f"{checkpoint_dir}/decoding")
    reader = spark.readStream.schema(options.judge(lines).schema).option(
        "maxFileAge", landing.UNLIMITED_FILE_AGE
    )
    process_available_batches(
        reader.parquet(staging_dir.path), load_batch, f"{checkpoint_dir}/loading"
    )
    return reports
