"""Tests that replayed batches are written as splittable Parquet files that tasks can read in parallel."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from carbonmix.sources.replay import replay


def test_single_partition_batch_is_written_as_multiple_row_groups(spark, store):
    files = []

    def start_query(stream_df):
        writer = stream_df.select("_metadata.file_path").writeStream.option(
            "checkpointLocation", store.checkpoint("test")
        )
        collecting_writer = writer.foreachBatch(
            lambda batch_df, _: files.extend(batch_df.distinct().collect())
        )
        return collecting_writer.trigger(availableNow=True).start()

    replay(
        start_query,
        [spark.range(0, 100_000, 1, 1).selectExpr("sha2(string(id), 256) AS body")],
    )
    assert (
        sum(pq.read_metadata(urlparse(path).path).num_row_groups for (path,) in files)
        >= 4
    )
