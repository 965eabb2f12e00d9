"""Documents grouped into blocks of a few megabytes, for operators that make multiple passes over the corpus.

The texts are written once, bucketed by block. Later passes cogroup small side-input rows with the blocks they refer
to, so the texts themselves are never shuffled. Because the blocks are materialized as a table, they are identical in
every pass, even if executors are lost.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    lit,
    octet_length,
    zeroifnull,
)

from carbonmix.llm.arrays import segment_starts

BLOCK_BYTES = 4 << 20

# Added to each row's text size so that a block cannot hold an unbounded number of empty texts.
_ROW_OVERHEAD_BYTES = 64


class DocumentBlocks:
    """`docs` materialized at `path`, with `n_bytes` and `block` columns added.

    Documents are never split, so a block can exceed `block_bytes` by at most one document.
    """

    def __init__(self, docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES):
        sized = docs.withColumn(
            "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
        )
        schema = sized.withColumn("block", lit(0).cast("long")).schema
        self.rows = _write_bucketed(
            sized.mapInArrow(
                lambda batches: _assign_block_ids(batches, block_bytes), schema
            ),
            path,
        )
        self.count, self.n_bytes = self.rows.agg(
            count_distinct("block"), zeroifnull(F.sum("n_bytes"))
        ).first()

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        side_input: DataFrame | None,
    ) -> DataFrame:
        """Apply `func(docs, side_rows)` to each block. If `side_input` is None, `side_rows` is None as well."""
        by_block = self.rows.groupBy("block")
        if side_input is None:
            return by_block.applyInArrow(lambda docs: func(docs, None), schema)
        return by_block.cogroup(side_input.groupBy("block")).applyInArrow(
            lambda docs, side_rows: func(docs, side_rows), schema
        )


def get_block_id(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << 32
    bytes_seen = 0
    for batch in batches:
        sizes = batch["n_bytes"].to_numpy() + _ROW_OVERHEAD_BYTES
        yield batch.append_column(
            "block",
            pa.array(first_block + (bytes_seen + segment_starts(sizes)) // block_bytes),
        )
        bytes_seen += np.sum(sizes)


def _write_bucketed(df: DataFrame, path: str) -> DataFrame:
    """Write `df` bucketed by block and read it back.

    Bucketing requires a catalog table. The table is dropped once it has been resolved; its files are kept.
    """
    spark = df.sparkSession
    table_name = f"carbonmix_blocks_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    df.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, format="parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
