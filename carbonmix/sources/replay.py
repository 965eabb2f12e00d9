"""Replays an archived table in batches to backfill jobs that expect incremental input."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from carbonmix.sources.files import new_work_dir

# Row groups cannot be split across tasks, and even a few MB of compressed response bodies take seconds to decode.
ROW_GROUP_BYTES = 1 << 20


def split_into_batches(
    df: DataFrame, order_by: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into consecutive, similarly sized ranges of a non-null id or timestamp. Ties stay in one batch."""
    if n_batches == 1:
        return [df]
    column = col(order_by)
    is_timestamp = isinstance(df.schema[order_by].dataType, TimestampType)
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    agg_expr = percentile_approx(
        unix_micros(column) if is_timestamp else column,
        fractions,
        max(100, 10 * n_batches),
    )
    quantiles = df.agg(agg_expr).first()[0] or [0] * n_batches

    def to_literal(value: int) -> Column:
        """Convert a boundary to a literal of the column's type, to allow predicate pushdown."""
        return timestamp_micros(lit(value)) if is_timestamp else lit(value)

    def filter_range(low: int | None, high: int | None) -> DataFrame:
        batch_df = df if low is None else df.filter(column > to_literal(low))
        return batch_df if high is None else batch_df.filter(column <= to_literal(high))

    return [
        filter_range(low, high) for low, high in pairwise([None, *quantiles[:-1], None])
    ]


def replay(
    start_query: Callable[..., StreamingQuery], *archives: list[DataFrame]
) -> None:
    """Feed batches to a streaming job through file sources, restarting the job for each batch.

    `start_query` receives one stream per archive and must return a query that stops after processing available data.
    """
    spark = archives[0][0].sparkSession
    input_dirs = [new_work_dir(spark, "inbox") for _ in archives]
    for batches in zip(*archives, strict=True):
        streams = []
        for batch_df, input_dir in zip(batches, input_dirs, strict=True):
            batch_df.write.mode("append").option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(input_dir)
            streams.append(spark.readStream.schema(batch_df.schema).parquet(input_dir))
        start_query(*streams).awaitTermination()
