"""Interleave sources at target weights using proportionate-fair scheduling.

The output is a sequence of slots, each holding one block of documents from one source. After any number of slots,
every source is less than one block away from its target share. Positions are computed from counts alone, so the
documents themselves are shuffled only once.
"""

from collections.abc import Mapping
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from carbonmix.llm.pfair import FRAME_SLOTS, Schedule, build_schedule_table
from carbonmix.sources.files import materialize

# Capped because one count per source is collected to the driver and every scheduling task holds all the weights.
MAX_SOURCES = 1_000_000

PLACE_COLUMNS = ("position", "slot", "release", "deadline", "epoch", "target_weight")

_N_PILES = 4096
_PILE_KEY = ("stream", "pile")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = 0.7,
    block_size: int = 8,
    until: Literal["all_used", "first_used"] = "all_used",
    seed: int = 0,
    frame_slots: int = FRAME_SLOTS,
) -> DataFrame:
    """Return the rows of `docs` with their contiguous, zero-based `position` in the training order.

    `weights` sets each `source`'s share of the documents, which can be arbitrarily small; unlisted sources are
    excluded. By default a source's weight is its size to the power `size_exponent`, which upsamples small sources.
    With `all_used`, the order continues until every document has appeared at least once, and exhausted sources start
    a new `epoch`. With `first_used`, it ends before any document would repeat.

    Also adds the block's `slot`, `release` and `deadline`, and the source's `target_weight`. Input columns that collide
    with any of these six names are prefixed with `input_`. A null source is treated as a separate source, and every row
    counts as one document regardless of its ID or text length. Within a source, rows are shuffled by `doc_id` and
    `seed`, with duplicate IDs ordered by a hash of their values. Blocks with equal deadlines are ordered by source name.
    `frame_slots` does not affect the result. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    if until not in ("all_used", "first_used"):
        raise ValueError("until must be all_used or first_used")
    spark = docs.sparkSession
    bucketed = _shuffle_into_buckets(docs, seed)
    bucket_offsets = _compute_bucket_offsets(bucketed)
    source_counts = (
        bucket_offsets.groupBy("stream.source")
        .agg(F.sum("count"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_counts) > MAX_SOURCES:
        raise ValueError(f"There are over {MAX_SOURCES} sources")
    source_counts.sort(key=lambda row: (row.source is not None, row.source))

    raw_weights = {
        source: size ** size_exponent if weights is None else weights.get(source, 0)
        for source, size in source_counts
    }
    sizes = {source: size for source, size in source_counts if raw_weights[source] > 0}
    schedule = Schedule([raw_weights[source] for source in sizes])
    # Stop after every source has finished its first epoch (all_used) or before any starts its second (first_used).
    end_offset, py_agg, spark_agg = (
        (1, max, F.max) if until == "all_used" else (0, min, F.min)
    )
    deadlines = (
        schedule.deadline(index, (size - end_offset) // block_size)
        for index, size in enumerate(sizes.values())
    )
    n_slots = py_agg(deadlines, default=0)
    slots = materialize(build_schedule_table(spark, schedule, n_slots, frame_slots))
    sources = broadcast(
        spark.createDataFrame(_build_source_table(sizes, schedule, n_slots))
    )

    def with_position(df: DataFrame, index_expr: str) -> DataFrame:
        """Add the slot and global position of the document at index `index_expr` within its source."""
        joined = df.withColumn("block", expr(f"({index_expr}) div {block_size}")).join(
            slots, ["number", "block"]
        )
        return joined.withColumn(
            "position", expr(f"slot * {block_size} + ({index_expr}) % {block_size}")
        )

    n_positions = (
        with_position(sources, f"size - {end_offset}")
        .agg(spark_agg("position") + end_offset)
        .first()[0]
        or 0
    )
    # An explicit partition count stops AQE from coalescing the partitions, which are small before the explode.
    occurrences = (
        bucket_offsets.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *_PILE_KEY
        )
        .join(sources.withColumn("stream", struct("source")), "stream")
        .withColumn("in_pile", explode(sequence(lit(1), "count")))
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr(f"(n_blocks * {block_size} - 1) div size"))),
        )
    )
    scheduled = with_position(
        occurrences, "epoch * size + before + in_pile - 1"
    ).filter(col("position") < n_positions)
    positions = scheduled.groupBy(*_PILE_KEY, "in_pile").agg(
        collect_list(struct(*PLACE_COLUMNS)).alias("places")
    )
    return _assign_positions(bucketed, positions).select("row.*", inline("places"))


def _assign_positions(bucketed: DataFrame, positions: DataFrame) -> DataFrame:
    """Number the rows within each bucket and attach the `places` array for that row number.

    Uses a union and a window because a join would shuffle the texts a second time.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_PILE_KEY).orderBy(asc_nulls_last("draw"), "content")
    )
    combined = bucketed.unionByName(positions, allowMissingColumns=True).withColumn(
        "in_pile", coalesce("in_pile", row_number)
    )
    row_positions = first("places", ignorenulls=True).over(
        Window.partitionBy(*_PILE_KEY, "in_pile")
    )
    return combined.withColumn("places", row_positions).filter(isnotnull("row"))


def _shuffle_into_buckets(docs: DataFrame, seed: int) -> DataFrame:
    """Nest each document in `row` and add its source key (`stream`), bucket (`pile`) and sort keys (`draw`, `content`)."""
    for name in set(PLACE_COLUMNS).intersection(docs.columns):
        new_name = name
        while new_name in docs.columns:
            new_name = f"input_{new_name}"
        docs = docs.withColumnRenamed(name, new_name)
    hashable_columns = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    shuffle_key = xxhash64("doc_id", lit(seed))
    # Wrap the source in a struct to make it a null-safe join key.
    wrapped = docs.select(
        struct("*").alias("row"),
        struct("source").alias("stream"),
        shuffle_key.alias("draw"),
    )
    content_hash = xxhash64(*(col("row")[name] for name in hashable_columns))
    return wrapped.withColumns(
        {"pile": pmod("draw", lit(_N_PILES)), "content": content_hash}
    )


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute each bucket's row offset (`before`), so rows can be numbered without one task sorting a whole source."""
    bucket_counts = bucketed.groupBy(*_PILE_KEY).count()
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("pile"))
    return materialize(bucket_counts.withColumn("before", running_total - col("count")))


def _build_source_table(
    sizes: dict[str | None, int], schedule: Schedule, n_slots: int
) -> pa.Table:
    """Build a table of each source's index, size, target weight and maximum block count."""
    return pa.table(
        {
            "source": pa.array(sizes.keys(), pa.string()),
            "number": pa.array(range(len(sizes)), pa.int64()),
            "size": pa.array(sizes.values(), pa.int64()),
            "target_weight": pa.array(schedule.shares, pa.float64()),
            "n_blocks": pa.array(schedule.released_before(n_slots), pa.int64()),
        }
    )
