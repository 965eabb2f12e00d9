"""Assigns consecutive ids to rows appended to a Parquet table."""

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    try_element_at,
)

from carbonmix.functions.clock import DAY, period_number
from carbonmix.functions.expressions import nested_literal
from carbonmix.sources.tables import TableSpec

LARGEST_ID = 2**63 - 1
ROWS_PER_PILE = 4_000_000

_PILES_PER_DAY = 1 << 31
_DAY_OF_NO_TIME = 1 << 31


def assign_row_ids(
    rows: DataFrame,
    spec: TableSpec,
    first_id: Callable[[int], int],
    n_ids: Column | None = None,
) -> tuple[DataFrame, range]:
    """Assign consecutive ids starting at `first_id(total_count)`, without materializing the rows.

    Rows are bucketed by day (the `pile` column), and large days are salted into buckets of about `ROWS_PER_PILE` rows.
    Each bucket's ids are offset by the total size of the preceding buckets, so only one number per bucket (that is,
    per output file) is collected and broadcast. If `n_ids` is given, each row reserves that many ids and is assigned
    the first. Returns the rows with their ids and the full range of allocated ids.
    """

    def get_bucket_sizes(df: DataFrame) -> dict[int, int]:
        return dict(
            df.groupBy("pile")
            .agg(count("*") if n_ids is None else F.sum(n_ids))
            .collect()
        )

    sort_cols = [expr(expression) for expression in spec.id_order]
    day_key = (
        coalesce(period_number(sort_cols[0], DAY), lit(_DAY_OF_NO_TIME))
        * _PILES_PER_DAY
    )
    bucketed_df = rows.withColumn("pile", day_key)
    sizes = get_bucket_sizes(bucketed_df)
    if splits := {
        bucket: math.ceil(size / ROWS_PER_PILE)
        for bucket, size in sizes.items()
        if size > ROWS_PER_PILE
    }:
        n_salts = coalesce(
            try_element_at(
                nested_literal(splits, "map<string, int>"), day_key.cast("string")
            ),
            lit(1),
        )
        bucketed_df = rows.withColumn(
            "pile", day_key + pmod(F.hash(*spec.id_spread), n_salts)
        )
        sizes = get_bucket_sizes(bucketed_df)
    if not sizes:
        return rows.filter(lit(False)), range(0)

    buckets = sorted(sizes)
    total_count = sum(sizes.values())
    start_ids = list(
        accumulate(
            (sizes[bucket] for bucket in buckets[:-1]), initial=first_id(total_count)
        )
    )
    offsets_df = broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({"pile": buckets, "first_id": start_ids})
        )
    )
    window = (
        Window.partitionBy("pile")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_offset = (
        row_number().over(window) - 1
        if n_ids is None
        else F.sum(n_ids).over(window) - n_ids
    )
    indexed_df = bucketed_df.withColumn("place", row_offset)
    numbered_df = indexed_df.join(offsets_df, "pile").withColumn(
        spec.id_column, col("first_id") + col("place")
    )
    return numbered_df.select(*rows.columns), range(
        start_ids[0], start_ids[0] + total_count
    )


def find_unused_id_range(ids: DataFrame, length: int) -> int:
    """Return the first of `length` consecutive unused ids below the maximum of the single-column DataFrame `ids`."""
    block_bits = length.bit_length() + 1
    used_blocks = ids.select(shiftright(ids[0], block_bits).alias("stretch"))
    free_blocks = used_blocks.select((col("stretch") - 1).alias("stretch")).subtract(
        used_blocks
    )
    return free_blocks.agg(F.max("stretch")).first()[0] << block_bits
