"""Order-dependent time-series operations that avoid sending a whole series to one task.

A *series* is a DataFrame with at most one row per `area_id` and `hour_ts`. Each helper partitions it into time
blocks, processes each block and then handles the block boundaries, so a task never needs more than one block
of an area, however long that area's history is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from carbonmix.functions.clock import (
    HOUR,
    add_hours,
    hour_number,
    hour_start,
    period_number,
)
from carbonmix.functions.expressions import evaluate_once

BLOCK_HOURS = 4096

# Histories are sliced from dense arrays, so shorter blocks mean less null padding for areas with few readings.
_HISTORY_BLOCK_HOURS = 512


def with_lookback_columns(
    series_df: DataFrame, hours: int, columns: Callable[[WindowSpec], dict[str, Column]]
) -> DataFrame:
    """Add window columns that look back at most `hours`.

    `columns` receives a window ordered by hour number, so `rangeBetween` counts hours. The last `hours` of
    each block are replicated into the next one, where they serve only as lookback history.
    """
    source_block = _block("hour_ts")
    replicated_df = series_df.withColumn(
        "block", explode(sequence(source_block, _block(add_hours("hour_ts", hours))))
    ).withColumn("hour_number", hour_number("hour_ts"))
    window = Window.partitionBy("area_id", "block").orderBy("hour_number")
    return (
        replicated_df.withColumns(columns(window))
        .filter(col("block") == source_block)
        .drop("block", "hour_number")
    )


def find_gaps(series_df: DataFrame, *value_columns: str) -> DataFrame:
    """Return one row per run of missing hours, with the adjacent rows as the structs `before` and `after`."""
    columns = ("hour_ts", *value_columns)
    blocks_df = series_df.withColumn("block", _block("hour_ts"))
    next_row = lead(struct(*columns)).over(
        Window.partitionBy("area_id", "block").orderBy("hour_ts")
    )
    within_block_df = blocks_df.select(
        "area_id", "block", struct(*columns).alias("before"), next_row.alias("after")
    )

    def get_boundary_row(agg_func: Callable[[str, str], Column]) -> Column:
        return struct(
            *(agg_func(column, "hour_ts").alias(column) for column in columns)
        )

    cross_block_df = (
        blocks_df.groupBy("area_id", "block")
        .agg(
            get_boundary_row(max_by).alias("before"),
            get_boundary_row(min_by).alias("after"),
        )
        .withColumn(
            "after", lead("after").over(Window.partitionBy("area_id").orderBy("block"))
        )
    )
    adjacent_pairs_df = within_block_df.unionByName(cross_block_df).drop("block")
    return adjacent_pairs_df.filter(
        col("after.hour_ts") > add_hours("before.hour_ts", 1)
    )


def explode_gaps(gaps_df: DataFrame) -> DataFrame:
    """Explode the result of `find_gaps` into one row per missing hour, adding `hour_ts`."""
    return explode_hours(
        gaps_df, hour_number("before.hour_ts") + 1, hour_number("after.hour_ts") - 1
    )


def explode_hours(
    spans_df: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Add one `hour_ts` row per hour number from `first_hour` to `last_hour`. Long spans are split across tasks."""
    chunks_df = spans_df.withColumn(
        "piece",
        explode(sequence(first_hour, last_hour, lit(BLOCK_HOURS).cast("bigint"))),
    )
    hours = sequence("piece", least(col("piece") + (BLOCK_HOURS - 1), last_hour))
    # An explicit partition count stops AQE from coalescing the chunks, which are small until they are exploded.
    n_partitions = int(spans_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded_df = chunks_df.repartition(n_partitions, "area_id", "piece").withColumn(
        "hour", explode(hours)
    )
    return exploded_df.withColumn("hour_ts", hour_start(col("hour"))).drop(
        "piece", "hour"
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], reach_hours: int
) -> DataFrame:
    """Merge each key's spans (`started_at`, `ended_at`, `weight`) that are at most `reach_hours` apart."""

    def merge_within(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        extends_previous = col("started_at") <= add_hours(max_previous_end, reach_hours)
        return (
            df.withColumn(
                "opens_at", when(extends_previous, None).otherwise(col("started_at"))
            )
            .withColumn("started_at", F.max("opens_at").over(window))
            .groupBy(*group_keys, "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.sum("weight").alias("weight"))
        )

    return merge_within(
        merge_within(
            spans_df.withColumn("block", _block("started_at")), [*keys, "block"]
        ),
        keys,
    )


def attach_history(
    origins: DataFrame, series_df: DataFrame, hours: int, **columns: str
) -> DataFrame:
    """Add dense arrays of the trailing `hours` hours, origin included, to each distinct (`area_id`, `origin_ts`).

    Each keyword maps an output array name to its source column in `series_df`. Arrays are ordered oldest first,
    with null for missing hours. The series is packed into one row per block, including the lookback hours before
    the block, so each history is a single slice of one row.
    """
    n_slots = hours - 1 + _HISTORY_BLOCK_HOURS

    def get_block_id(ts: Column | str) -> Column:
        return period_number(ts, _HISTORY_BLOCK_HOURS * HOUR)

    def null_array(count: Column | int) -> Column:
        return array_repeat(lit(None), count)

    def collect_entries(column: str) -> Column:
        return sort_array(collect_list(struct("slot", col(column).alias("value"))))

    def to_dense_array(entries: Column) -> Column:
        def pad_to_next_entry(entry: Column, i: Column) -> Column:
            length = coalesce(get(entries, i + 1)["slot"], lit(n_slots)) - entry["slot"]
            return F.slice(
                concat(array(entry["value"]), null_array(length - 1)), 1, length
            )

        return concat(
            null_array(get(entries, 0)["slot"]),
            flatten(transform(entries, pad_to_next_entry)),
        )

    block_ids = explode(
        sequence(get_block_id("hour_ts"), get_block_id(add_hours("hour_ts", hours - 1)))
    )
    slot = hour_number("hour_ts") - col("block") * _HISTORY_BLOCK_HOURS + (hours - 1)
    packed_df = (
        series_df.withColumn("block", block_ids)
        .withColumn("slot", slot.cast("int"))
        .groupBy("area_id", "block")
        .agg(*(collect_entries(column).alias(name) for name, column in columns.items()))
        .withColumns(
            {name: evaluate_once(col(name), to_dense_array) for name in columns}
        )
    )
    origin_blocks_df = origins.distinct().withColumn("block", get_block_id("origin_ts"))
    # Use null-safe equality: plain equality adds null filters to one side only, so Spark computes a shared input twice.
    join_condition = [
        expr(f"wanted.{key} <=> packed.{key}") for key in ("area_id", "block")
    ]
    start = (pmod(hour_number("wanted.origin_ts"), _HISTORY_BLOCK_HOURS) + 1).cast(
        "int"
    )
    histories = (
        F.slice(coalesce(f"packed.{name}", null_array(n_slots)), start, hours).alias(
            name
        )
        for name in columns
    )
    # Force a sort-merge join: Spark's broadcast size estimate ignores gap filling and is far too low for sparse series.
    joined_df = origin_blocks_df.alias("wanted").join(
        packed_df.hint("merge").alias("packed"), join_condition, "left"
    )
    return joined_df.select(
        *(f"wanted.{column}" for column in origins.columns), *histories
    )


def _block(ts: Column | str) -> Column:
    return period_number(ts, BLOCK_HOURS * HOUR)
