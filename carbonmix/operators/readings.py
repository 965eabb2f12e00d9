"""Hourly time series derived from the telemetry table.

One row per area and hour is expected but not enforced: concurrent writers can create duplicates, and some
timestamps are null or not aligned to the hour. A *reading* is the first row written for an area and UTC hour.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.group import GroupedData

from carbonmix.functions.checks import is_valid_intensity
from carbonmix.functions.clock import (
    day_start,
    floor_hour,
    hour_number,
    hour_start,
    hours_between,
    utc_day,
)
from carbonmix.functions.numbers import finite_or_null
from carbonmix.functions.series import explode_gaps, find_gaps
from carbonmix.schemas import HOUR_KEY, INTENSITY, METRICS, LATEST_DAY


def readings(telemetry: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Return the first row's `id` and `columns` per area and hour. Partial aggregation shrinks hot keys map-side."""
    first_values = (min_by(column, "id").alias(column) for column in columns)
    return _group_by_hour(telemetry).agg(F.min("id").alias("id"), *first_values)


def with_revision(telemetry: DataFrame) -> DataFrame:
    """Add `revision` as 0 if it is missing. Only rows streamed from a table carry this version number."""
    return (
        telemetry
        if "revision" in telemetry.columns
        else telemetry.withColumn("revision", lit(0).cast("bigint"))
    )


def get_latest_intensity_revisions(telemetry: DataFrame) -> DataFrame:
    """Return the `id`, `revision` and intensity of each reading in a stream, keeping its latest revision."""
    latest_revision = F.min(
        struct("id", (-col("revision")).alias("age"), INTENSITY)
    ).alias("first")
    hourly_readings = _group_by_hour(with_revision(telemetry)).agg(latest_revision)
    return hourly_readings.select(
        *HOUR_KEY,
        "first.id",
        (-col("first.age")).alias("revision"),
        f"first.{INTENSITY}",
    )


def get_valid_readings(telemetry: DataFrame) -> DataFrame:
    """Return readings whose intensity is in range. A later row in the same hour never replaces an invalid one."""
    return readings(telemetry).filter(is_valid_intensity(INTENSITY))


def count_rows_per_hour(telemetry: DataFrame) -> DataFrame:
    """Return the row count and first row ID for each area and hour."""
    return _group_by_hour(telemetry).agg(
        count("*").alias("n_rows"), F.min("id").alias("first_id")
    )


def unpivot_metrics(df: DataFrame, id_cols: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot the metric columns into `metric` and `value_col`, replacing non-finite values with null."""
    unpivoted = df.unpivot(list(id_cols), list(METRICS), "metric", value_col)
    return unpivoted.withColumn(value_col, finite_or_null(col(value_col)))


def prune_to_latest_partition(telemetry: DataFrame) -> DataFrame:
    """Prune to the store's latest day partition, or return the input if that day is unknown or filtered out."""
    latest_day = (
        telemetry.schema["utc_day"].metadata.get(LATEST_DAY)
        if "utc_day" in telemetry.columns
        else None
    )
    if (
        latest_day is None
        or (
            latest_partition := telemetry.filter(
                col("utc_day") >= lit(latest_day).cast("date")
            )
        ).isEmpty()
    ):
        return telemetry
    return latest_partition


def newest_ts(
    telemetry: DataFrame, transform: Callable[[Column], Column] = lambda ts: ts
) -> Column:
    """Return the latest timestamp as a scalar subquery. Reports use it as "now" so they are reproducible.

    A filter bound is only pushed down to the scan if it is the bare subquery, so do any arithmetic in `transform`.
    """
    return prune_to_latest_partition(telemetry).agg(transform(F.max("ts"))).scalar()


def get_latest_timestamp(telemetry: DataFrame) -> Column:
    """Return the latest timestamp as a literal, or the Unix epoch if there is none."""
    (micros,) = (
        prune_to_latest_partition(telemetry).agg(unix_micros(F.max("ts"))).first()
    )
    return timestamp_micros(lit(micros or 0).cast("bigint"))


def filter_since(df: DataFrame, time_column: str, start: Column) -> DataFrame:
    """Keep rows at or after `start`. Also filter on `utc_day`, as Spark cannot prune partitions by timestamp."""
    filtered = df.filter(col(time_column) >= start)
    return (
        filtered.filter(col("utc_day") >= utc_day(start))
        if "utc_day" in df.columns
        else filtered
    )


def get_latest_day_start(telemetry: DataFrame) -> Column:
    """Return the start of the latest timestamp's UTC day as a literal, or null if there is none."""
    (micros,) = (
        prune_to_latest_partition(telemetry)
        .agg(unix_micros(day_start(utc_day(F.max("ts")))))
        .first()
    )
    return timestamp_micros(lit(micros).cast("bigint"))


def find_telemetry_gaps(telemetry: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each area's first and last stored hour."""
    first_missing = hour_number("before.hour_ts") + 1
    last_missing = hour_number("after.hour_ts") - 1
    return find_gaps(readings(telemetry)).select(
        "area_id",
        hour_start(first_missing).alias("gap_start"),
        hour_start(last_missing).alias("gap_end"),
        (last_missing - first_missing + 1).alias("missing_hours"),
    )


def fill_hourly_gaps(telemetry: DataFrame) -> DataFrame:
    """Return a continuous hourly intensity series per area, linearly interpolating missing or invalid hours."""
    observed = get_valid_readings(telemetry).select(
        *HOUR_KEY, col(INTENSITY).cast("double").alias("intensity")
    )
    gap_fraction = hours_between("before.hour_ts", "hour_ts") / hours_between(
        "before.hour_ts", "after.hour_ts"
    )
    start_value = col("before.intensity")
    end_value = col("after.intensity")
    interpolated = explode_gaps(find_gaps(observed, "intensity")).select(
        *HOUR_KEY,
        (start_value + (end_value - start_value) * gap_fraction).alias("intensity"),
        lit(True).alias("is_filled"),
    )
    return observed.withColumn("is_filled", lit(False)).unionByName(interpolated)


def _group_by_hour(telemetry: DataFrame) -> GroupedData:
    return telemetry.filter(isnotnull("ts")).groupBy(
        "area_id", floor_hour("ts").alias("hour_ts")
    )
