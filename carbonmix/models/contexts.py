"""Forecast contexts: the hourly `history` that a forecaster receives for an area and a forecast origin.

The history holds intensity values unless the context specifies another `metric`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, size, when, zip_with

from carbonmix.functions.checks import is_valid_intensity, valid_share_or_null
from carbonmix.functions.clock import (
    add_hours,
    floor_hour,
    hour_number,
    hour_start,
    utc_day,
)
from carbonmix.functions.series import attach_history
from carbonmix.operators.readings import newest_ts, readings, get_valid_readings
from carbonmix.schemas import INTENSITY, SHARE_COLUMNS
from carbonmix.sources.files import materialize

CONTEXT_HOURS = 168
HORIZON_HOURS = 24


def with_n_present(contexts: DataFrame) -> DataFrame:
    """Add `n_present`, the number of non-null hours in `history`."""
    return contexts.withColumn("n_present", size(array_compact("history")))


def build_daily_contexts(telemetry: DataFrame, hours: int = CONTEXT_HOURS) -> DataFrame:
    """Build a context at each area's last valid reading of every day."""
    valid_readings = get_valid_readings(telemetry)
    origins = valid_readings.groupBy("area_id", utc_day("hour_ts")).agg(
        F.max("hour_ts").alias("origin_ts")
    )
    return with_n_present(
        attach_history(
            origins.select("area_id", "origin_ts"),
            valid_readings,
            hours,
            history=INTENSITY,
        )
    )


def build_latest_contexts(
    telemetry: DataFrame,
    hours: int = CONTEXT_HOURS,
    metrics: Sequence[str] = (INTENSITY,),
) -> DataFrame:
    """Build one context per metric at each area's latest valid reading. Invalid shares are set to null."""
    origins = materialize(
        get_valid_readings(telemetry)
        .groupBy("area_id")
        .agg(F.max("hour_ts").alias("origin_ts"))
    )
    recent_readings = get_valid_readings(
        filter_lookback_window(telemetry, origins, hours)
    )
    cleaned_readings = recent_readings.withColumns(
        {share: valid_share_or_null(share) for share in SHARE_COLUMNS}
    )
    histories = attach_history(
        origins, cleaned_readings, hours, **{metric: metric for metric in metrics}
    )
    return with_n_present(
        histories.unpivot(["area_id", "origin_ts"], list(metrics), "metric", "history")
    )


def build_contexts_at(
    telemetry: DataFrame, origin: Column, hours: int = CONTEXT_HOURS
) -> DataFrame:
    """Build a context at `origin` for each area with a valid reading in the lookback window. Only that window is read."""
    valid_readings = get_valid_readings(
        filter_hour_range(telemetry, add_hours(origin, 1 - hours), origin)
    )
    origins = (
        valid_readings.select("area_id").distinct().withColumn("origin_ts", origin)
    )
    return with_n_present(
        attach_history(origins, valid_readings, hours, history=INTENSITY)
    )


def build_point_in_time_contexts(
    triggers: DataFrame, series: DataFrame, hours: int = CONTEXT_HOURS
) -> DataFrame:
    """Build a context for each `area_id`, `origin_ts` and `id`, using only the readings stored up to that id."""
    as_of_history = zip_with(
        "ids", "history", lambda id_, value: when(id_ <= col("id"), value)
    )
    contexts = attach_history(triggers, series, hours, ids="id", history=INTENSITY)
    return with_n_present(
        contexts.select("area_id", "origin_ts", as_of_history.alias("history"))
    )


def filter_hour_range(
    telemetry: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Return the telemetry rows from the start of `first_hour` to the end of `last_hour`."""
    return telemetry.filter(
        (col("ts") >= first_hour) & (col("ts") < add_hours(last_hour, 1))
    )


def filter_lookback_window(
    telemetry: DataFrame, origins: DataFrame, hours: int
) -> DataFrame:
    """Return the telemetry rows in the `hours` up to and including each area's `origin_ts`, with that column added.

    `origins` should be materialized so that Spark knows its size. If it is small, Spark broadcasts it and filters out
    older rows without a shuffle; otherwise Spark splits the join partitions of skewed areas.
    """
    return filter_hour_range(
        telemetry.join(origins, "area_id"),
        add_hours("origin_ts", 1 - hours),
        col("origin_ts"),
    )


def get_holdout_origin(telemetry: DataFrame, is_valid: Column | None = None) -> Column:
    """Return, as a literal, the origin whose last target is the table's latest valid hour, or null if there is none.

    By default, `is_valid` checks that the reading's intensity is valid.
    """
    is_valid = is_valid_intensity(INTENSITY) if is_valid is None else is_valid

    def get_latest_valid_hour(df: DataFrame) -> int | None:
        return (
            readings(df).filter(is_valid).agg(hour_number(F.max("hour_ts"))).first()[0]
        )

    # Fast path: the latest hour with an in-range value is nearly always valid, which avoids aggregating the whole table.
    hour = get_latest_valid_hour(
        telemetry.filter(col("ts") >= newest_ts(telemetry.filter(is_valid), floor_hour))
    )
    if hour is None:
        hour = get_latest_valid_hour(telemetry)
    return hour_start(lit(hour).cast("bigint") - HORIZON_HOURS)
