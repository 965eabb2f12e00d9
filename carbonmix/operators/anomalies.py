"""Anomaly detection for stored readings that pass the quality checks but are likely incorrect."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, sqrt, zeroifnull

from carbonmix.functions.clock import add_hours
from carbonmix.functions.expressions import all_of
from carbonmix.functions.series import merge_spans, with_lookback_columns
from carbonmix.operators.readings import readings, get_valid_readings
from carbonmix.schemas import HOUR_KEY, INTENSITY, METRICS


def detect_intensity_spikes(
    telemetry: DataFrame,
    baseline_hours: int = 168,
    min_baseline: int = 24,
    z_threshold: int = 3,
) -> DataFrame:
    """Return valid readings more than `z_threshold` standard deviations from their area's trailing mean."""
    value = col(INTENSITY).cast("bigint")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        def rolling_sum(term: Column) -> Column:
            # Subtracting two cumulative sums is O(1) per row; a sliding frame would re-sum the whole baseline.
            frames = [
                window.rangeBetween(Window.unboundedPreceding, end)
                for end in (-1, -1 - baseline_hours)
            ]
            return F.sum(term).over(frames[0]) - zeroifnull(F.sum(term).over(frames[1]))

        return {
            "n": rolling_sum(lit(1)),
            "total": rolling_sum(value),
            "squares": rolling_sum(value * value),
        }

    # The z-score test is rearranged into integer arithmetic, so rounding cannot affect borderline cases.
    n, total = col("n"), col("total")
    scaled_var = n * col("squares") - total * total
    scaled_diff = n * value - total
    is_spike = (
        (n >= min_baseline)
        & (scaled_var > 0)
        & (scaled_diff * scaled_diff * (n - 1) > z_threshold**2 * n * scaled_var)
    )
    stddev = sqrt(scaled_var / (n * (n - 1)))
    return (
        with_lookback_columns(
            get_valid_readings(telemetry), baseline_hours, build_baseline_columns
        )
        .filter(is_spike)
        .select(
            *HOUR_KEY,
            INTENSITY,
            (total / n).alias("baseline_mean"),
            stddev.alias("baseline_sd"),
            (scaled_diff / n / stddev).alias("z_score"),
        )
    )


def detect_frozen_readings(telemetry: DataFrame, min_hours: int = 3) -> DataFrame:
    """Return runs of at least `min_hours` consecutive hours in which all five metrics of an area are unchanged."""
    previous_hour = add_hours("hour_ts", -1)

    def build_repeat_flag(window: WindowSpec) -> dict[str, Column]:
        is_unchanged = all_of(
            lag(metric).over(window) == col(metric) for metric in METRICS
        )
        return {
            "repeats": is_unchanged & (lag("hour_ts").over(window) == previous_hour)
        }

    repeated_spans = (
        with_lookback_columns(
            readings(telemetry).dropna(subset=METRICS), 1, build_repeat_flag
        )
        .filter("repeats")
        .withColumns(
            {"started_at": previous_hour, "ended_at": col("hour_ts"), "weight": lit(1)}
        )
    )
    frozen_runs = merge_spans(
        repeated_spans, ["area_id", INTENSITY], reach_hours=0
    ).select(
        "area_id",
        col("started_at").alias("first_hour"),
        col("ended_at").alias("last_hour"),
        (col("weight") + 1).alias("n_hours"),
        INTENSITY,
    )
    return frozen_runs.filter(col("n_hours") >= min_hours)
