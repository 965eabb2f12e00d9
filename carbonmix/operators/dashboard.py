"""Dashboard tables: current state, rolling windows and daily summaries."""

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    median,
    nvl2,
    struct,
    when,
)

from carbonmix.functions.checks import (
    is_valid_intensity,
    is_valid_mix,
    is_stale,
    valid_share_or_null,
)
from carbonmix.functions.clock import add_hours, hour_of_day, hours_between, utc_day
from carbonmix.functions.series import with_lookback_columns
from carbonmix.functions.statistics import approximate_quantiles
from carbonmix.operators.readings import (
    get_latest_timestamp,
    newest_ts,
    readings,
    get_valid_readings,
)
from carbonmix.schemas import (
    FUELS,
    HOUR_KEY,
    INTENSITY,
    METRICS,
    SHARE_COLUMN_BY_FUEL,
    SHARE_COLUMNS,
)


def exact_share(column: str) -> Column:
    """Cast a share to `decimal(18,6)`, defaulting to zero if it is null, non-finite or overflows."""
    return coalesce(col(column).try_cast("decimal(18,6)"), lit(0))


def other_share() -> Column:
    """Return 100 minus the four stored shares. May be negative, as clamping would make the total exceed 100."""
    return (100 - reduce(add, map(exact_share, SHARE_COLUMNS))).cast("decimal(19,6)")


def complete_mix(telemetry: DataFrame) -> DataFrame:
    """Add the Other share to every stored row, using decimals so the five shares sum to exactly 100."""
    shares = (exact_share(share).alias(share) for share in SHARE_COLUMNS)
    mix_df = telemetry.select(
        "id", "area_id", "ts", *shares, other_share().alias("fuel_other_perc")
    )
    return mix_df.withColumn("over_100", col("fuel_other_perc") < 0)


def last_24_hours(
    telemetry: DataFrame, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Return the stored rows with `ts` in (`as_of` - `hours`, `as_of`]. `as_of` defaults to the latest timestamp."""
    if as_of is None and "utc_day" not in telemetry.columns:
        recent_df = telemetry.filter(
            col("ts") > newest_ts(telemetry, lambda end: add_hours(end, -hours))
        )
    else:
        end = get_latest_timestamp(telemetry) if as_of is None else lit(as_of)
        start = add_hours(end, -hours)
        recent_df = telemetry.filter((col("ts") > start) & (col("ts") <= end))
        if "utc_day" in telemetry.columns:
            # Filter on the partition column too, as Spark cannot prune day partitions from a predicate on `ts`.
            recent_df = recent_df.filter(
                col("utc_day").between(utc_day(start), utc_day(end))
            )
    return recent_df.select("id", "area_id", "ts", *METRICS)


def build_rolling_aggregates() -> dict[str, Column]:
    """Return the intensity aggregates for a 24-hour window, keyed by output column name."""
    return {
        "n_hours": count(INTENSITY),
        "mean_24h": avg(INTENSITY),
        "min_24h": F.min(INTENSITY),
        "max_24h": F.max(INTENSITY),
    }


def compute_rolling_24h_stats(telemetry: DataFrame) -> DataFrame:
    """Return each valid reading with its trailing 24-hour statistics and day-over-day change."""

    def build_stat_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_stats = {
            name: agg.over(window.rangeBetween(-23, 0))
            for name, agg in build_rolling_aggregates().items()
        }
        intensity_24h_ago = F.max(INTENSITY).over(window.rangeBetween(-24, -24))
        return rolling_stats | {"change_24h": col(INTENSITY) - intensity_24h_ago}

    return with_lookback_columns(
        get_valid_readings(telemetry).select(*HOUR_KEY, INTENSITY),
        24,
        build_stat_columns,
    )


def compute_hour_of_day_profile(telemetry: DataFrame) -> DataFrame:
    """Aggregate valid readings by area and hour of day.

    The exact median keeps one counter per distinct value, so it needs at most 1,001 per group.
    """
    return (
        get_valid_readings(telemetry)
        .groupBy("area_id", hour_of_day("hour_ts").alias("hour_of_day"))
        .agg(
            count("*").alias("n_readings"),
            avg(INTENSITY).alias("mean_intensity"),
            median(INTENSITY).alias("median_intensity"),
            *_build_mean_share_columns("wind", "solar"),
        )
    )


def daily_summary(telemetry: DataFrame) -> DataFrame:
    """Aggregate intensity and mix per area and day, ignoring invalid values in each column independently."""
    valid_intensity = when(is_valid_intensity(INTENSITY), col(INTENSITY))
    return (
        readings(telemetry)
        .groupBy("area_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_hours"),
            avg(valid_intensity).alias("mean_intensity"),
            F.min(valid_intensity).alias("min_intensity"),
            F.max(valid_intensity).alias("max_intensity"),
            *_build_mean_share_columns(*FUELS),
        )
    )


def compute_zone_daily_rollup(telemetry: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up daily mean intensity and mix (including Other) of fully valid readings, per zone and overall."""
    metric_columns = {"intensity": INTENSITY} | SHARE_COLUMN_BY_FUEL
    area_daily_totals = (
        get_valid_readings(telemetry)
        .filter(is_valid_mix())
        .groupBy("area_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n"),
            *(F.sum(column).alias(name) for name, column in metric_columns.items()),
        )
    )
    rollup_df = (
        with_zone(area_daily_totals, areas)
        .groupingSets([["utc_day", "zone_name"], ["utc_day"]], "utc_day", "zone_name")
        .agg(
            count("*").alias("n_areas"),
            F.sum("n").alias("n_readings"),
            *(
                (F.sum(name) / F.sum("n")).alias(f"mean_{name}")
                for name in metric_columns
            ),
        )
    )
    return rollup_df.select(
        nvl2("zone_name", lit("zone"), lit("all")).alias("grain"),
        coalesce("zone_name", lit("all")).alias("zone_name"),
        "utc_day",
        "n_areas",
        "n_readings",
        *(f"mean_{name}" for name in metric_columns),
        (100 - reduce(add, (col(f"mean_{fuel}") for fuel in FUELS))).alias(
            "mean_other"
        ),
    )


def compute_zone_intensity_quantiles(
    telemetry: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the approximate p10, p50 and p90 intensity per zone and day."""
    return (
        with_zone(get_valid_readings(telemetry), areas)
        .groupBy("zone_name", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_readings"),
            *approximate_quantiles(INTENSITY, p10=0.1, p50=0.5, p90=0.9),
        )
    )


def compute_area_freshness(telemetry: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each watched area's latest row and its freshness: `fresh`, `stale`, or `silent` if it has no rows."""
    # Break timestamp ties by lowest id, which has the highest bitwise complement.
    latest_row = F.max(struct("ts", bitwise_not("id"), INTENSITY))
    latest_df = (
        telemetry.filter(isnotnull("ts"))
        .groupBy("area_id")
        .agg(latest_row.alias("latest"))
    )
    freshness = (
        when(isnull("latest"), "silent")
        .when(is_stale("latest.ts", "now"), "stale")
        .otherwise("fresh")
    )
    return (
        areas.filter("is_watched")
        .join(latest_df, "area_id", "left")
        .withColumn("now", newest_ts(telemetry))
        .select(
            "area_id",
            col("latest.ts").alias("latest_ts"),
            col(f"latest.{INTENSITY}").alias("latest_intensity"),
            hours_between("latest.ts", "now").alias("age_hours"),
            freshness.alias("freshness"),
        )
    )


def with_zone(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each area's `zone_name`, defaulting to `unassigned`. Spark broadcasts `areas` only if it is small enough."""
    joined_df = df.join(areas.select("area_id", "zone_name"), "area_id", "left")
    return joined_df.fillna({"zone_name": "unassigned"})


def _build_mean_share_columns(*fuels: str) -> list[Column]:
    return [
        avg(valid_share_or_null(SHARE_COLUMN_BY_FUEL[fuel])).alias(f"mean_{fuel}")
        for fuel in fuels
    ]
