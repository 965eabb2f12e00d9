"""Generation mix forecasts: four fuel shares from any forecaster, plus Other as the remainder to 100."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from carbonmix.functions.checks import is_valid_mix
from carbonmix.functions.clock import add_hours
from carbonmix.functions.series import attach_history
from carbonmix.models.contexts import HORIZON_HOURS, filter_hour_range, with_n_present
from carbonmix.operators.dashboard import other_share
from carbonmix.operators.readings import readings
from carbonmix.schemas import SHARE_COLUMN_BY_FUEL, SHARE_COLUMNS

_TARGET_KEY = ["area_id", "origin_ts", "horizon", "target_ts"]


def build_mix_contexts_at(
    telemetry: DataFrame, origin: Column, hours: int
) -> DataFrame:
    """Build one context per area and fuel share at `origin`, using only readings with a valid mix."""
    valid_df = readings(
        filter_hour_range(telemetry, add_hours(origin, 1 - hours), origin),
        SHARE_COLUMNS,
    ).filter(is_valid_mix())
    origins = valid_df.select("area_id").distinct().withColumn("origin_ts", origin)
    histories = attach_history(
        origins, valid_df, hours, **{share: share for share in SHARE_COLUMNS}
    )
    return with_n_present(
        histories.unpivot(
            ["area_id", "origin_ts"], list(SHARE_COLUMNS), "metric", "history"
        )
    )


def rescale_excess_shares(forecasts: DataFrame) -> DataFrame:
    """Scale down a target hour's four independently forecast shares if they sum to more than 100."""
    total = F.sum(col("predicted").cast("decimal(18,6)")).over(
        Window.partitionBy(*_TARGET_KEY)
    )
    return forecasts.withColumn(
        "predicted", col("predicted") / greatest(total.cast("double") / 100, lit(1.0))
    )


def join_actual_mix(
    share_forecasts: DataFrame, telemetry: DataFrame, origin: Column
) -> DataFrame:
    """Return one row per target hour and `fuel`, including Other, with the `actual` share where available."""
    pivot_columns = (
        F.max(when(col("metric") == share, col("predicted"))).alias(f)
        for f, share in SHARE_COLUMN_BY_FUEL.items()
    )
    horizon_df = filter_hour_range(
        telemetry, add_hours(origin, 1), add_hours(origin, HORIZON_HOURS)
    )
    actuals = (
        readings(horizon_df, SHARE_COLUMNS)
        .filter(is_valid_mix())
        .withColumn("other_share", other_share().cast("double"))
    )

    def build_fuel_struct(fuel: str, share: str) -> Column:
        return struct(
            lit(fuel).alias("fuel"),
            col(share).alias("actual"),
            col(fuel).alias("predicted"),
        )

    fuel_structs = array(
        *(
            build_fuel_struct(fuel, share)
            for fuel, share in (SHARE_COLUMN_BY_FUEL | {"other": "other_share"}).items()
        )
    )
    return (
        share_forecasts.groupBy(*_TARGET_KEY)
        .agg(*pivot_columns)
        .withColumn(
            "other", greatest(100 - sum(map(col, SHARE_COLUMN_BY_FUEL)), lit(0.0))
        )
        .join(
            actuals.withColumnRenamed("hour_ts", "target_ts"),
            ["area_id", "target_ts"],
            "left",
        )
        .select(*_TARGET_KEY, inline(fuel_structs))
        .select("area_id", "fuel", *_TARGET_KEY[1:], "actual", "predicted")
    )
